"""Plain computations that the operators are compared with."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """By smallest member and depth: parent, members, children, leaves, saved characters, digest of ends."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        if node:
            children[node[:-1]].append(node)
    return {
        (m[0], len(n)): (
            members[n[:-1]][0] if n else None,
            len(m),
            len(children[n]),
            leaves[n],
            saved[n],
            sha(",".join(map(str, ends[n]))),
        )
        for n, m in members.items()
    }


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j + q - i >= least:
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)
