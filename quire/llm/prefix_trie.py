"""The trie of all beginnings that conversations share.

A node stands for one distinct sequence of first turns.  A prefix cache computes it
once for all conversations that begin with it, so the trie tells what such a cache
saves.

The trie is built by halving, as van Emde Boas trees are.  Every conversation is cut
at half of the greatest depth and the prefixes at the cut get names; the upper trie
and the forest below the cut are then halved again, all of them at once.  So the
number of steps grows with the logarithm of the longest conversation, however long
one is.  Totals are grafted the same way: the tries below a cut send theirs to the
roots above it, from the smallest tries to the largest and back.

In this module a node at depth d belongs to the cut of level k, where 2 ** k is the
largest power of two that divides d; the root belongs to every cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored, whole_text
from quire.llm.totals import running_totals

#: Conversation ids that are joined to one text at a time, as a power of two.
ID_BLOCK_BITS = 16
ROOT = b"root"
TOTALS = ("saved_chars", "n_leaves")


def name_of(*parts: Column) -> Column:
    """A name of 16 bytes for a sequence of names or for a text."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def cut_level(depth: str = "depth") -> Column:
    """The level of the cut at a depth; 64 for the root."""
    return F.bit_count(F.col(depth).bitwiseAND(-F.col(depth)) - 1)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation, numbered from 1.

    They are ordered by ``turn``, null first; turns that tie by role and text.  Null roles
    and texts are empty, repeated rows are turns of their own, and rows without a
    conversation id are left out.  The ranks come from totals over ranges of the whole
    table, so no conversation has to fit into one task.
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", whole_text("role").alias("role"), whole_text().alias("text"), F.lit(1).alias("_one")
    )
    placed = running_totals(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "_one", "turns")
    first = placed.groupBy("conv_id").agg(F.min("row_before").alias("_first"))
    place = (F.col("row_before") - F.col("_first") + 1).alias("place")
    return placed.join(first, "conv_id").select("conv_id", place, "role", "text")


def named_prefixes(steps: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, node): the name of every prefix of every conversation.

    ``steps`` has the name ``step`` of each turn.  First, pieces of 2, 4, 8 ... turns get
    names from their halves.  Then the cuts follow, the widest first: a prefix is named
    after the prefix at the wider cut before it and the piece between the two.
    """
    pieces = [steps.select("conv_id", (F.col("place") - 1).alias("piece"), F.col("step").alias("name"))]
    for _ in range(1, levels):
        half = [F.max(F.when(F.col("piece") % 2 == side, F.col("name"))) for side in (0, 1)]
        halves = pieces[-1].groupBy("conv_id", F.floor(F.col("piece") / 2).alias("_piece")).agg(name_of(*half).alias("name"))
        whole = halves.filter("name IS NOT NULL").withColumnRenamed("_piece", "piece")
        pieces.append(stored(whole, "trie-pieces"))
    cuts = None
    for level in reversed(range(levels)):
        width = 1 << level
        below = pieces[level].filter("piece % 2 = 0").select("conv_id", (F.col("piece") * width).alias("depth"), "name")
        before = F.lit(ROOT)
        if cuts is not None:
            below = below.join(cuts, ["conv_id", "depth"], "left")
            before = F.coalesce("node", before)
        named = below.select("conv_id", (F.col("depth") + width).alias("depth"), name_of(before, F.col("name")).alias("node"))
        named = stored(named, "trie-cuts")
        cuts = named if cuts is None else cuts.unionByName(named)
    return cuts


def with_links(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``above``: the nodes 1, 2, 4 ... turns higher, up to the next wider cut.

    A node's smallest conversation passes through all of them."""
    link = nodes.select("node", "conv_id", F.col("depth").alias("_depth"), F.explode(F.sequence(F.lit(0), cut_level())).alias("_level"))
    link = link.withColumn("depth", F.col("_depth") - F.expr("shiftleft(1L, _level)"))
    found = link.join(prefixes.withColumnRenamed("node", "_above"), ["conv_id", "depth"], "left").select(
        "node", F.struct("_level", F.coalesce("_above", F.lit(ROOT)).alias("node")).alias("_link")
    )
    links = found.groupBy("node").agg(F.array_sort(F.collect_list("_link")).getField("node").alias("above"))
    return nodes.join(links, "node")


def sent_up(nodes: DataFrame, level: int) -> DataFrame:
    """The totals of nodes, added up by the node 2 ** level turns above."""
    return nodes.groupBy(F.get("above", F.lit(level)).alias("node")).agg(*(F.sum(c).alias(f"_{c}") for c in TOTALS))


def graft(nodes: DataFrame, sent: DataFrame) -> DataFrame:
    added = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in TOTALS]
    return nodes.join(sent, "node", "left").select("node", "depth", "above", *added)


def subtree_totals(nodes: DataFrame, levels: int) -> DataFrame:
    """(node, saved_chars, n_leaves) summed over the subtree of each node.

    On the way up a node at a cut collects what lies between it and the next cut of its
    width; then, from the widest cut on, each also gets what lies beyond that cut."""
    cuts, rest = [], nodes
    for level in range(levels):
        cuts.append(rest.filter(cut_level() == level))
        rest = stored(graft(rest.filter(cut_level() > level), sent_up(cuts[-1], level)), "trie-totals")
    whole = rest
    for level in reversed(range(levels)):
        beyond = whole.filter("depth > 0")
        whole = whole.unionByName(stored(graft(cuts[level], sent_up(beyond, level)), "trie-totals"))
    return whole.select("node", *TOTALS)


def id_digests(ends: DataFrame, block_bits: int = ID_BLOCK_BITS) -> DataFrame:
    """(node, ends_sha256): the digest of the ids of the conversations that end at a node,
    ascending and joined by commas.

    Ids are joined in blocks of neighbouring ids.  Only for nodes with several blocks does a
    task read their texts one after the other, so it never holds all ids of a node."""
    block = F.shiftright("conv_id", block_bits).alias("block")
    texts = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    texts = stored(texts, "trie-ends")
    blocks = texts.groupBy("node").agg(F.count(F.lit(1)).alias("_blocks"), F.min("ids").alias("_ids"))
    single = blocks.filter("_blocks = 1").select("node", F.sha2("_ids", 256).alias("ends_sha256"))
    several = texts.join(blocks.filter("_blocks > 1").select("node"), "node", "left_semi")
    several = several.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return single.unionByName(several.mapInPandas(_running_digests, single.schema))


def _running_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node = digest = None
    for batch in batches:
        done = []
        for next_node, ids in zip(batch["node"], batch["ids"]):
            if next_node != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row for each node of the trie.

    ``conversations`` has the ``conv_id`` of every conversation, also of those without
    turns, which are members of the root alone.  ``turns`` is as ``ordered_turns`` returns
    it.  A node is told by its depth and ``conv_id``, its smallest member:

    - ``parent_conv_id``: the parent's conv_id, null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: members, children, and nodes without
      children in the subtree, which includes the node
    - ``saved_chars``: over the subtree, characters of each node's last text times its
      members but one
    - ``ends_sha256``: digest of the ids of the members that end at the node

    No conversations give no nodes.
    """
    step = name_of(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    steps = stored(turns.select("conv_id", "place", step.alias("step"), F.char_length("text").alias("chars")), "trie-steps")
    conversations = conversations.select("conv_id").distinct()
    levels = int(steps.agg(F.coalesce(F.max("place"), F.lit(1))).first()[0]).bit_length()
    prefixes = named_prefixes(steps, levels)

    members = prefixes.join(steps.select("conv_id", F.col("place").alias("depth"), "chars"), ["conv_id", "depth"])
    inner = members.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars")
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).alias("chars"))
    linked = stored(with_links(inner, prefixes), "trie-links")
    nodes = linked.unionByName(root.withColumn("above", F.array().cast("array<binary>")))
    children = linked.groupBy(F.get("above", F.lit(0)).alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")
    nodes = stored(nodes.withColumn("saved_chars", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")

    own = nodes.select("node", "depth", "above", "saved_chars", (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    lengths = steps.groupBy("conv_id").agg(F.max("place").alias("depth"))
    ends = conversations.join(lengths, "conv_id", "left").join(prefixes, ["conv_id", "depth"], "left")
    digests = id_digests(ends.select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")))
    parents = nodes.select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("saved_chars")
        .withColumn("_parent", F.get("above", F.lit(0)))
        .join(parents, "_parent", "left")
        .join(subtree_totals(own, levels), "node")
        .join(digests, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_chars",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
