"""Names one slip apart match a comparison of every two names."""

from __future__ import annotations

import itertools

from quire.operators.misspelt import misspelt_author_names, one_slip_apart


def plain_slip(name: str, known: str) -> str | None:
    """What turns ``known`` into ``name``, by trying every slip."""
    if any(known[:i] + known[i + 1 :] == name for i in range(len(known))):
        return "missing letter"
    if any(name[:i] + name[i + 1 :] == known for i in range(len(name))):
        return "extra letter"
    if len(name) == len(known):
        apart = [i for i, (a, b) in enumerate(zip(name, known)) if a != b]
        if len(apart) == 1:
            return "changed letter"
        if len(apart) == 2 and apart[1] == apart[0] + 1 and name[apart[0]] == known[apart[1]] and name[apart[1]] == known[apart[0]]:
            return "swapped letters"
    return None


def test_every_short_text_meets_those_one_slip_away(spark):
    texts = ["".join(t) for n in range(1, 5) for t in itertools.product("aéb", repeat=n)] + ["x" * 3000, "x" * 2999 + "y"]
    names = spark.createDataFrame([(t,) for t in texts], "name string")
    got = {(r.name, r.known_name): r.slip for r in one_slip_apart(names, names).collect()}
    want = {(a, b): plain_slip(a, b) for a in texts for b in texts if a != b}
    assert got == {pair: slip for pair, slip in want.items() if slip}


def test_misspelt_names_of_all_tables(spark):
    # Names made up for the test.
    catalog = spark.createDataFrame([("Emly Stone",), ("Emly  stone",), ("Emily Stone",), (None,), ("  ",)], "author_name string")
    archive = spark.createDataFrame([(1, "EMILY STNOE", "t"), (2, "Anonymous", "t")], "poem_id long, author_name string, poem_title string")
    authors = spark.createDataFrame([(1, "Emily Stone"), (2, "Emily Stane"), (3, "Emily Stone")], "author_id long, author_name string")
    got = {tuple(r) for r in misspelt_author_names(catalog, archive, authors).collect()}
    assert got == {
        ("emly stone", "emily stone", "missing letter", 2, 0, False),
        ("emily stnoe", "emily stone", "swapped letters", 0, 1, False),
        ("emily stane", "emily stone", "changed letter", 0, 0, True),
        ("emily stone", "emily stane", "changed letter", 1, 0, True),
    }
    assert misspelt_author_names(catalog.limit(0), archive.limit(0), authors.limit(0)).count() == 0
