"""Catalog listings as the poem service serves them, read into catalog rows."""

from __future__ import annotations

import json
import os
import tempfile

from quire.sources import catalogs


def test_listing_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="quire-listing-")
    # Made-up listings in the service's shape.
    with open(os.path.join(folder, "authors.json"), "w") as f:
        json.dump({"authors": ["Ada Vale", "Bo Reed", "Ada Vale", None, "Cy Moss"]}, f)
    with open(os.path.join(folder, "titles.json"), "w") as f:
        json.dump({"titles": ["Ash", "  ", "Dawn (II)", "Ash"]}, f)
    authors = catalogs.read_listing_json(spark, os.path.join(folder, "authors.json"), "authors")
    assert [tuple(r) for r in authors.orderBy("entry_seq").collect()] == [
        (1, "Ada Vale"), (2, "Bo Reed"), (3, "Ada Vale"), (4, None), (5, "Cy Moss")
    ]
    names = {r.author_name: (r.first_seq, r.listings) for r in catalogs.read_author_catalog(authors).collect()}
    assert names == {"Ada Vale": (1, 2), "Bo Reed": (2, 1), "Cy Moss": (5, 1)}
    titles = catalogs.read_listing_json(spark, os.path.join(folder, "titles.json"), "titles")
    flagged = {r.seq: (r.is_blank, r.repeat_of) for r in catalogs.read_title_catalog(titles).collect()}
    assert flagged == {1: (False, None), 2: (True, None), 3: (False, None), 4: (False, 1)}
