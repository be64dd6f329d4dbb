"""Jobs that run operators over a corpus folder: each takes (spark, path)."""
