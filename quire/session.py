"""A Spark session set up for corpus jobs.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns joins with a small side into broadcasts at run time, and
splits partitions of a join key that holds a large share of the rows (one
long poem, one common title).  ``build_session`` sets those options and the
UTC session time zone explicitly, so a cluster default cannot switch them off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CORPUS_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quire",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the corpus settings.

    ``checkpoint_dir`` must be a folder every executor can reach (it holds
    written table versions and checkpoints); ``shuffle_partitions`` should
    give partitions of roughly 128 MB at the corpus size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(CORPUS_SETTINGS)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
