"""Versioned table storage in the cluster's shared checkpoint folder.

Jobs that change tables never write over what they read: each write goes to a
fresh version folder under ``<root>/<table>/``, and the caller reads it back.
A failed run leaves every earlier version intact.  The root is the session's
``spark.checkpoint.dir`` (a folder all executors share); a local-mode session
without one gets a fresh scratch folder so that tests and single-machine runs
work.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session; only a local-mode session with no setting gets its
    own scratch folder, because a machine-local folder is wrong on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="quire-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_version_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    base = (root or storage_root(spark)).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/tables/{table}/v{stamp}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, table: str, root: str | None = None, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return it read back.

    Reading back cuts the lineage, so later stages start from stored files
    instead of recomputing the plan (and repeating its side effects).
    """
    spark = df.sparkSession
    path = new_version_path(spark, table, root)
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Append a table to a database through Spark's JDBC writer."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, split into ranges of ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
