"""Where jobs put the data they materialise.

Lineage is cut with reliable checkpoints or with tables written below the shared folder that the
session names in ``spark.checkpoint.dir``. Written tables go to ``firmlink.tables.dir`` when that
setting exists, else to ``<checkpoint dir>/firmlink_tables``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) may use a fresh local folder; a cluster
        # session must name a shared one.
        d = tempfile.mkdtemp(prefix="firmlink-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "firmlink needs a shared checkpoint folder: set spark.checkpoint.dir on the session"
        )
    return d


def tables_dir(spark: SparkSession) -> str:
    d = spark.conf.get("firmlink.tables.dir", None)
    if d:
        return d.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/firmlink_tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one run's intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/firmlink_scratch/{name}-{uuid.uuid4().hex}"


def snapshot(df: DataFrame, name: str = "snapshot", compression: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet below the shared checkpoint folder and read it back.

    Used where later steps read a result several times or where the result must not change
    between reads (sampled range boundaries, ids). The plan runs once (a reliable RDD checkpoint
    would run it twice unless cached), lineage is cut, and a lost executor re-reads the files
    instead of recomputing the plan. Later reads get column pruning and filter pushdown.
    ``compression`` is a Parquet codec, by default that of the session.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.option("compression", compression) if compression else df.write
    writer.parquet(path)
    return spark.read.parquet(path)
