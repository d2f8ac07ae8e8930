"""Readers for the input tables of a resolution run.

Every table is one Parquet dataset below a base folder, named after the table. Column pruning
and filters reach the Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING = "company_landing"
CSV_LINES = "landing_csv_lines"
MODELS = "match_models"
WEIGHTS = "match_weights"
SUFFIXES = "domain_suffixes"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has cores.

    A small table stored as one file or row group is read by one task; its row-wise work
    (regular expressions over names and domains) then runs on one core. Large tables already
    come in many splits and are returned as they are. Rows move only if at least three quarters
    of the cores would stand idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df


def landing(spark: SparkSession, base: str) -> DataFrame:
    return spread(table(spark, base, LANDING))


def suffixes(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, SUFFIXES)


def models(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, MODELS)


def weights(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, WEIGHTS)


def csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread(table(spark, base, CSV_LINES))
