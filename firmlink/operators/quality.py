"""Declared data checks: not-null, unique and positive, with their failing rows kept."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from firmlink.session import table_path

RESULT_TYPE = StructType([
    StructField("check_name", StringType(), False),
    StructField("failures", LongType(), False),
    StructField("passed", BooleanType(), False),
])


@dataclass(frozen=True)
class Check:
    name: str
    failing: DataFrame  # the rows that break the check


def check_not_null(df: DataFrame, table: str, columns) -> list[Check]:
    """One check per column: rows where it is NULL ('' is a value)."""
    return [Check(f"{table}.{c}.not_null", df.where(F.col(c).isNull())) for c in columns]


def check_unique(df: DataFrame, table: str, column: str) -> list[Check]:
    """Rows whose non-NULL value occurs more than once."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select(column)
    return [Check(f"{table}.{column}.unique", df.join(repeated, column, "left_semi"))]


def check_positive(df: DataFrame, table: str, column: str) -> list[Check]:
    """Rows whose value is zero or negative (NULL is not a failure)."""
    return [Check(f"{table}.{column}.positive", df.where(F.col(column) <= 0))]


def run_checks(groups, store: str = "data_tests") -> DataFrame:
    """Write each check's failing rows below the session's table folder and report the counts."""
    checks = [c for g in groups for c in g]
    if not checks:
        raise ValueError("no checks")
    spark = checks[0].failing.sparkSession
    rows = []
    for c in checks:
        path = table_path(spark, f"{store}/{c.name}")
        c.failing.write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count()
        rows.append((c.name, n, n == 0))
    return spark.createDataFrame(rows, RESULT_TYPE)
