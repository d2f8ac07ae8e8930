"""Comparison vectors and term frequencies.

A pair table carries ``<c>_l``/``<c>_r`` for each compared column (the blocking joins carry
them, so no pair-level join back to the records is needed) and ``tf_<c>_l`` when the records
had term frequencies attached before pairing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.similarity import jaro_winkler
from firmlink.session import snapshot
from firmlink.settings import Comparison


#: A value that more than one in so many records have is common.
COMMON_VALUES = 1000
#: What a similarity may lack to a threshold that it reaches when rounded to 9 places.
ROUNDED_UP = 5e-10


def similarity(pairs: DataFrame, column: str = "name_cleaned", out: str = "similarity") -> DataFrame:
    return pairs.withColumn(out, jaro_winkler(F.col(f"{column}_l"), F.col(f"{column}_r")))


def level(cmp: Comparison, left: Column, right: Column, similar: Column) -> Column:
    """Agreement level: -1 either NULL, top equal, then the bands of ``similar`` (rounded to 9 places)."""
    expr = F.when(left.isNull() | right.isNull(), F.lit(-1)).when(left == right, F.lit(cmp.top))
    if not cmp.thresholds:
        return expr.otherwise(F.lit(0)).cast("int")
    for i, t in enumerate(cmp.thresholds):
        expr = expr.when(similar >= F.lit(t - ROUNDED_UP), F.lit(cmp.top - 1 - i))
    return expr.otherwise(F.lit(0)).cast("int")


def comparison_vectors(pairs: DataFrame, comparisons=settings.COMPARISONS) -> DataFrame:
    """Add ``gamma_<c>`` for each comparison. All similarities of a pair are computed in one step."""
    side = lambda c, s: F.col(f"{c.column}_{s}")
    compared = pairs.withColumns({
        f"_similar_{c.column}": jaro_winkler(side(c, "l"), side(c, "r")) for c in comparisons if c.thresholds})
    return compared.withColumns({
        f"gamma_{c.column}": level(c, side(c, "l"), side(c, "r"), F.col(f"_similar_{c.column}") if c.thresholds else F.lit(0))
        for c in comparisons}).drop(*(f"_similar_{c.column}" for c in comparisons))


def term_frequencies(records: DataFrame, columns=settings.COMPARED_COLUMNS) -> DataFrame:
    """(column_name, value, records, tf): each value's share of a column's non-NULL values."""
    long = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))
    # One row per column: the totals table is bounded by the number of columns.
    totals = counts.groupBy("column_name").agg(F.sum("records").alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "records", (F.col("records") / F.col("_total")).alias("tf"))


def term_frequencies_by_run(records: DataFrame, runs: int, columns=settings.COMPARED_COLUMNS) -> DataFrame:
    """(column_name, value, records, tf, tf_by_run): ``term_frequencies`` of all records, and of those that each run sees.

    ``run`` is the first run that sees a record, from 1; the last run sees all.
    """
    long = records.select("run", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(*[F.count_if(F.col("run") <= k).alias(f"_seen{k}") for k in range(1, runs + 1)])
    totals = counts.groupBy("column_name").agg(*[F.sum(f"_seen{k}").alias(f"_total{k}") for k in range(1, runs + 1)])
    shares = [F.try_divide(F.col(f"_seen{k}"), F.col(f"_total{k}")) for k in range(1, runs + 1)]
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", F.col(f"_seen{runs}").alias("records"), shares[-1].alias("tf"), F.array(*shares).alias("tf_by_run"))


def with_term_frequencies(records: DataFrame, tf: DataFrame, columns=settings.COMPARED_COLUMNS, attach: str = "tf") -> DataFrame:
    """Attach ``tf_<c>`` to every record; ``attach`` names what of ``tf`` it holds.

    Each value travels with its record's id alone, so a record is shuffled whole once, however many columns are compared.

    A value with at least one in ``COMMON_VALUES`` of all records of its column is common. There can't be more
    than ``COMMON_VALUES`` per column, so they are broadcast, and no task gathers the records of one.
    """
    tf, key = snapshot(tf, "term_frequencies", settings.RECORD_COMPRESSION), ["column_name", "value"]
    common = F.broadcast(tf.where(F.col("tf") * COMMON_VALUES >= 1).select(*key, attach))
    others = tf.where(F.col("tf") * COMMON_VALUES < 1).select(*key, attach)
    values = records.select("unique_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))).where("value IS NOT NULL")
    found = values.join(common, key).unionByName(values.join(common, key, "left_anti").join(others, key))
    by_record = found.groupBy("unique_id").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col(attach))).alias(f"tf_{c}") for c in columns])
    return records.join(by_record, "unique_id", "left")


def with_shared_frequencies(pairs: DataFrame, comparisons=settings.COMPARISONS) -> DataFrame:
    """``tf_<c>_l`` as both records know it, which only differs where their values do and nothing reads it.

    As both sides of a pair are then asked for the same columns, pairing can shuffle the records once for both.
    """
    return pairs.withColumns({f"tf_{c.column}_l": F.greatest(f"tf_{c.column}_l", f"tf_{c.column}_r") for c in comparisons})


def gamma_columns(comparisons=settings.COMPARISONS) -> list[str]:
    return [f"gamma_{c.column}" for c in comparisons]


def levels_long(vectors: DataFrame, comparisons=settings.COMPARISONS) -> DataFrame:
    """One row per pair and comparison: (comparison, level)."""
    return vectors.select(F.explode(F.array(*[
        F.struct(F.lit(c.column).alias("comparison"), F.col(f"gamma_{c.column}").alias("level"))
        for c in comparisons])).alias("_g")).select("_g.*")


def level_grid(spark, comparisons=settings.COMPARISONS) -> DataFrame:
    rows = [(c.column, lvl) for c in comparisons for lvl in c.levels]
    return spark.createDataFrame(rows, "comparison string, level int")
