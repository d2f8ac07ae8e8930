"""Versions of keyed records over time.

A key may have any number of rows. They are numbered in order and cut into slices, each with the row before and
after it, so that neighbours are compared without gathering a key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.operators.ids import assign_unique_id

SLICE_ROWS = 100_000


def _in_slices(rows: DataFrame, order: list[str], slice_rows: int) -> DataFrame:
    """``rows`` with their ``_place`` in ``order``, once per ``_slice`` that needs them; ``_own`` is their own one."""
    slice_of = lambda place: F.floor(place / slice_rows)
    place = F.col("_place")
    return assign_unique_id(rows, order, out="_place").withColumn("_own", slice_of(place)).withColumn(
        "_slice", F.explode(F.array_distinct(F.array(slice_of(place - 1), slice_of(place), slice_of(place + 1)))))


def versions(rows: DataFrame, keys: list[str], time: str, values: list[str], arrival: str,
             slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per version: keys, valid_from, valid_to, values, changed and deliveries.

    A key's rows count in order of ``time``; of those with one time, only the one with the greatest ``arrival``
    does. A version begins with a key's first row and wherever one of ``values`` differs from the row before, NULL
    being a value like any other. ``changed`` names these values; ``deliveries`` are the version's rows.
    ``valid_to`` is the start of the next version, NULL for the last one. Neither keys nor times are NULL.
    """
    counted = rows.groupBy(*keys, time).agg(F.max_by(F.struct(*values), arrival).alias("_values"))
    key, in_slice = F.struct(*keys), Window.partitionBy("_slice").orderBy("_place")
    before, after = F.lag(F.struct(key.alias("key"), "_values")).over(in_slice), F.lead(key).over(in_slice)
    different = F.filter(F.array(*(F.when(~F.col(f"_values.{c}").eqNullSafe(F.col(f"_before._values.{c}")), F.lit(c))
                                   for c in values)), lambda c: c.isNotNull())
    compared = _in_slices(counted, [*keys, time], slice_rows).withColumns({"_before": before, "_after": after}).where(
        "_slice = _own").withColumn("_first", ~F.col("_before.key").eqNullSafe(key)).withColumn(
        "changed", F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(different))
    starts = F.col("_first") | (F.size("changed") > 0)
    # A key's last row tells how long its last version is.
    marks = compared.select(*keys, time, "_values", "changed", starts.alias("_starts"), F.col("_place").alias("_row"),
                            (~F.col("_after").eqNullSafe(key)).alias("_last")).where("_starts OR _last")
    mark = F.struct("_starts", "_row", F.col(time).alias("time"))
    ended = _in_slices(marks, ["_row"], slice_rows).withColumn("_next", F.lead(mark).over(in_slice)).where(
        "_slice = _own AND _starts")
    begins = ~F.col("_last") & F.col("_next._starts")
    rows_to_next = F.col("_next._row") - F.col("_row")
    return ended.select(
        *keys, F.col(time).alias("valid_from"), F.when(begins, F.col("_next.time")).alias("valid_to"),
        *(F.col(f"_values.{c}").alias(c) for c in values), "changed",
        F.when(F.col("_last"), 1).when(begins, rows_to_next).otherwise(rows_to_next + 1).alias("deliveries"))
