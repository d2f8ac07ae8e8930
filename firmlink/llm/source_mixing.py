"""Mixes document sources to target weights, with a cap on how often a source is repeated.

Each source's target is its share by weight of all words, but at most ``max_epochs`` times its own
size. What capped sources leave over goes to the others by weight. That is water rising in vessels
of different height: one level gives every target as ``min(cap, level * weight)``.

A source whose target is 2.3 times its size is taken twice whole, and documents in the order of a
seeded hash make up the remaining 0.3. The document at the border is taken in part, so the words
taken equal the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink.llm.texts import by_key, count_words, document_key, documents
from firmlink.session import snapshot

#: Documents of a source are dealt into so many slices by hash. Only the slice at the border of
#: the fractional repetition is put in order; the others are taken or left whole.
SLICES = 4096


def target_sizes(sizes: DataFrame, max_epochs: float = 3.0, weights: Column | None = None) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    ``weights`` is an expression over ``place``, the source's place by code point from 0, NULL last;
    by default sources weigh 1, 2, 3 and again 1, 2, 3. A source without words gets target 0.
    """
    weight = F.col("place") % 3 + 1 if weights is None else weights
    # These windows hold one row per source, not per document.
    everything = Window.partitionBy()
    placed = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    capped = placed.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * max_epochs)
    fill = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    full_before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    # The level if exactly the sources before this one are full; the true level is the highest.
    levels = capped.withColumn("level", (total - full_before) / weight_left)
    return levels.select("source", "source_size",
                         F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: Column | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``size`` is the text's number of words (0 for NULL), ``taken`` how many words of it the mix
    holds, repeats counted: at most ``ceil(max_epochs) * size``. Equal seeds give equal mixes.
    Rows with a NULL source form a source; rows that repeat an id are taken one by one.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = snapshot(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                count_words(F.col(text_col)).alias("size"), order.alias("order")), "sizes")
    slice_of = F.pmod(F.col("order"), F.lit(SLICES))
    # One row per source and slice, summed before the shuffle, so a huge source does no harm.
    slices = snapshot(rows.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words")), "slices")
    targets = target_sizes(slices.groupBy("source").agg(F.sum("words").alias("source_size")), max_epochs, weights)
    goal = F.round("target").cast("bigint")
    parts = targets.withColumn("whole", F.coalesce(F.floor(goal / F.nullif("source_size", F.lit(0))), F.lit(0))).withColumn(
        "rest", goal - F.col("whole") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    upto = slices.withColumn("before", before).withColumnRenamed("source", "of")
    border = parts.join(upto, parts["source"].eqNullSafe(upto["of"]) & (F.col("before") <= F.col("rest"))).groupBy(
        F.col("source").alias("mixed"), "source_size", "target", "whole", "rest").agg(
        F.max(F.struct("slice", "before")).alias("border"))
    joined = rows.join(border, rows["source"].eqNullSafe(border["mixed"])).withColumn("slice", slice_of)
    at_border = F.col("slice") == F.col("border.slice")
    extra = F.when(F.col("slice") < F.col("border.slice"), F.col("size")).otherwise(F.lit(0))
    whole_slices = joined.where(~at_border).withColumn("extra", extra)
    inside = Window.partitionBy("source").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("border.before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    border_slice = joined.where(at_border).withColumn("extra", F.greatest(F.lit(0), F.least("size", room)))
    taken = (F.col("whole") * F.col("size") + F.col("extra")).cast("bigint")
    return whole_slices.unionByName(border_slice).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def repeat_to_mix(docs: DataFrame, max_epochs: float = 3.0, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, and without rows that it doesn't take.

    Documents are repeated whole: the one at a source's border counts if at least half of it is taken.
    """
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"),
                        F.col(source_col).alias("source"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = mix(keyed, max_epochs, seed, "key", "text", "source").where("taken > 0").groupBy(
        F.col("doc_id").alias("key")).agg(F.max(times).alias("times"))
    repeated = by_key(docs, mixed, "inner", id_col, text_col).select(
        "docs.*", F.explode(F.array_repeat(F.lit(True), F.col("results.times"))).alias("results.copy"))
    return repeated.drop("results.copy")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes at weights 1, 2, 3 and 3 epochs at most."""
    return mix(documents(spark, base))
