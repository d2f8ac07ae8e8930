"""Exact copies found by sorting the texts themselves.

Rows are range-partitioned at sampled splitters and sorted on disk as far as memory is short, so
that equal texts lie next to each other, and each text is compared in full with the one before it.
The sort key ends in the row's id: a text with very many copies fills several partitions instead
of one. Runs of copies that meet at a partition's edge are put together afterwards; there are at
most two of them per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.texts import documents
from firmlink.session import snapshot

#: Splitters are sampled from so many first characters and a hash, never from whole texts, which
#: bounds what the sample brings to the driver. Whole texts are sorted and compared.
SPLITTER_CHARS = 64

_RUNS = "doc_id bigint, text_sha256 string, keep_id bigint, group_size bigint, at_edge boolean, opens boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a sorted partition with the size and smallest rank of its run of equal texts."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
                        ("group_size", pa.int64()), ("at_edge", pa.bool_()), ("opens", pa.bool_())])

    def rows(ids: list, digest: str, edge: bool) -> pa.RecordBatch:
        size = len(ids)
        keep = next((i for i in ids if i is not None), None)  # ids come in the order of preference
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([digest] * size), pa.array([keep] * size, pa.int64()),
            pa.array([size] * size, pa.int64()), pa.array([edge] * size), pa.array([True] + [False] * (size - 1))],
            schema=schema)

    text, ids, first = None, [], True
    ready: list[pa.RecordBatch] = []
    for batch in batches:
        for row_id, row_text in zip(batch.column(0).to_pylist(), batch.column(1)):
            row_text = row_text.as_py()
            if row_text != text:
                if ids:
                    ready.append(rows(ids, hashlib.sha256(text.encode()).hexdigest(), first))
                    first = False
                text, ids = row_text, []
            ids.append(row_id)
        if ready:
            yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
            ready = []
    if ids:
        yield rows(ids, hashlib.sha256(text.encode()).hexdigest(), True)


def mark_copies(docs: DataFrame, normalise=lambda text: text, keep_largest: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``normalise`` turns the text column into what is compared; NULL counts as empty. Of equal
    texts the row with the smallest id stays, or the largest with ``keep_largest``. Rows that
    repeat an id with the same text are copies that share the flag ``kept``. A row without an id
    counts in its group and stays only if no row of the group has an id.
    """
    spark = docs.sparkSession
    text: Column = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"))
    by_id = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    start, mixed = F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, start, mixed, by_id).sortWithinPartitions(start, mixed, "text", by_id)
    runs = snapshot(ordered.mapInArrow(_runs, _RUNS), "copies")
    best = F.max if keep_largest else F.min
    edges = runs.where("at_edge AND opens").groupBy("text_sha256").agg(
        best("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"))
    # At most two runs per partition lie at an edge, so this side is small at any scale.
    whole = runs.join(F.broadcast(edges), "text_sha256", "left")
    keep_id = F.coalesce("all_keep", "keep_id")
    return whole.select("doc_id", keep_id.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with the same text; the latest document of each group stays."""
    return mark_copies(documents(spark, base), keep_largest=True)


#: The same groups by hash aggregation, for comparison on small tables.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
