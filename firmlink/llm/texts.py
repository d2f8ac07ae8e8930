"""What the document operators share: the word pattern, row-wise text functions, bounded memos."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlink.sources.tables import table

#: A word is a run of anything but the six ASCII white-space characters. In Python,
#: ``text.encode().split()`` gives the same words.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "documents")


def count_words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart by id and text, so that rows without an id or with a repeated one are
    matched to their own results."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def by_key(docs: DataFrame, results: DataFrame, how: str, id_col: str, text_col: str) -> DataFrame:
    """Joins ``docs`` to ``results``, whose column ``key`` is a ``document_key``. Columns of ``docs``
    are then in ``docs.*`` and the others in ``results.*``, so equal names don't clash."""
    key = document_key(id_col, text_col)
    same = key["id"].eqNullSafe(F.col("results.key.id")) & (key["text_hash"] == F.col("results.key.text_hash"))
    return docs.alias("docs").join(results.alias("results"), same, how)


class Memo(dict):
    """Results of ``make`` by argument. It forgets everything once it holds ``limit`` entries, so
    a worker's memory stays bounded however many different words it meets."""

    def __init__(self, make: Callable, limit: int = 500_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def map_texts(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], fields: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the values that a function of its text returns.

    ``start`` is called once per task and returns that function. NULL texts count as empty.
    ``fields`` names the values as a DDL string. Other input columns are not read.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([docs.schema[id_col], *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            rows = [of_text(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([row[i] for row in rows], arrow.field(i + 1).type)
                       for i in range(len(added.fields))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
