"""Record ids and landing-row selection.

``assign_unique_id`` numbers rows 1..N in a stated order without funnelling the table through
one task: the rows are range-partitioned on the order, sorted within partitions, tagged with
their position and written once; positions are counted per partition and turned into ids by
adding per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.session import snapshot

PROVIDER_KEY = ("data_provider_origin_id", "data_provider_company_id")
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def assign_unique_id(df: DataFrame, order_by: str | list[str] = "ingest_seq", out: str = "unique_id",
                     partitions: int | None = None,
                     derive: Callable[[DataFrame], DataFrame] | None = None, compression: str | None = None) -> DataFrame:
    """Add ``out`` = 1..N in ascending ``order_by`` (a column or a list of columns); rows with
    equal order values are copies.

    The numbering does not depend on the input partitioning or file order. The positions are
    written with the rows once; the ids are then a projection over that fixed data (partition
    offsets plus the position in the partition), so every later read sees the same ids.

    ``derive`` adds or drops columns of the ordered rows before they are written. It must keep every row once,
    and the columns that it doesn't know. ``compression`` is the Parquet codec of these rows.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    ordered = df.repartitionByRange(n_parts, *[F.col(c) for c in order]).sortWithinPartitions(*order)
    # The position (partition, row) is fixed once by writing it with the rows.
    placed = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = snapshot(derive(placed) if derive else placed, "numbered", compression)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: what reaches the driver is bounded by the partition count.
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1))).collect())
    offsets, running = [0] * (counts[-1][0] + 1 if counts else 1), 0
    for p, n in counts:
        offsets[p] = running
        running += n
    # Constant, so every row reads it by position.
    offset = F.get(F.array(*(F.lit(n).cast("bigint") for n in offsets)), part.cast("int"))
    return tagged.withColumn(out, (offset + local + 1).cast("bigint")).drop("_mid")


def drop_exact_repeats(landing: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """One row per arrival: copies of a batch loaded twice share ``key`` and every column."""
    return landing.dropDuplicates([key])


def latest_by_provider_key(landing: DataFrame, keys=PROVIDER_KEY, order_by: str = "ingest_seq") -> DataFrame:
    """Keep the last arrival per provider key, as the replacing storage did.

    Arrival order alone decides; ``updated_at`` does not. Rows with a NULL key part have no key
    and are kept once per arrival.
    """
    keys = list(keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = landing.where(has_key)
    cols = landing.columns
    latest = keyed.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order_by)).alias("_row")).select("_row.*")
    keyless = drop_exact_repeats(landing.where(~has_key), order_by)
    return latest.select(*cols).unionByName(keyless.select(*cols))
