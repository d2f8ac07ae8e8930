"""Connected components of a pair graph, each labelled by its smallest record id.

Large-star / small-star rounds (Kiveris et al., 2014) on an edge DataFrame, each round
checkpointed to cut lineage. The loop stops only at the exact fixed point, when the edges form
stars around each component's smallest node; a partial result is never returned.

Before the first round, every task replaces its edges, a bounded number at a time, by stars that
connect the same nodes. Pairs of one cluster mostly lie together, so edges shrink from the number
of pairs to about that of records before any of them is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.session import snapshot

#: A node with more than one in so many of all edge ends is a hub.
HUBS = 1000
#: Edges that a task replaces by stars at a time.
STAR_EDGES = 500_000


def _star_of_each(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest one that it is connected with, itself left out."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[:len(src)], ends[len(src):]
    low = np.arange(len(nodes))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def connected() -> pa.RecordBatch:
        edges = pa.Table.from_batches(held)
        ends = _star_of_each(*(column.to_numpy() for column in edges.columns))
        return pa.RecordBatch.from_arrays([pa.array(end, field.type) for end, field in zip(ends, edges.schema)], schema=edges.schema)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= STAR_EDGES:
            yield connected()
            held.clear()
    if held:
        yield connected()


def _orient(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def _minima(rows: DataFrame, ends: int, hubs: bool) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the least ``dst`` of their ``src`` as ``low``, and these minima alone.

    ``hubs`` says whether there may be any: nodes on at least one in ``HUBS`` of all ``ends``. There can't be more than ``HUBS``, so their minima
    are broadcast and their edges stay where they are. No task gathers more edges of a node than that share.
    """
    minima = rows.groupBy("src").agg(F.min("dst").alias("low"), F.count("*").alias("edges"))
    if not hubs:
        return rows.join(minima.select("src", "low"), "src"), minima.select("src", "low")
    hub = F.col("edges") * HUBS >= ends
    hubs = F.broadcast(minima.where(hub).select("src", "low"))
    others = rows.join(hubs, "src", "left_anti").join(minima.where(~hub).select("src", "low"), "src")
    return rows.join(hubs, "src").unionByName(others), minima.select("src", "low")


def _large_star(e: DataFrame, edges: int, hubs: bool) -> DataFrame:
    both = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return _minima(both, 2 * edges, hubs)[0].where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.least("low", "src").alias("dst")).distinct()


def _small_star(e: DataFrame, edges: int, hubs: bool) -> DataFrame:
    # e is oriented src > dst; each node links its smaller neighbours and itself to their minimum.
    rows, minima = _minima(e, edges, hubs)
    moved = rows.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(minima.withColumnRenamed("low", "dst")).where(F.col("src") != F.col("dst")).distinct()


def _shape(e: DataFrame) -> tuple[bool, int]:
    """Whether every node has one smaller neighbour at most, and none if it is itself one; and the most edges of a node."""
    ends = e.select(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        e.select(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"), F.count("*").alias("edges"))
    longest, most = nodes.agg(F.max(F.col("up") + F.col("down")), F.max("edges")).first()
    return (longest or 0) <= 1, most or 0


def connected_components(edges: DataFrame, a: str = "unique_id_l", b: str = "unique_id_r",
                         max_rounds: int | None = None) -> DataFrame:
    """(unique_id, cluster_id) for every node on an edge; cluster_id is the component minimum."""
    ends = edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where("src <> dst")
    e = snapshot(ends.mapInArrow(_stars, ends.schema).distinct())
    rounds = 0
    edges = e.count()  # from the files' footers; no round adds edges
    while True:
        done, most = _shape(e)
        if done:
            break
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        hubs = most * HUBS >= edges  # neither step gives a node more edges to smaller ones than it has now
        e = snapshot(_small_star(_orient(_large_star(e, edges, hubs), "src", "dst"), edges, hubs))
    roots = e.select(F.col("dst").alias("unique_id")).distinct().withColumn("cluster_id", F.col("unique_id"))
    leaves = e.select(F.col("src").alias("unique_id"), F.col("dst").alias("cluster_id"))
    return leaves.unionByName(roots)


def cluster_pairs(scored: DataFrame, threshold: float = settings.CLUSTER_THRESHOLD) -> DataFrame:
    """Components of the pairs with match_probability >= threshold."""
    return connected_components(scored.where(F.col("match_probability") >= F.lit(threshold)))


def attach_clusters(records: DataFrame, components: DataFrame) -> DataFrame:
    """Every record with its cluster id; a record on no edge is its own cluster."""
    return records.join(components, "unique_id", "left").withColumn(
        "cluster_id", F.coalesce(F.col("cluster_id"), F.col("unique_id")))
