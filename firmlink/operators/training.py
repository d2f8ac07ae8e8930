"""Unsupervised training of the match model (Fellegi-Sunter m and u, and the prior).

* prior: deterministic pairs divided by their assumed recall, over all N(N-1)/2 pairs.
* u: level frequencies among the pairs of a fixed-size hash-ordered sample of records.
* m: expectation-maximisation over blocked pairs. With u fixed, a pair's term-frequency
  weight is a constant, so the pairs are reduced once on Spark to a histogram keyed by the
  comparison vector and that weight. Every EM round then works on that histogram, which is exact,
  by one Spark aggregation over the written table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators import blocking, compare
from firmlink.session import snapshot
from firmlink.settings import Comparison


@dataclass
class Model:
    """A trained or saved match model: prior plus m and u per comparison and level."""
    prior: float
    m: dict[str, dict[int, float]]
    u: dict[str, dict[int, float]]
    comparisons: tuple[Comparison, ...] = settings.COMPARISONS
    trace: list[dict] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c.column, lvl, float(self.m[c.column][lvl]), float(self.u[c.column][lvl]), float(self.prior))
                for c in self.comparisons for lvl in c.levels]
        return spark.createDataFrame(
            rows, "comparison string, level int, m_probability double, u_probability double, prior double")


def odds(p: float) -> float:
    return p / (1.0 - p)


def from_odds(o: float) -> float:
    return o / (1.0 + o)


def sample_size(max_pairs: int = settings.MAX_SAMPLED_PAIRS) -> int:
    r = int((1 + math.isqrt(1 + 8 * max_pairs)) // 2)
    while r * (r - 1) // 2 > max_pairs:
        r -= 1
    while (r + 1) * r // 2 <= max_pairs:
        r += 1
    return r


def estimate_prior(records: DataFrame, recall: float = settings.DETERMINISTIC_RECALL) -> DataFrame:
    """One row: records, deterministic_pairs and the prior match probability."""
    n = records.count()
    d = blocking.count_deterministic_pairs(records)
    spark = records.sparkSession
    prior = None
    if n >= 2:
        raw = (d / recall) / (n * (n - 1) / 2)
        if raw > 1:
            raise ValueError(f"prior estimate {raw} exceeds 1: the deterministic rules are too loose")
        prior = min(max(raw, settings.PRIOR_CLAMP), 1 - settings.PRIOR_CLAMP)
    return spark.createDataFrame([(n, d, prior)], "records bigint, deterministic_pairs bigint, prior double")


def sample_pairs(records: DataFrame, comparisons=settings.COMPARISONS,
                 max_pairs: int = settings.MAX_SAMPLED_PAIRS) -> DataFrame:
    """All pairs among the r records with the smallest md5 of their id text.

    The sample has at most r rows, r(r-1)/2 <= max_pairs, whatever the table size, so it is
    broadcast and paired by a bounded nested loop.
    """
    r = sample_size(max_pairs)
    cols = [c.column for c in comparisons]
    sample = records.select("unique_id", *cols).orderBy(F.md5(F.col("unique_id").cast("string"))).limit(r)
    # The sorted sample is one partition; dealt out again, its pairs are compared on all cores.
    left = sample.select(F.col("unique_id").alias("unique_id_l"), *[F.col(c).alias(f"{c}_l") for c in cols]).repartition(
        records.sparkSession.sparkContext.defaultParallelism)
    right = sample.select(F.col("unique_id").alias("unique_id_r"), *[F.col(c).alias(f"{c}_r") for c in cols])
    return left.join(F.broadcast(right), F.col("unique_id_l") < F.col("unique_id_r"))


def estimate_u(records: DataFrame, comparisons=settings.COMPARISONS,
               max_pairs: int = settings.MAX_SAMPLED_PAIRS) -> DataFrame:
    """(comparison, level, u_probability) with 0.5 added to every level's count."""
    vectors = compare.comparison_vectors(sample_pairs(records, comparisons, max_pairs), comparisons)
    counts = compare.levels_long(vectors, comparisons).where(F.col("level") >= 0).groupBy(
        "comparison", "level").agg(F.count(F.lit(1)).alias("n"))
    grid = compare.level_grid(records.sparkSession, comparisons)
    n_levels = F.count(F.lit(1)).over(_by_comparison())
    full = grid.join(counts, ["comparison", "level"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    full = full.withColumn("_tot", F.sum("n").over(_by_comparison())).withColumn("_levels", n_levels)
    return full.select("comparison", "level", (
        (F.col("n") + 0.5) / (F.col("_tot") + 0.5 * F.col("_levels"))).alias("u_probability"))


def _by_comparison():
    from pyspark.sql import Window
    return Window.partitionBy("comparison")


def u_dict(u: DataFrame) -> dict[str, dict[int, float]]:
    out: dict[str, dict[int, float]] = {}
    for row in u.collect():
        out.setdefault(row["comparison"], {})[int(row["level"])] = float(row["u_probability"])
    return out


def default_m(cmp: Comparison) -> dict[int, float]:
    others = [lvl for lvl in cmp.levels if lvl != cmp.top]
    m = {lvl: 0.05 / len(others) for lvl in others}
    m[cmp.top] = 0.95
    return m


def pair_histogram(vectors: DataFrame, comparisons, u) -> DataFrame:
    """(g_<c>, tf_weight, n): pairs grouped by comparison vector and the weight of their exact values' frequencies."""
    weight = F.lit(0.0)
    for c in comparisons:
        weight = weight + F.when(F.col(f"gamma_{c.column}") == c.top, F.log2(
            F.lit(u[c.column][c.top]) / F.col(f"tf_{c.column}_l"))).otherwise(0.0)
    return vectors.groupBy(*(F.col(f"gamma_{c.column}").alias(f"g_{c.column}") for c in comparisons), weight.alias("tf_weight")).agg(
        F.count(F.lit(1)).alias("n"))


def _round_query(comparisons) -> str:
    """SQL of one EM round: the pairs that match, in total and for each level of each comparison.

    ``:weights`` holds the prior's weight, then those of each comparison's levels from -1 on. They are data, so
    every round has the same text and runs the code that was compiled for the first.
    """
    first, looked_up, sums = 1, [], []
    for c in comparisons:
        looked_up.append(f":weights[{first + 1} + `g_{c.column}`]")
        first += len(c.levels) + 1
        sums += [f"sum(if(`g_{c.column}` = {level}, matching, 0D))" for level in c.levels]
    weight = " + ".join([":weights[0]", "tf_weight", *looked_up])
    return f"SELECT array(sum(matching), {', '.join(sums)}) AS sums FROM (SELECT *, n / (1 + pow(2D, -({weight}))) AS matching FROM {{hist}})"


def _em_rounds(hist: DataFrame, comparisons, m, u, session_prior, max_rounds, tol, trace, session):
    total = hist.agg(F.sum("n")).first()[0] or 0
    query = _round_query(comparisons)
    for rnd in range(1, max_rounds + 1):
        weights = [math.log2(odds(session_prior))]
        for c in comparisons:
            weights += [0.0, *(math.log2(m[c.column][level] / u[c.column][level]) for level in c.levels)]
        sums = hist.sparkSession.sql(query, args={"weights": weights}, hist=hist).first()["sums"]
        matching, by_level = sums[0] or 0.0, iter(sums[1:])
        delta = 0.0
        for c in comparisons:
            found = [next(by_level) or 0.0 for _ in c.levels]
            for level, value in zip(c.levels, found):
                value = max(value / sum(found) if sum(found) > 0 else m[c.column][level], settings.M_FLOOR)
                delta = max(delta, abs(value - m[c.column][level]))
                m[c.column][level] = value
        new_prior = matching / total if total else session_prior
        delta = max(delta, abs(new_prior - session_prior))
        session_prior = new_prior
        trace.append({"session": session, "round": rnd, "max_change": delta, "session_prior": session_prior})
        if delta < tol:
            break
    return m, session_prior


def em_session(vectors: DataFrame, comparisons, m_start, u, session_prior: float,
               max_rounds: int = settings.EM_MAX_ROUNDS, tol: float = settings.EM_TOLERANCE,
               trace: list | None = None, session: int = 1):
    """Run EM rounds over scored pair vectors; returns (m, session prior)."""
    trace = trace if trace is not None else []
    m = {c.column: dict(m_start[c.column]) for c in comparisons}
    # Pairs are compared once; each round then reads the written histogram.
    hist = snapshot(pair_histogram(vectors, comparisons, u), "histogram")
    return _em_rounds(hist, comparisons, m, u, session_prior, max_rounds, tol, trace, session)


def linkage_payload(comparisons=settings.COMPARISONS) -> list[str]:
    return [c.column for c in comparisons] + [f"tf_{c.column}" for c in comparisons]


def blocked_vectors(records_tf: DataFrame, block_columns, comparisons,
                    slice_rows: int = settings.SLICE_ROWS) -> DataFrame:
    pairs = blocking.block_pairs(records_tf, block_columns, linkage_payload(comparisons), slice_rows=slice_rows)
    return compare.comparison_vectors(compare.with_shared_frequencies(pairs, comparisons), comparisons)


def estimate_m(records_tf: DataFrame, prior: float, u: dict, block_columns=("domain",),
               comparisons=settings.COMPARISONS, m_start: dict | None = None,
               session_prior: float | None = None, trace: list | None = None, session: int = 1,
               slice_rows: int = settings.SLICE_ROWS):
    """One EM session over pairs blocked on ``block_columns``; compared columns that are
    blocked are left out. Returns (m for the estimated comparisons, session prior)."""
    used = tuple(c for c in comparisons if c.column not in block_columns)
    dropped = [c for c in comparisons if c.column in block_columns]
    start = {c.column: (m_start or {}).get(c.column) or default_m(c) for c in used}
    if session_prior is None:
        o = odds(prior)
        for c in dropped:
            o *= default_m(c)[c.top] / u[c.column][c.top]
        session_prior = from_odds(o)
    vectors = blocked_vectors(records_tf, block_columns, used, slice_rows)
    return em_session(vectors, used, start, u, session_prior, trace=trace, session=session)


def m_frame(spark: SparkSession, m: dict, comparisons) -> DataFrame:
    rows = [(c.column, lvl, float(m[c.column][lvl])) for c in comparisons if c.column in m for lvl in c.levels]
    return spark.createDataFrame(rows, "comparison string, level int, m_probability double")


def train_model(records_tf: DataFrame, records: DataFrame | None = None, comparisons=settings.COMPARISONS,
                slice_rows: int = settings.SLICE_ROWS) -> Model:
    """prior, u by sampling, m from a session blocked on domain and one blocked on raw name.

    The final m of a level is the median over the sessions that estimated it.
    """
    base = records if records is not None else records_tf
    prior = estimate_prior(base).first()["prior"]
    if prior is None:  # fewer than two records: there is no pair that the model could score
        prior = settings.PRIOR_CLAMP
    u = u_dict(estimate_u(base, comparisons))
    trace: list[dict] = []
    m1, _ = estimate_m(records_tf, prior, u, ("domain",), comparisons, trace=trace, session=1,
                       slice_rows=slice_rows)
    m2, _ = estimate_m(records_tf, prior, u, ("name",), comparisons, m_start=m1, session_prior=prior,
                       trace=trace, session=2, slice_rows=slice_rows)
    final = {}
    for c in comparisons:
        runs = [s[c.column] for s in (m1, m2) if c.column in s]
        final[c.column] = {lvl: float(np.median([r[lvl] for r in runs])) for lvl in c.levels}
    return Model(prior=prior, m=final, u=u, comparisons=tuple(comparisons), trace=trace)
