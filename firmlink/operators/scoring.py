"""Fellegi-Sunter scoring of candidate pairs and saved-model loading."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.operators.training import Model


def latest_model(models: DataFrame, weights: DataFrame, comparisons=settings.COMPARISONS) -> tuple[int, Model]:
    """The saved model with the latest ``trained_at``: its id and parameters.

    The weights of one model are one row per comparison level, so they are few by nature.
    """
    top = models.orderBy(F.desc("trained_at"), F.desc("model_id")).limit(1).first()
    m: dict[str, dict[int, float]] = {}
    u: dict[str, dict[int, float]] = {}
    for r in weights.where(F.col("model_id") == top["model_id"]).collect():
        m.setdefault(r["comparison"], {})[int(r["level"])] = float(r["m_probability"])
        u.setdefault(r["comparison"], {})[int(r["level"])] = float(r["u_probability"])
    return int(top["model_id"]), Model(prior=float(top["prior"]), m=m, u=u, comparisons=tuple(comparisons))


def match_weight(model: Model, comparisons=None) -> Column:
    """Prior weight + log2(m/u) of each non-NULL level + log2(u_exact/tf) of each exact level."""
    comparisons = comparisons or model.comparisons
    w = F.lit(math.log2(model.prior / (1.0 - model.prior)))
    for c in comparisons:
        g, m, u = F.col(f"gamma_{c.column}"), model.m[c.column], model.u[c.column]
        # Looked up by level, which a filter on the weight computes again, so it should stand here only twice.
        by_level = F.array(*(F.lit(math.log2(m[level] / u[level]) if level in m else 0.0) for level in range(-1, c.top + 1)))
        tf_term = F.when(g == c.top, F.log2(F.lit(u[c.top]) / F.col(f"tf_{c.column}_l"))).otherwise(0.0)
        w = w + F.get(by_level, g + 1) + tf_term
    return w


def score_pairs(vectors: DataFrame, model: Model, min_weight: float = settings.MIN_MATCH_WEIGHT) -> DataFrame:
    """Add match_weight and match_probability; keep pairs with weight >= ``min_weight``."""
    scored = vectors.withColumn("match_weight", match_weight(model))
    scored = scored.withColumn("match_probability", 1.0 / (1.0 + F.pow(F.lit(2.0), -F.col("match_weight"))))
    return scored.where(F.col("match_weight") >= F.lit(min_weight))


def model_weights(model_id: int, model: Model, weights: DataFrame) -> DataFrame:
    prior_weight = math.log2(model.prior / (1.0 - model.prior))
    w = weights.where(F.col("model_id") == model_id)
    return w.select(
        "model_id", "comparison", "level", "level_label", "m_probability", "u_probability",
        F.log2(F.col("m_probability") / F.col("u_probability")).alias("match_weight"),
        (F.col("m_probability") / F.col("u_probability")).alias("bayes_factor"),
        F.lit(prior_weight).alias("prior_weight"))


def match_weight_histogram(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.floor("match_weight").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("match_probability").alias("mean_probability"))
