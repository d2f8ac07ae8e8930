"""Match-model jobs: prior, u, m, the trained model, saved models and pair scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions import info as info_fn
from firmlink.operators import blocking, compare, scoring, training
from firmlink.plans.staging import MATCHING_COLUMNS, staged
from firmlink.session import snapshot
from firmlink.settings import Comparison
from firmlink.sources import tables


def linkage_input(records: DataFrame, comparisons=settings.COMPARISONS, runs: int | None = None) -> DataFrame:
    """The columns that blocking, comparison and scoring read, with each compared value's term
    frequency attached, materialised once so that every block and session reuses it.

    What only one record has is in no pair: such a value gets no term frequency, and such a provider key is left out,
    so that its record isn't shuffled for it.

    With ``runs``, the records have the first ``run`` that sees them, and a term frequency for each run."""
    cols = [c.column for c in comparisons]
    keep = list(dict.fromkeys(MATCHING_COLUMNS + cols + (["run"] if runs else [])))
    base = records.select(*keep)
    tf = compare.term_frequencies_by_run(base, runs, cols) if runs else compare.term_frequencies(base, cols)
    found = compare.with_term_frequencies(base, tf.where("records > 1"), cols, "tf_by_run" if runs else "tf")
    lone = blocking.lone_keys(base, settings.PROVIDER_KEY)
    return snapshot(blocking.without_lone_keys(found, lone, settings.PROVIDER_KEY), "linkage", settings.RECORD_COMPRESSION)


def estimate_prior(spark: SparkSession, base: str) -> DataFrame:
    """Chance that two random records match, from the deterministic pairs and their recall."""
    return training.estimate_prior(staged(spark, base, columns=MATCHING_COLUMNS))


def estimate_u(spark: SparkSession, base: str) -> DataFrame:
    """u parameters from all pairs of a fixed-size hash-ordered record sample."""
    return training.estimate_u(staged(spark, base, columns=MATCHING_COLUMNS))


def _prior_u(records: DataFrame, comparisons=settings.COMPARISONS):
    prior = training.estimate_prior(records).first()["prior"]
    u = training.u_dict(training.estimate_u(records, comparisons))
    return prior, u


def estimate_m(spark: SparkSession, base: str) -> DataFrame:
    """One EM session over the pairs blocked on domain: m of url, host, slug and cleaned name."""
    records = staged(spark, base, columns=MATCHING_COLUMNS)
    prior, u = _prior_u(records)
    m, _ = training.estimate_m(linkage_input(records), prior, u, ("domain",))
    used = [c for c in settings.COMPARISONS if c.column != "domain"]
    return training.m_frame(spark, m, used)


def _model_frame(spark: SparkSession, model: training.Model) -> DataFrame:
    return model.to_frame(spark)


def trained_model(spark: SparkSession, base: str, comparisons=settings.COMPARISONS) -> training.Model:
    records = staged(spark, base, columns=MATCHING_COLUMNS)
    return training.train_model(linkage_input(records, comparisons), records, comparisons)


def train_model(spark: SparkSession, base: str) -> DataFrame:
    """The unsupervised match model: one row per comparison level with m, u and the prior."""
    return _model_frame(spark, trained_model(spark, base))


def em_convergence_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per training session and EM round: the largest parameter change and the session prior."""
    model = trained_model(spark, base)
    rows = [(t["session"], t["round"], float(t["max_change"]), float(t["session_prior"])) for t in model.trace]
    return spark.createDataFrame(rows, "session int, round int, max_change double, session_prior double")


INFO_COMPARISONS = settings.COMPARISONS + (
    Comparison("industry", ()),
    Comparison("employee_band", ()),
)


def info_attribute_matching(spark: SparkSession, base: str) -> DataFrame:
    """The match model trained with two more comparisons taken from the info JSON: industry and
    employee band, each either NULL, equal (exact) or different (other)."""
    records = staged(spark, base, columns=[*MATCHING_COLUMNS, "info"])
    parsed = info_fn.parse_info(F.col("info"))
    with_info = snapshot(records.withColumns({
        "industry": parsed.getField("industry"),
        "employee_band": info_fn.employee_band(parsed.getField("employees")),
    }).drop("info"), "with_info")
    model = training.train_model(linkage_input(with_info, INFO_COMPARISONS), with_info, INFO_COMPARISONS)
    return _model_frame(spark, model)


def saved_model(spark: SparkSession, base: str):
    return scoring.latest_model(tables.models(spark, base), tables.weights(spark, base))


def model_weights(spark: SparkSession, base: str) -> DataFrame:
    """Match weight and Bayes factor of every level of the latest saved model."""
    model_id, model = saved_model(spark, base)
    return scoring.model_weights(model_id, model, tables.weights(spark, base))


def _candidate_vectors(records: DataFrame, model: training.Model, carry=(), right_where=None) -> DataFrame:
    payload = [*training.linkage_payload(model.comparisons), *carry]
    pairs = blocking.candidate_pairs(records, carry=payload, right_where=right_where)
    return compare.comparison_vectors(compare.with_shared_frequencies(pairs, model.comparisons), model.comparisons)


def scored_pairs(records: DataFrame, model: training.Model,
                 min_weight: float = settings.MIN_MATCH_WEIGHT, right_where=None) -> DataFrame:
    """Candidate pairs of the linkage input, scored by ``model`` and cut at ``min_weight``;
    ``right_where`` restricts the higher-id record of every pair (new records only, say)."""
    return scoring.score_pairs(_candidate_vectors(records, model, right_where=right_where), model, min_weight)


def matches_by_run(records: DataFrame, model: training.Model, runs: int,
                   threshold: float = settings.CLUSTER_THRESHOLD) -> DataFrame:
    """(unique_id_l, unique_id_r, run): the pairs that match in each run, when every run sees more of the records.

    ``run`` of a record is the first one that sees it. Levels of agreement don't depend on the run, so each pair
    is listed and compared once; only the term frequencies, and so the weights, are those of the run.
    """
    vectors = _candidate_vectors(linkage_input(records, model.comparisons, runs), model, ["run"])
    in_runs = vectors.withColumn("run", F.explode(F.sequence(F.greatest("run_l", "run_r"), F.lit(runs))))
    weighed = scoring.score_pairs(in_runs.withColumns({
        f"tf_{c.column}_l": F.get(f"tf_{c.column}_l", F.col("run") - 1) for c in model.comparisons}), model)
    return weighed.where(F.col("match_probability") >= threshold).select("unique_id_l", "unique_id_r", "run")


def score_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Candidate pairs scored with the latest saved model, keeping weight >= -4."""
    _, model = saved_model(spark, base)
    return scored_pairs(linkage_input(staged(spark, base, columns=MATCHING_COLUMNS)), model).select(
        "unique_id_l", "unique_id_r", "match_key", "match_weight", "match_probability")


def match_weight_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Scored candidate pairs per whole-number match weight bin."""
    return scoring.match_weight_histogram(score_pairs(spark, base))
