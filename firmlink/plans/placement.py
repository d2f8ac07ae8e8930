"""Finds the company of records that have a name but no web or profile identifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions.info import parse_info
from firmlink.operators import golden
from firmlink.operators.joins import join_spread
from firmlink.plans.resolution import FINAL_TABLE, rule_based_rows, write_final
from firmlink.session import snapshot, table_path

IDENTIFIERS = ("domain", "url", "host", "linkedin_slug")
EVIDENCE = ("country", "industry", "founded")


def _kinds(rows: DataFrame) -> DataFrame:
    """(cluster_id, is_company): whether any record of the cluster has an identifier."""
    identified = reduce(lambda a, b: a | b, [F.col(c) != "" for c in IDENTIFIERS])
    return rows.groupBy("cluster_id").agg(F.bool_or(identified).alias("is_company"))


def _profiles(rows: DataFrame) -> DataFrame:
    """(cluster_id, is_company, names, country, industry, founded) of clusters that share a name across the two kinds.

    ``names`` are the shared ones. The others are the sets of values that the cluster's records have.
    """
    kinds = _kinds(rows)
    names = rows.where("name_cleaned <> ''").select("cluster_id", F.col("name_cleaned").alias("name")).distinct()
    names = snapshot(names.join(kinds, "cluster_id"), "names")
    shared = names.groupBy("name").agg(F.bool_or("is_company").alias("_some"), F.bool_and("is_company").alias("_all")).where(
        "_some AND NOT _all").select("name")
    clusters = snapshot(join_spread(names, shared, ["name"]).groupBy("cluster_id", "is_company").agg(
        F.array_sort(F.collect_set("name")).alias("names")), "sharing")
    told = join_spread(rows, clusters.select("cluster_id"), ["cluster_id"], "left_semi").select(
        "cluster_id", parse_info(F.col("info")).alias("info")).groupBy("cluster_id").agg(
        *(F.array_sort(F.collect_set(f"info.{c}")).alias(c) for c in EVIDENCE))
    return snapshot(clusters.join(told, "cluster_id"), "profiles")


def find_companies(rows: DataFrame) -> DataFrame:
    """(unique_id, cluster_id, candidates, evidence, outcome, company_cluster_id) of records in name-only clusters.

    Candidates are the companies that share a cleaned name with the cluster, and their evidence is how many of
    country, industry and founding year both have in common. The cluster is ``placed`` if one candidate has more
    than all others, else ``tied``, ``unsupported`` (no evidence) or ``none`` (no candidate). Clusters that are alike in
    names and values are looked up as one, on both sides, so a name that very many have makes few pairs.
    """
    profiles = _profiles(rows)
    alike = ["names", *EVIDENCE]
    groups = snapshot(profiles.groupBy("is_company", *alike).agg(
        F.count("*").alias("n"), F.min("cluster_id").alias("first")), "alike")
    side = lambda is_company, mark: groups.where(F.col("is_company") == is_company).select(
        F.explode("names").alias("name"), *(F.col(c).alias(c + mark) for c in [*alike, "n", "first"]))
    # A pair counts at the first name that both have.
    pairs = side(False, "").join(side(True, "_c"), "name").where("name = array_intersect(names, names_c)[0]")
    common = reduce(lambda a, b: a + b, [F.arrays_overlap(c, c + "_c").cast("int") for c in EVIDENCE])
    best = pairs.groupBy(*alike, common.alias("evidence")).agg(
        F.sum("n_c").alias("n"), F.min("first_c").alias("company")).groupBy(*alike).agg(
        F.sum("n").alias("candidates"), F.max(F.struct("evidence", "n", "company")).alias("best"))
    outcome = F.when(F.col("best.evidence") == 0, "unsupported").when(F.col("best.n") > 1, "tied").otherwise("placed")
    found = join_spread(profiles.where("NOT is_company"), best, alike).select(
        "cluster_id", "candidates", "best.evidence", outcome.alias("outcome"), "best.company")
    found = _kinds(rows).where("NOT is_company").select("cluster_id").join(found, "cluster_id", "left")
    return join_spread(rows.select("cluster_id", "unique_id"), found, ["cluster_id"]).select(
        "unique_id", "cluster_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("evidence", F.lit(0)).alias("evidence"), F.coalesce("outcome", F.lit("none")).alias("outcome"),
        F.when(F.col("outcome") == "placed", F.col("company")).alias("company_cluster_id"))


def place_name_only_records(spark: SparkSession, base: str) -> DataFrame:
    """Records without identifiers and their company; also writes the golden records with the placed ones merged in."""
    rows = snapshot(rule_based_rows(spark, base, [
        "cluster_id", "unique_id", "name", "name_cleaned", "domain", "host", "url", "linkedin_slug", "info"]), "rows")
    found = snapshot(find_companies(rows), "placed")
    moved = found.where("outcome = 'placed'").select("unique_id", "company_cluster_id")
    merged = rows.join(moved, "unique_id", "left").withColumn("cluster_id", F.coalesce("company_cluster_id", "cluster_id"))
    write_final(golden.golden_records(golden.cluster_values(merged)), table_path(spark, "placed/" + FINAL_TABLE))
    return found
