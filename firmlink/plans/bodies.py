"""Keeps school districts and government bodies apart that share a domain.

Many districts have host names below one ``k12`` domain, and many offices use one ``gov`` domain. A shared
identifier then links bodies that have nothing else in common. Finished clusters are split again by the body
that each record's host names tell of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions.domains import ascii_lower, host_of
from firmlink.operators import golden
from firmlink.plans.resolution import rule_based_rows


def _hosts(columns: list[str]) -> Column:
    """The lower-case labels of the host in each column."""
    return F.array(*(F.split(ascii_lower(host_of(F.trim(F.col(c)))), r"\.", -1) for c in columns))


def with_public_body(rows: DataFrame) -> DataFrame:
    """Adds ``kind`` ('school', 'government' or NULL) and ``body`` to cluster rows.

    A district is known by its host from the label before ``k12`` on, an office by its cleaned name.
    """
    hosts = rows.withColumn("_hosts", _hosts(["domain", "url", "host"]))
    school = F.get(F.filter("_hosts", lambda labels: F.array_contains(labels, "k12")), F.lit(0))
    before = F.greatest(F.array_position("_school", "k12") - 1, F.lit(1)).cast("int")
    district = F.array_join(F.slice("_school", before, F.size("_school")), ".")
    government = F.exists("_hosts", lambda labels: F.array_contains(labels, "gov"))
    return hosts.withColumn("_school", school).withColumn(
        "kind", F.when(F.col("_school").isNotNull(), "school").when(government, "government")).withColumn(
        "body", F.when(F.col("kind") == "school", district).when(F.col("kind") == "government", F.col("name_cleaned"))).drop(
        "_hosts", "_school")


def split_by_body(rows: DataFrame) -> DataFrame:
    """Golden records of cluster rows after each cluster was split by kind and body.

    ``split_from`` is the cluster before. A new cluster's id is its smallest record id. Records that tell of no
    body stay together.
    """
    parts = with_public_body(rows).withColumn("cluster_id", F.struct("cluster_id", "kind", "body"))
    values = golden.cluster_values(parts, more=[F.min("unique_id").alias("first_id")])
    return golden.golden_records(values, more=["first_id"]).select(
        F.col("first_id").alias("cluster_id"), F.col("cluster_id.cluster_id").alias("split_from"), "cluster_id.kind",
        *golden.FINAL_COLUMNS[1:])


def separate_public_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Golden records in which each school district and each government body stands alone."""
    return split_by_body(rule_based_rows(spark, base, [
        "cluster_id", "unique_id", "name", "name_cleaned", "domain", "host", "url", "linkedin_slug"]))
