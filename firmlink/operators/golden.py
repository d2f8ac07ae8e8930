"""Cluster rows and golden records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTER_COLUMNS = [
    "cluster_id", "unique_id", "data_provider_origin_id", "data_provider_company_id", "name",
    "name_cleaned", "domain", "domain_without_tld", "linkedin_slug", "host", "url", "info",
    "created_at", "updated_at", "longest_word",
]
STRING_COLUMNS = [c for c in CLUSTER_COLUMNS if c not in ("cluster_id", "unique_id", "created_at", "updated_at")]
FINAL_COLUMNS = [
    "cluster_id", "name", "possible_names", "domain", "possible_domains", "linkedin_slug",
    "possible_linkedin_slugs", "possible_hostnames", "count",
]


def conform_cluster_rows(clustered: DataFrame, columns=CLUSTER_COLUMNS) -> DataFrame:
    """Cluster-table layout, or those ``columns`` of it: provider id as text, whole-second times, '' for every NULL string."""
    exprs = {
        "data_provider_origin_id": F.col("data_provider_origin_id").cast("string"),
        "created_at": F.date_trunc("second", "created_at"),
        "updated_at": F.date_trunc("second", "updated_at"),
    }
    cols = []
    for c in columns:
        e = exprs.get(c, F.col(c))
        if c in STRING_COLUMNS:
            e = F.coalesce(e, F.lit(""))
        cols.append(e.alias(c))
    return clustered.select(*cols)


def empty_last(arr: Column) -> Column:
    """Sort ascending by code point with '' moved to the end."""
    s = F.array_sort(arr)
    return F.concat(F.filter(s, lambda x: x != ""), F.filter(s, lambda x: x == ""))


def cluster_values(cluster_rows: DataFrame, drop_empty: bool = False, more=()) -> DataFrame:
    """Per cluster: distinct raw names, domains, hosts and slugs, and the record count.

    Each (cluster, value) is made distinct by a partial aggregation before the arrays are
    built, so a cluster's copies are never gathered; only its distinct values are. ``more`` lists
    further aggregates.
    """
    def values(c):
        arr = empty_last(F.collect_set(c))
        return F.filter(arr, lambda x: x != "") if drop_empty else arr

    return cluster_rows.groupBy("cluster_id").agg(
        values("name").alias("possible_names"),
        values("domain").alias("possible_domains"),
        values("host").alias("possible_hostnames"),
        values("linkedin_slug").alias("possible_linkedin_slugs"),
        F.count(F.lit(1)).alias("count"),
        *more,
    )


def golden_records(values: DataFrame, more=()) -> DataFrame:
    """One row per cluster: the first of each array as the representative value, and the columns ``more``."""
    return values.select(
        "cluster_id",
        F.try_element_at("possible_names", F.lit(1)).alias("name"), "possible_names",
        F.try_element_at("possible_domains", F.lit(1)).alias("domain"), "possible_domains",
        F.try_element_at("possible_linkedin_slugs", F.lit(1)).alias("linkedin_slug"), "possible_linkedin_slugs",
        "possible_hostnames", "count", *more,
    ).select(*FINAL_COLUMNS, *more)
