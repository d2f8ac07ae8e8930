"""Landing and staging jobs: arrivals, record ids, domain labels and name words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions import domains
from firmlink.operators import ids
from firmlink.plans.staging import LANDING_COLUMNS, staged
from firmlink.sources import tables


def latest_by_provider_key(spark: SparkSession, base: str) -> DataFrame:
    """The last arrival of every provider key, as a replacing store keeps it."""
    return ids.latest_by_provider_key(tables.landing(spark, base).select(*LANDING_COLUMNS))


def drop_exact_repeats(spark: SparkSession, base: str) -> DataFrame:
    """One row per arrival: copies from a batch loaded twice are removed."""
    return ids.drop_exact_repeats(tables.landing(spark, base).select(*LANDING_COLUMNS))


def assign_unique_id(spark: SparkSession, base: str) -> DataFrame:
    """Record ids 1..N in arrival order."""
    return ids.assign_unique_id(tables.landing(spark, base).select("ingest_seq")).select("unique_id", "ingest_seq")


def domain_without_tld(spark: SparkSession, base: str) -> DataFrame:
    """Each arrival's domain label."""
    arrivals = ids.drop_exact_repeats(tables.landing(spark, base).select("ingest_seq", "domain", "url", "host"))
    return domains.with_domain_label(arrivals, tables.suffixes(spark, base))


def stage_companies(spark: SparkSession, base: str) -> DataFrame:
    """Every landing row with its record id and derived columns, published as a view."""
    return staged(spark, base, publish=True)


def name_words(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base).select("unique_id", "name_cleaned", "words")


def longest_word(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base).select("unique_id", "words", "longest_word")


def shortest_word(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base).select("unique_id", "words", "shortest_word")


def count_records(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the landing table and of the staged records (equal: staging drops nothing)."""
    landing = tables.landing(spark, base).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("company_landing").alias("table_name"), "rows")
    stg = staged(spark, base).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("stage_companies").alias("table_name"), "rows")
    return landing.unionByName(stg)


def records_without_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Records with no domain, url, host or slug: only a shared name could link them."""
    s = staged(spark, base)
    none = F.col("domain").isNull() & F.col("url").isNull() & F.col("host").isNull() & F.col("linkedin_slug").isNull()
    return s.where(none).select("unique_id", "data_provider_origin_id", "data_provider_company_id", "name")


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

LATEST_BY_PROVIDER_KEY_SQL = """
select * exclude (rn) from (
  select *, row_number() over (
    partition by data_provider_origin_id, data_provider_company_id order by ingest_seq desc) as rn
  from (select distinct * from company_landing where data_provider_company_id is not null)
) where rn = 1
union all
select distinct * from company_landing where data_provider_company_id is null
"""

DROP_EXACT_REPEATS_SQL = "select distinct * from company_landing"

ASSIGN_UNIQUE_ID_SQL = """
select row_number() over (order by ingest_seq) as unique_id, ingest_seq from company_landing
"""

COUNT_RECORDS_SQL = """
select 'company_landing' as table_name, count(*) as rows from company_landing
union all
select 'stage_companies' as table_name, count(*) as rows from company_landing
"""

RECORDS_WITHOUT_IDENTIFIERS_SQL = """
select unique_id, data_provider_origin_id, data_provider_company_id, name from (
  select *, row_number() over (order by ingest_seq) as unique_id from company_landing)
where domain is null and url is null and host is null and linkedin_slug is null
"""
