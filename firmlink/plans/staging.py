"""Staging: every landing row with its record id and derived name and domain columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions import cleaning, domains
from firmlink.operators.ids import assign_unique_id

LANDING_COLUMNS = [
    "data_provider_origin_id", "data_provider_company_id", "name", "domain", "linkedin_slug",
    "info", "created_at", "updated_at", "host", "url", "ingest_seq",
]
STAGED_COLUMNS = LANDING_COLUMNS + [
    "name_cleaned", "unique_id", "domain_without_tld", "words", "longest_word", "shortest_word",
]


def with_row_columns(landing: DataFrame, suffixes: DataFrame, empty_as_null: bool = False,
                     stop_labels: list[str] | None = None, countries=cleaning.COUNTRIES) -> DataFrame:
    """Add the row-wise derived columns (everything of staging except the record id).

    ``stop_labels`` are domain labels that say nothing about the company, such as ``k12``;
    ``countries`` are the names deleted from ``name_cleaned``.
    """
    df = landing
    if empty_as_null:
        df = df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in ("domain", "url", "host", "linkedin_slug")})
    df = df.withColumn("name_cleaned", cleaning.strip_country("name", countries))
    df = domains.with_domain_label(df, suffixes, stop_labels=stop_labels)
    df = df.withColumn("words", cleaning.name_words("name_cleaned"))
    return df.withColumns({
        "longest_word": cleaning.longest_word("words"),
        "shortest_word": cleaning.shortest_word("words"),
    })


def stage_companies(landing: DataFrame, suffixes: DataFrame, empty_as_null: bool = False,
                    stop_labels: list[str] | None = None, countries=cleaning.COUNTRIES,
                    columns=STAGED_COLUMNS) -> DataFrame:
    """All landing rows (none dropped, repeats kept) plus name_cleaned, unique_id,
    domain_without_tld, words, longest_word and shortest_word.

    The rows are put in order over the landing columns alone; the row-wise columns are then computed once
    and written with the order below the checkpoint folder, so record ids and derived columns stay fixed
    for every later self-join. What ``columns`` leaves out is neither shuffled nor written.
    """
    unused = [c for c in STAGED_COLUMNS if c not in columns]
    return assign_unique_id(landing.select(*LANDING_COLUMNS), derive=lambda rows: with_row_columns(
        rows, suffixes, empty_as_null, stop_labels, countries).drop(*unused), compression=settings.RECORD_COMPRESSION).select(*columns)


#: What pairing, comparing and scoring read.
MATCHING_COLUMNS = [
    "unique_id", "domain", "url", "host", "linkedin_slug", "data_provider_origin_id",
    "data_provider_company_id", "domain_without_tld", "name", "name_cleaned",
]

STAGED_VIEW = "stg_company_landing"


def staged(spark, base: str, publish: bool = False, columns=STAGED_COLUMNS) -> DataFrame:
    """The staged records of the landing table below ``base``, with the ``columns`` that the caller reads;
    ``publish`` also registers them as the temporary view ``stg_company_landing``."""
    from firmlink.sources import tables
    df = stage_companies(tables.landing(spark, base), tables.suffixes(spark, base), columns=columns)
    if publish:
        df.createOrReplaceTempView(STAGED_VIEW)
    return df
