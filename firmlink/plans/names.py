"""Name-cleaning jobs: one row per landing arrival with its raw name and the cleaned result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions import cleaning
from firmlink.operators.ids import drop_exact_repeats
from firmlink.sources import tables


def _name_result(spark: SparkSession, base: str, fn) -> DataFrame:
    arrivals = drop_exact_repeats(tables.landing(spark, base).select("ingest_seq", "name"))
    result: Column = fn(F.col("name"))
    return arrivals.select("ingest_seq", "name", result.alias("result"))


def clean_characters(spark: SparkSession, base: str) -> DataFrame:
    """Trim spaces and turn each of 19 punctuation characters into a space."""
    return _name_result(spark, base, cleaning.clean_characters)


def clean_double_spaces(spark: SparkSession, base: str) -> DataFrame:
    """Collapse whitespace runs of two or more into one space, then trim."""
    return _name_result(spark, base, cleaning.clean_double_spaces)


def normalize_case(spark: SparkSession, base: str) -> DataFrame:
    """Lower-case the ASCII letters of each name."""
    return _name_result(spark, base, cleaning.normalize_case)


def clean_string(spark: SparkSession, base: str) -> DataFrame:
    """Standard name cleaning."""
    return _name_result(spark, base, cleaning.clean_string)


def strip_country(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned name with country names deleted: the ``name_cleaned`` column."""
    return _name_result(spark, base, cleaning.strip_country)


def strip_legal_suffix(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned name with legal forms deleted (not part of the resolution run)."""
    return _name_result(spark, base, cleaning.strip_legal_suffix)


def clean_agent_name(spark: SparkSession, base: str) -> DataFrame:
    """Agency-office cleaning; equals strip_country since cleaning removes the hyphen it looks for."""
    return _name_result(spark, base, cleaning.clean_agent_name)
