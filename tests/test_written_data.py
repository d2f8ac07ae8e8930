"""What jobs shuffle and write on the way to their result, on small tables made up here."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from firmlink.operators import blocking, compare
from firmlink.operators.training import Model, default_m
from firmlink.plans import resolution
from firmlink.plans.model import linkage_input
from firmlink.plans.staging import LANDING_COLUMNS, MATCHING_COLUMNS, STAGED_COLUMNS, stage_companies
from firmlink.settings import COMPARISONS


@pytest.fixture(scope="module")
def landing(spark):
    names = ["Acme Inc", "Acme", None, "Bolt", "Bolt Ltd", ""]
    rows = [(1, str(i), names[i % 6], f"d{i % 4}.com", None, json.dumps({"n": i}), None, f"d{i % 4}.com", i // 2) for i in range(40)]
    return spark.createDataFrame(rows, "data_provider_origin_id int, data_provider_company_id string, name string, domain string, "
                                       "linkedin_slug string, info string, url string, host string, ingest_seq bigint").withColumns({
        "created_at": F.timestamp_seconds("ingest_seq"), "updated_at": F.timestamp_seconds("ingest_seq")}).select(*LANDING_COLUMNS)


@pytest.fixture(scope="module")
def suffixes(spark):
    return spark.createDataFrame([("co.uk", "x")], "suffix string, kind string")


@pytest.fixture
def written(spark, tmp_path):
    """Column names of each table that a job wrote during the test."""
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    yield lambda: [spark.read.parquet(path).columns for path in glob.glob(f"{tmp_path}/*/firmlink_scratch/*")]
    spark.sparkContext.setCheckpointDir(before)


def test_staged_records_are_written_once_with_the_columns_read(spark, landing, suffixes, written):
    lean = stage_companies(landing, suffixes, columns=MATCHING_COLUMNS)
    assert len(written()) == 1 and "info" not in written()[0] and "words" not in written()[0]
    whole = stage_companies(landing, suffixes)
    assert lean.columns == MATCHING_COLUMNS and whole.columns == STAGED_COLUMNS
    assert sorted(r.unique_id for r in lean.collect()) == list(range(1, 41))
    # Ids follow the order of arrival, whose two records each are not copies here.
    assert all((r.unique_id - 1) // 2 == r.ingest_seq for r in whole.collect())


def test_clustering_writes_no_pairs(spark, landing, suffixes, written):
    model = Model(0.5, {c.column: default_m(c) for c in COMPARISONS},
                  {c.column: {level: 1 / len(c.levels) for level in c.levels} for c in COMPARISONS})
    rows = resolution.resolve_records(stage_companies(landing, suffixes), model)
    assert rows.count() == 40 and rows.select("cluster_id").distinct().count() < 40
    assert not any("match_probability" in columns for columns in written())


def test_frequencies_shuffle_whole_records_once(spark):
    records = spark.range(1000).selectExpr("id AS unique_id", *(f"concat('{c}', id) AS {c}" for c in "abcd"), "'x' AS carried")
    found = compare.with_term_frequencies(records, compare.term_frequencies(records, list("abcd")), list("abcd"))
    joins = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("carried" in line and "Project" in line for line in joins) <= 2
    assert found.where("tf_a = 0.001 AND tf_d = 0.001").count() == 1000


def test_records_are_not_paired_by_keys_that_no_other_has(spark, landing, suffixes):
    twice = landing.withColumn("data_provider_company_id", F.when(F.col("ingest_seq") < 3, "shared").otherwise(F.col("data_provider_company_id")))
    records = stage_companies(twice, suffixes, columns=MATCHING_COLUMNS)
    linkage = linkage_input(records)
    assert [r[0] for r in linkage.where("data_provider_company_id IS NOT NULL").select("unique_id").sort("unique_id").collect()] == [1, 2, 3, 4, 5, 6]
    pairs = lambda table: sorted(tuple(r) for r in blocking.candidate_pairs(table).select("unique_id_l", "unique_id_r", "match_key").collect())
    assert pairs(linkage) == pairs(records) and any(rule == 4 for _, _, rule in pairs(linkage))
