"""Pairs, their counts and levels against plain-Python versions, on small random records made up here."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.similarity import jaro_winkler
from firmlink.operators import blocking, clustering, compare, scoring, training

COLUMNS = ["domain", "url", "host", "linkedin_slug", "data_provider_origin_id", "data_provider_company_id",
           "name_cleaned", "domain_without_tld"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    # Most records share one domain; NULL and '' occur in every text column.
    return [{"unique_id": i, "domain": pick("hot.com", "hot.com", "a.com", "", None), "url": pick("u1", "u2", "", None, None, None),
             "host": pick("h1", "", None, None, None), "linkedin_slug": pick("s1", "s2", None, None, None),
             "data_provider_origin_id": pick(1, 2), "data_provider_company_id": pick("a", "b", "c", "d", None),
             "name_cleaned": pick("acme", "bolt", "", None), "domain_without_tld": pick("hot", "a", "", None)}
            for i in range(1, 121)]


@pytest.fixture(scope="module")
def records(spark, rows):
    types = ", ".join(f"{c} {'bigint' if c.endswith('origin_id') else 'string'}" for c in COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in ["unique_id", *COLUMNS]) for r in rows],
                                 "unique_id bigint, " + types).cache()


def agree(a, b, rule):
    return all(a[c] is not None and a[c] == b[c] and not (rule.non_empty and a[c] == "") for c in rule.columns)


def first_rules(rows, rules):
    found = {}
    for a, b in itertools.combinations(rows, 2):
        holding = [i for i, rule in enumerate(rules) if agree(a, b, rule)]
        if holding:
            found[a["unique_id"], b["unique_id"]] = holding[0]
    return found


def sparse_pairs(rows):
    sparse = lambda r: r["url"] is None and r["host"] is None and r["linkedin_slug"] is None
    return {(a["unique_id"], b["unique_id"]) for a, b in itertools.combinations(rows, 2)
            if a["name_cleaned"] is not None and a["name_cleaned"] == b["name_cleaned"] and sparse(a) and not sparse(b)}


@pytest.mark.parametrize("slice_rows", [5, 2000])
def test_every_pair_is_found_once_however_keys_are_sliced(records, rows, slice_rows):
    listed = blocking.candidate_pairs(records, slice_rows=slice_rows).collect()
    want = first_rules(rows, settings.CANDIDATE_RULES)
    assert len(listed) == len(want) and {(r[0], r[1]): r[2] for r in listed} == want
    listed = blocking.sparse_name_matches(records, slice_rows=slice_rows).collect()
    assert sorted((r[0], r[1]) for r in listed) == sorted(sparse_pairs(rows))


def test_pairs_carry_columns_and_are_never_shuffled(spark, records, rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = blocking.candidate_pairs(records, carry=["url", "name_cleaned"], slice_rows=5)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        listed = pairs.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Records move to the keys they share; a hot key's many pairs stay where they were made.
    assert "hashpartitioning(domain" in plan and "hashpartitioning(unique_id" not in plan
    by_id = {r["unique_id"]: r for r in rows}
    assert len(listed) == len(first_rules(rows, settings.CANDIDATE_RULES))
    for r in listed:
        left, right = by_id[r["unique_id_l"]], by_id[r["unique_id_r"]]
        assert (r["url_l"], r["url_r"], r["name_cleaned_l"], r["name_cleaned_r"]) == (
            left["url"], right["url"], left["name_cleaned"], right["name_cleaned"])


def test_counts_equal_the_listed_pairs(records, rows, monkeypatch):
    monkeypatch.setattr(blocking, "_ID_BITS", 3)
    want = first_rules(rows, settings.CANDIDATE_RULES)
    counts = blocking.first_rule_counts(blocking.pairs_by_rule_set(records, settings.CANDIDATE_RULES))
    assert {r[0]: r[1] for r in counts.collect() if r[1]} == {
        i: list(want.values()).count(i) for i in set(want.values())}
    certain = set(first_rules(rows, settings.EXACT_RULES)) | sparse_pairs(rows)
    assert blocking.count_deterministic_pairs(records) == len(certain)
    prior = training.estimate_prior(records).first()["prior"]
    assert prior == pytest.approx(len(certain) / 0.75 / (120 * 119 / 2))


def test_star_edges_connect_what_pairs_connect(records):
    whole = clustering.connected_components(blocking.exact_key_matches(records))
    sliced = blocking.key_star_edges(records, slice_rows=5)
    assert sorted(clustering.connected_components(sliced).collect()) == sorted(whole.collect())


def test_similarity_of_known_pairs(spark):
    # Values from the literature on the measure.
    known = [("MARTHA", "MARHTA", 0.961111111), ("DIXON", "DICKSONX", 0.813333333), ("DWAYNE", "DUANE", 0.84),
             ("a", "b", 0.0), ("", "", 0.0), ("same", "same", 1.0), ("x", None, None)]
    rows = spark.createDataFrame([k[:2] for k in known], "a string, b string").select(jaro_winkler(F.col("a"), F.col("b")))
    assert [r[0] and round(r[0], 9) for r in rows.collect()] == [k[2] for k in known]


def test_levels_weights_and_frequencies(spark):
    # Similarity 0.9611 is the strictest identifier band and the second name band.
    names = [("MARTHA", "MARHTA"), ("MARTHA", "MARTHA"), ("MARTHA", None), ("abc", "xyz")]
    pairs = spark.createDataFrame([(a, b, a, b) for a, b in names], "host_l string, host_r string, name_cleaned_l string, name_cleaned_r string")
    used = (settings.comparison("host"), settings.comparison("name_cleaned"))
    vectors = compare.comparison_vectors(pairs, used)
    assert [tuple(r) for r in vectors.select("gamma_host", "gamma_name_cleaned").collect()] == [(3, 3), (4, 5), (-1, -1), (0, 0)]

    records = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, None), (5, "")], "unique_id bigint, host string")
    shares = compare.with_term_frequencies(records, compare.term_frequencies(records, ["host"]), ["host"])
    assert {r["unique_id"]: r["tf_host"] for r in shares.collect()} == {1: 0.5, 2: 0.5, 3: 0.25, 4: None, 5: 0.25}

    host = used[:1]
    model = training.Model(0.5, {"host": dict(enumerate([0.1, 0.1, 0.1, 0.2, 0.5]))},
                           {"host": dict(enumerate([0.8, 0.05, 0.05, 0.05, 0.05]))}, host)
    scored = scoring.score_pairs(vectors.withColumn("tf_host_l", F.lit(0.1)), model, min_weight=-10.0)
    got = {r["gamma_host"]: (r["match_weight"], r["match_probability"]) for r in scored.collect()}
    # An exact level also gains log2(u / frequency); a missing value says nothing.
    for level, odds in {3: 4.0, 4: 10.0 * 0.5, -1: 1.0, 0: 0.125}.items():
        assert got[level] == pytest.approx((math.log2(odds), odds / (1 + odds)))
