"""Training steps worked out by hand, data checks with planted violations, and written tables; all rows are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from firmlink.functions import cleaning
from firmlink.functions.similarity import jaro_winkler_bytes, similarities
from firmlink.operators import clustering, compare, golden, quality, training
from firmlink.plans import resolution
from firmlink.settings import Comparison

ONE = (Comparison("name", ()),)  # levels: 1 equal, 0 other


def test_batched_similarity_equals_the_scalar_one():
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcé") for _ in range(draw.choice([0, 1, 3, 8, 16, 17, 33, 70])))
    pairs = [(word(), word()) for _ in range(4000)] + [(a := word(), a + "b") for _ in range(500)]
    assert similarities(pairs) == [jaro_winkler_bytes(a.encode(), b.encode()) for a, b in pairs]
    assert similarities([]) == []


def test_one_round_of_training(spark):
    """Of five pairs three agree. Each is weighed by its chance to match under the first parameters."""
    pairs = spark.createDataFrame([(1, 0.5)] * 2 + [(1, 0.25), (0, 0.5), (0, 0.5), (-1, 0.5)], "gamma_name int, tf_name_l double")
    m, u, prior = {1: 0.9, 0: 0.1}, {1: 0.2, 0: 0.8}, 0.25
    chance = lambda odds: odds / (1 + odds)
    equal = [chance(1 / 3 * 0.9 / 0.2 * 0.2 / tf) for tf in (0.5, 0.5, 0.25)]
    other, unknown = chance(1 / 3 * 0.1 / 0.8), chance(1 / 3)
    found, found_prior = training.em_session(pairs, ONE, {"name": m}, {"name": u}, prior, max_rounds=1)
    assert found["name"][1] == pytest.approx(sum(equal) / (sum(equal) + 2 * other))
    assert found["name"][0] == pytest.approx(2 * other / (sum(equal) + 2 * other))
    assert found_prior == pytest.approx((sum(equal) + 2 * other + unknown) / 6)


def test_u_is_the_share_of_each_level_among_random_pairs(spark):
    """Names a, a, b and NULL give three pairs with a level, one of them equal."""
    records = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "unique_id bigint, name string")
    found = training.u_dict(training.estimate_u(records, ONE))
    assert found == {"name": {1: pytest.approx(1.5 / 4), 0: pytest.approx(2.5 / 4)}}


def test_trained_m_is_the_median_of_both_sessions(spark, monkeypatch):
    sessions = iter([{"url": {1: 0.6, 0: 0.4}}, {"url": {1: 0.8, 0: 0.2}, "domain": {1: 0.7, 0: 0.3}}])
    monkeypatch.setattr(training, "estimate_m", lambda *args, **more: (next(sessions), None))
    monkeypatch.setattr(training, "estimate_prior", lambda records: spark.createDataFrame([(0.1,)], "prior double"))
    monkeypatch.setattr(training, "estimate_u", lambda records, comparisons: spark.createDataFrame(
        [(c.column, level, 0.5) for c in comparisons for level in c.levels], "comparison string, level int, u_probability double"))
    both = (Comparison("url", ()), Comparison("domain", ()))
    model = training.train_model(spark.range(1), comparisons=both)
    assert model.m == {"url": {0: pytest.approx(0.3), 1: pytest.approx(0.7)}, "domain": {0: 0.3, 1: 0.7}}
    assert model.prior == 0.1


def test_levels_take_the_strictest_band_that_holds(spark):
    names = Comparison("name", (0.98, 0.9))
    rows = spark.createDataFrame([("a", "a", 1.0), ("a", None, None), ("a", "b", 0.98 - 4e-10), ("a", "b", 0.9), ("a", "b", 0.8999)],
                                 "l string, r string, s double")
    assert [r[0] for r in rows.select(compare.level(names, F.col("l"), F.col("r"), F.col("s"))).collect()] == [3, -1, 2, 1, 0]


def test_checks_find_planted_violations(spark):
    rows = spark.createDataFrame([(1, None, 1), (1, "", 0), (2, "x", -3), (None, "y", None), (None, "y", 5)], "id int, name string, n int")
    failing = lambda checks: [(check.name, sorted(map(str, check.failing.collect()))) for check in checks]
    keep = lambda *places: sorted(str(row) for i, row in enumerate(rows.collect()) if i in places)
    assert failing(quality.check_not_null(rows, "t", ["name", "id"])) == [("t.name.not_null", keep(0)), ("t.id.not_null", keep(3, 4))]
    assert failing(quality.check_unique(rows, "t", "id")) == [("t.id.unique", keep(0, 1))]
    assert failing(quality.check_positive(rows, "t", "n")) == [("t.n.positive", keep(1, 2))]


def test_cleaned_names_and_their_words(spark):
    rows = spark.createDataFrame([(0, ' [A]_b{c}*^%$#@!\\|"\'- (D) '), (1, "Acme - State Farm Agent"), (2, "zz the Über cat ab"), (3, None), (4, "")],
                                 "i int, name string").orderBy("i")
    column = lambda expression: [row[0] for row in rows.select(expression).collect()]
    assert column(cleaning.clean_characters("name"))[0] == " A  b c" + " " * 15 + "D "
    assert column(cleaning.clean_string("name"))[:2] == ["a b c d", "acme state farm agent"]
    assert column(cleaning.clean_agent_name("name"))[1] == "acme state farm agent"
    words = cleaning.name_words("name")
    assert column(words)[2:] == [["cat", "the", "Über"], None, []]
    assert column(cleaning.longest_word(words))[2:] == ["Über", "", ""]
    assert column(cleaning.shortest_word(words))[2:] == ["cat", "", ""]


def test_cluster_rows_are_conformed_and_written_in_order(spark, tmp_path):
    records = spark.createDataFrame([(i, f"c{i % 3}", 10 - i % 7) for i in range(1, 60)], "unique_id bigint, company string, provider bigint")
    components = spark.range(2, 50, 2).selectExpr("id AS unique_id", "2L AS cluster_id")
    attached = clustering.attach_clusters(records, components)
    assert {row["unique_id"]: row["cluster_id"] for row in attached.collect()} == {
        i: 2 if i % 2 == 0 and i < 50 else i for i in range(1, 60)}
    others = [c for c in golden.CLUSTER_COLUMNS if c not in attached.columns and c not in (
        "data_provider_origin_id", "data_provider_company_id", "created_at", "updated_at")]
    rows = golden.conform_cluster_rows(attached.selectExpr(
        "*", "provider AS data_provider_origin_id", "company AS data_provider_company_id", "timestamp'2020-01-01 00:00:01.9' AS created_at",
        "CAST(NULL AS timestamp) AS updated_at", *(f"CAST(NULL AS string) AS {c}" for c in others)))
    written = resolution.write_clusters(rows, str(tmp_path / "clusters"))
    first = written.where("unique_id = 2").first()
    assert (first["name"], first["data_provider_origin_id"], str(first["created_at"]), first["updated_at"]) == (
        "", "8", "2020-01-01 00:00:01", None)
    order = ["cluster_id", "data_provider_origin_id", "data_provider_company_id"]
    in_files = written.withColumn("file", F.input_file_name()).withColumn("at", F.monotonically_increasing_id()).orderBy("file", "at")
    keys = [tuple(row[c] for c in order) for row in in_files.collect()]
    assert keys == sorted(keys) and len(keys) == 59
    final = resolution.write_final(golden.golden_records(golden.cluster_values(written)), str(tmp_path / "final"))
    assert final.count() == written.select("cluster_id").distinct().count()
