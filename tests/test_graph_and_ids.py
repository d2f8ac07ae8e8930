"""Connected components, record ids and carried cluster ids against plain-Python versions."""

import random

from pyspark.sql import functions as F

from firmlink.operators import clustering, compare, ids


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain (many rounds), a star, self loops, repeated edges and random edges.
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, j) for j in range(101, 140)]
    edges += [(5, 5), (200, 200), (3, 4), (4, 3)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(80)]
    df = spark.createDataFrame(edges, "unique_id_l bigint, unique_id_r bigint")
    got = {r.unique_id: r.cluster_id for r in clustering.connected_components(df).collect()}
    want = {k: v for k, v in _components([e for e in edges]).items()}
    want = {k: v for k, v in want.items() if any(k in e and e[0] != e[1] for e in edges)}
    assert got == want


def test_edges_shrink_to_stars_before_they_are_shuffled(spark, monkeypatch):
    """All 19,900 pairs of 200 records in one task leave it as 199 edges; text ids work as well."""
    written = []
    keep = clustering.snapshot
    monkeypatch.setattr(clustering, "snapshot", lambda df, *name: written.append(keep(df, *name)) or written[-1])
    ids_ = spark.range(1, 201, numPartitions=1)
    pairs = ids_.toDF("unique_id_l").join(ids_.toDF("unique_id_r").hint("broadcast"), F.col("unique_id_l") < F.col("unique_id_r"))
    assert {tuple(r) for r in clustering.connected_components(pairs).collect()} == {(i, 1) for i in range(1, 201)}
    assert written[0].count() == 199
    named = spark.createDataFrame([("b", "c"), ("d", "c"), ("a", "d"), ("x", "y"), ("z", None)], "unique_id_l string, unique_id_r string")
    assert dict(clustering.connected_components(named).collect()) == {**dict.fromkeys("abcd", "a"), "x": "x", "y": "x"}


def test_unique_ids_follow_arrival_order(spark):
    seqs = [5, 3, 3, 9, 1, 7, 7, 7, 2]
    df = spark.createDataFrame([(s,) for s in seqs], "ingest_seq bigint").repartition(4)
    rows = sorted((r.unique_id, r.ingest_seq) for r in ids.assign_unique_id(df, partitions=3).collect())
    assert [u for u, _ in rows] == list(range(1, len(seqs) + 1))
    assert [s for _, s in rows] == sorted(seqs)


def test_edges_of_a_hub_are_never_gathered(spark):
    """The join that finds each edge's minimum gets no edge of the hub."""
    star = spark.range(2, 5000).selectExpr("id AS src", "1L AS dst").unionByName(spark.createDataFrame([(9001, 9000)], "src bigint, dst bigint"))
    both = star.unionByName(star.selectExpr("dst AS src", "src AS dst"))
    found, minima = clustering._minima(both, 2 * star.count(), True)
    assert found.where("src = 1").select("low").distinct().collect()[0][0] == 2
    assert found.count() == both.count() and minima.count() == 5001
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_common_values_have_their_frequency(spark):
    names = ["a"] * 3000 + ["b"] * 2 + [None] * 5 + [""] * 4
    records = spark.createDataFrame(list(enumerate(names)), "unique_id bigint, name string")
    found = compare.with_term_frequencies(records, compare.term_frequencies(records, ["name"]), ["name"])
    assert found.count() == len(names)
    assert {row["name"]: row["tf_name"] for row in found.collect()} == {"a": 3000 / 3006, "b": 2 / 3006, None: None, "": 4 / 3006}
