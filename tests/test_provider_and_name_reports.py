"""Provider history and contribution, noise phrases, placements and similar names, against plain Python."""

import json
import random
from collections import defaultdict
from firmlink.operators import history
from firmlink.plans import placement

IDENTIFIERS = ("domain", "url", "host", "linkedin_slug")


def test_versions_across_slices_equal_a_walk_through_each_key(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), draw.randrange(40), draw.choice([None, "", "x"]), draw.choice([None, "y"]), i) for i in range(90)]
    rows += rows[:9]
    expected = []
    for key in "ab":
        at = {}
        for k, time, v, w, arrival in sorted(rows, key=lambda r: r[4]):
            if k == key:
                at[time] = (v, w)
        found = []
        for time in sorted(at):
            if found and found[-1][1] == at[time]:
                found[-1][3] += 1
                continue
            changed = [c for c, a, b in zip("vw", found[-1][1], at[time]) if a != b] if found else []
            found.append([time, at[time], changed, 1])
        ends = [f[0] for f in found[1:]] + [None]
        expected += [(key, time, end, *values, changed, n) for (time, values, changed, n), end in zip(found, ends)]
    table = spark.createDataFrame(rows, "k string, time bigint, v string, w string, arrival bigint")
    for slice_rows in (1, 7, 1000):
        got = history.versions(table, ["k"], "time", ["v", "w"], "arrival", slice_rows)
        assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, expected))
    assert history.versions(table.limit(0), ["k"], "time", ["v", "w"], "arrival").count() == 0


def _clusters(records, columns=("domain", "url", "host", "linkedin_slug", "key")):
    """The smallest id of each record's cluster, by merging until nothing changes."""
    part, changed = {r["unique_id"]: r["unique_id"] for r in records}, True
    while changed:
        changed = False
        for c in columns:
            least = {}
            for r in records:
                if r[c]:
                    least[r[c]] = min(least.get(r[c], r["unique_id"]), part[r["unique_id"]])
            for r in records:
                if r[c] and least[r[c]] < part[r["unique_id"]]:
                    part[r["unique_id"]], changed = least[r[c]], True
    return part


def test_placements_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    rows = []
    for i in range(1, 400):
        info = {k: v for k, v in (("country", draw.choice([None, "DE", "FR"])), ("industry", draw.choice([None, "Food", "Arts"])),
                                  ("founded", draw.choice([None, 1990, 2000, 2010]))) if v is not None}
        rows.append((draw.randrange(250), i, draw.choice(["", *"abcdefghijklmnopqrstuvwxyz"]), "x.com" if draw.random() < 0.3 else "",
                     draw.choice([json.dumps(info), "", "{broken"])))
    members = defaultdict(list)
    for row in rows:
        members[row[0]].append(row)

    def told(cluster):
        infos = [json.loads(r[4]) for r in members[cluster] if r[4].endswith("}")]
        return [{i[c] for i in infos if c in i} for c in ("country", "industry", "founded")]

    named = {c: {r[2] for r in m} - {""} for c, m in members.items()}
    companies = [c for c, m in members.items() if any(r[3] for r in m)]
    expected = set()
    for c in members.keys() - set(companies):
        scores = {o: sum(bool(a & b) for a, b in zip(told(c), told(o))) for o in companies if named[c] & named[o]}
        most = max(scores.values(), default=0)
        best = [o for o, s in scores.items() if s == most]
        outcome = "none" if not scores else "unsupported" if not most else "tied" if len(best) > 1 else "placed"
        expected |= {(r[1], c, len(scores), most, outcome, best[0] if outcome == "placed" else None) for r in members[c]}
    assert {e[4] for e in expected} == {"none", "unsupported", "tied", "placed"}
    table = spark.createDataFrame(rows, "cluster_id bigint, unique_id bigint, name_cleaned string, domain string, info string").selectExpr(
        "*", "'' AS url", "'' AS host", "'' AS linkedin_slug")
    got = placement.find_companies(table).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
