"""Golden records, profiles, id history, site owners and delivery reports on small tables made up here."""

from firmlink.operators import golden
from firmlink.plans import resolution, sites


def test_golden_records_and_reports(spark):
    rows = spark.createDataFrame(
        [(1, 1, "b", "", "h2", "s"), (1, 2, "a", "x.com", "h1", ""), (1, 5, "a", "x.com", "", "s"), (3, 3, "", "", "", ""),
         (4, 4, "c", "", "", ""), (4, 6, "c", "", "", "")],
        "cluster_id bigint, unique_id bigint, name string, domain string, host string, linkedin_slug string")
    final = {r["cluster_id"]: r.asDict() for r in golden.golden_records(golden.cluster_values(rows)).collect()}
    assert final[1] == {"cluster_id": 1, "name": "a", "possible_names": ["a", "b"], "domain": "x.com",
                        "possible_domains": ["x.com", ""], "linkedin_slug": "s", "possible_linkedin_slugs": ["s", ""],
                        "possible_hostnames": ["h1", "h2", ""], "count": 3}
    assert final[3]["name"] == "" and final[3]["count"] == 1
    assert [tuple(r) for r in resolution.top_clusters(rows, 2).orderBy("rank").collect()] == [(1, 1, 3), (2, 4, 2)]
    assert tuple(resolution.stats(rows).first()) == (6, 3, 2.0)
    shown = resolution.examples(rows.selectExpr("*", "'' AS url"), k=1, n=2).orderBy("member").collect()
    assert [(r["member"], r["unique_id"]) for r in shown] == [(1, 1), (2, 2)]


def test_sites_are_joined_by_records_slugs_and_provider_keys(spark):
    landing = spark.createDataFrame(
        [(1, "WWW.B.com", "https://a.com:80/x", None, None, 1, "k"), (1, "WWW.B.com", "https://a.com:80/x", None, None, 1, "k"),
         (2, " c.com. ", None, None, "slug", 1, "k"), (3, None, None, "d.com", "slug", 2, None), (4, "e.com", None, None, "", 2, None),
         (5, "f.com", "https://de.linkedin.com/in", "localhost", "", 2, None)],
        "ingest_seq bigint, domain string, url string, host string, linkedin_slug string, data_provider_origin_id bigint, "
        "data_provider_company_id string")
    assert sorted(tuple(r) for r in sites.owners(landing).collect()) == [
        ("a.com", "a.com", 4, 1), ("b.com", "a.com", 4, 1), ("c.com", "a.com", 4, 1), ("d.com", "a.com", 4, 1),
        ("e.com", "e.com", 1, 1), ("f.com", "f.com", 1, 1)]
