"""Values worked out by hand, on small tables made up for these tests."""

import pytest
from pyspark.sql import functions as F

from firmlink.functions import cleaning
from firmlink.functions.domains import with_domain_label


def values(spark, texts, expression):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, name string")
    return [r[0] for r in rows.orderBy("i").select(expression).collect()]


@pytest.mark.parametrize("function, pairs", [
    (cleaning.clean_double_spaces, {"a  b\t\tc": "a b c", " x ": "x", None: None}),
    (cleaning.normalize_case, {"ÄBC Über": "Äbc Über"}),
    (cleaning.strip_country, {"Acme USA": "acme", "Acme Deutschland GmbH": "acme  gmbh"}),
    (cleaning.strip_legal_suffix, {"Verein, e.V.": "verein.", "Acme": "acme"}),
])
def test_name_functions(spark, function, pairs):
    assert values(spark, list(pairs), function("name")) == list(pairs.values())


def test_domain_labels_with_a_long_suffix_list(spark):
    suffixes = spark.range(30_000).select(F.concat(F.lit("s"), "id", F.lit(".zz")).alias("suffix")).unionByName(
        spark.createDataFrame([("nc.us",), ("co.uk",)], "suffix string"))
    rows = spark.createDataFrame(
        [(1, "rock.k12.nc.us", None, None), (2, "www.acme.co.uk", None, None), (3, None, "https://jobs.acme.com/x", None),
         (4, "linkedin.com", None, None), (5, None, None, None), (6, "localhost", None, None)],
        "i int, domain string, url string, host string")
    labels = {r["i"]: r["domain_without_tld"] for r in with_domain_label(rows, suffixes, stop_labels=["k12"]).collect()}
    assert labels == {1: None, 2: "acme", 3: "acme", 4: None, 5: None, 6: ""}
