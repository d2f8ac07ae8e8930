"""Resolution jobs: rule-based and model-based clusters, golden records and cluster reports.

Cluster rows are one row per staged record in the cluster-table layout; golden records are one
row per cluster. The rule-based run links records that share a non-empty identifier or a
provider key; the model-based run links pairs whose match probability reaches the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.counts import pairs_among
from firmlink.operators import blocking, clustering, golden, profiles, similar_names, spanning, stable_ids
from firmlink.operators.ids import assign_unique_id
from firmlink.plans import model as model_plans
from firmlink.plans.staging import MATCHING_COLUMNS, staged
from firmlink.session import snapshot, table_path

CLUSTERS_TABLE = "company_clusters"
FINAL_TABLE = "company_final"
MODEL_TABLE = "match_model"

#: What golden records and cluster examples show of the records.
VALUE_COLUMNS = ("cluster_id", "name", "domain", "host", "linkedin_slug")
EXAMPLE_COLUMNS = ("name", "domain", "host", "url", "linkedin_slug")
#: What matching and the cluster table read of the staged records.
RESOLVED_COLUMNS = list(dict.fromkeys([*MATCHING_COLUMNS, *(c for c in golden.CLUSTER_COLUMNS if c != "cluster_id")]))


# ---------------------------------------------------------------- rule-based clusters

def rule_based_clusters(records: DataFrame) -> DataFrame:
    """(unique_id, cluster_id) for every record: components of the exact-key rules.

    The components are computed over star edges (each key value links its records to its
    smallest id), which connect exactly the records the full pair list connects.
    """
    components = clustering.connected_components(blocking.key_star_edges(records))
    return clustering.attach_clusters(records.select("unique_id"), components)


def rule_based_rows(spark: SparkSession, base: str, columns=golden.CLUSTER_COLUMNS) -> DataFrame:
    """Those ``columns`` of the rule-based cluster rows that the caller reads. Write them before reading them twice."""
    needed = dict.fromkeys(["unique_id", *(c for rule in settings.EXACT_RULES for c in rule.columns), *columns])
    records = staged(spark, base, columns=[c for c in needed if c != "cluster_id"])
    return golden.conform_cluster_rows(records.join(rule_based_clusters(records), "unique_id"), columns)


def write_clusters(rows: DataFrame, path: str) -> DataFrame:
    """Replace the cluster table at ``path``, sorted by cluster id, provider id text, company id."""
    order = ["cluster_id", "data_provider_origin_id", "data_provider_company_id", "unique_id"]
    # Files may begin inside a cluster, so a huge one is spread over several.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").option(
        "compression", settings.RECORD_COMPRESSION).parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_final(final: DataFrame, path: str) -> DataFrame:
    """Replace the golden-record table at ``path``, sorted by cluster id."""
    final.repartitionByRange("cluster_id").sortWithinPartitions("cluster_id").write.mode("overwrite").option(
        "compression", settings.RECORD_COMPRESSION).parquet(path)
    return final.sparkSession.read.parquet(path)


def rule_based_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Cluster rows where a shared non-empty identifier or provider key means the same company.

    Writes the cluster table and the golden-record table built from it.
    """
    rows = write_clusters(rule_based_rows(spark, base), table_path(spark, "rule_based/" + CLUSTERS_TABLE))
    write_final(golden.golden_records(golden.cluster_values(rows)), table_path(spark, "rule_based/" + FINAL_TABLE))
    return rows


def cluster_values(spark: SparkSession, base: str) -> DataFrame:
    """Per rule-based cluster: its distinct raw names, domains, hosts and slugs, and its size."""
    return golden.cluster_values(rule_based_rows(spark, base, VALUE_COLUMNS))


def golden_records(spark: SparkSession, base: str) -> DataFrame:
    """One golden record per rule-based cluster."""
    return golden.golden_records(cluster_values(spark, base))


def sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    return sizes(rule_based_rows(spark, base, ["cluster_id"]))


def stats(rows: DataFrame) -> DataFrame:
    """One row: records, clusters and mean cluster size rounded half away from zero."""
    agg = rows.agg(F.count(F.lit(1)).alias("total_records"), F.count_distinct("cluster_id").alias("total_clusters"))
    # Hundredths in whole numbers, so that rounding happens once; NULL without clusters.
    hundredths = F.expr("(200 * total_records + total_clusters) div nullif(2 * total_clusters, 0)")
    return agg.select("total_records", "total_clusters", (hundredths / 100).alias("avg_cluster_size"))


def cluster_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats(rule_based_rows(spark, base, ["cluster_id"]))


def top_clusters(rows: DataFrame, k: int = 100) -> DataFrame:
    """The k largest clusters (size descending, then id), ranked from 1: a distributed top-k."""
    top = sizes(rows).orderBy(F.desc("size"), F.asc("cluster_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("size"), F.asc("cluster_id")))
    return top.select(rank.cast("int").alias("rank"), "cluster_id", "size")


def largest_clusters(spark: SparkSession, base: str) -> DataFrame:
    return top_clusters(rule_based_rows(spark, base, ["cluster_id"]))


def examples(rows: DataFrame, k: int = 100, n: int = 5) -> DataFrame:
    """The n smallest-id members of each of the k largest clusters."""
    top = top_clusters(rows, k)
    members = rows.join(F.broadcast(top), "cluster_id")  # k rows: bounded by the parameter
    member = F.row_number().over(Window.partitionBy("cluster_id").orderBy("unique_id"))
    return members.withColumn("member", member.cast("int")).where(F.col("member") <= n).select(
        "rank", "cluster_id", "size", "member", "unique_id", *EXAMPLE_COLUMNS)


def cluster_examples(spark: SparkSession, base: str) -> DataFrame:
    return examples(snapshot(rule_based_rows(spark, base, ["cluster_id", "unique_id", *EXAMPLE_COLUMNS])))


def preview_final(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n golden records with the smallest cluster ids."""
    return golden_records(spark, base).orderBy("cluster_id").limit(n)


def provider_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per pair of providers, the number of rule-based clusters holding rows of both.

    Clusters are first reduced to their distinct providers, so a cluster contributes at most
    p(p-1)/2 provider pairs for its p providers, whatever its row count.
    """
    cp = snapshot(rule_based_rows(spark, base, ["cluster_id", "data_provider_origin_id"]).select(
        "cluster_id", F.col("data_provider_origin_id").cast("bigint").alias("provider")).distinct(), "providers")
    a = cp.select("cluster_id", F.col("provider").alias("provider_a"))
    b = cp.select("cluster_id", F.col("provider").alias("provider_b"))
    return a.join(b, "cluster_id").where(F.col("provider_a") < F.col("provider_b")).groupBy(
        "provider_a", "provider_b").agg(F.count(F.lit(1)).alias("shared_clusters"))


def shared_name_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned names found in two or more rule-based clusters."""
    rows = rule_based_rows(spark, base, ["cluster_id", "name_cleaned"]).where(F.col("name_cleaned") != "")
    return rows.groupBy("name_cleaned").agg(
        F.count_distinct("cluster_id").alias("clusters"), F.count(F.lit(1)).alias("records")).where(
        F.col("clusters") >= 2)


def mixed_label_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based clusters whose records carry two or more non-empty domain labels."""
    rows = rule_based_rows(spark, base, ["cluster_id", "domain_without_tld"])
    per = rows.groupBy("cluster_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("domain_without_tld") != "", F.col("domain_without_tld")))).alias("labels"),
        F.count(F.lit(1)).alias("records"))
    return per.where(F.size("labels") >= 2)


def approx_cluster_size_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate cluster-size quantiles (rank error at most 1/accuracy of the cluster count)."""
    s = cluster_sizes(spark, base)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = s.agg(F.count(F.lit(1)).alias("clusters"), q.alias("_q"), F.max("size").alias("max_size"))
    return agg.select("clusters", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in
                                    enumerate(["p50", "p90", "p99", "p999"])], F.col("max_size").cast("bigint"))


# ---------------------------------------------------------------- model-based clusters

def model_clusters(records: DataFrame, scored: DataFrame,
                   threshold: float = settings.CLUSTER_THRESHOLD) -> DataFrame:
    """(unique_id, cluster_id) for every record from the scored pairs at ``threshold``."""
    return clustering.attach_clusters(records.select("unique_id"), clustering.cluster_pairs(scored, threshold))


def _saved_scored(spark: SparkSession, base: str, columns=MATCHING_COLUMNS):
    """The staged records with the ``columns`` that the caller reads, and their pairs scored by the saved model.

    The pairs are not written, as clustering reads them once and keeps far fewer edges.
    """
    records = staged(spark, base, columns=columns)
    _, model = model_plans.saved_model(spark, base)
    return records, model_plans.scored_pairs(model_plans.linkage_input(records), model).select(
        "unique_id_l", "unique_id_r", "match_weight", "match_probability")


def cluster_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Components of the saved model's pairs with match probability >= 0.8."""
    _, scored = _saved_scored(spark, base)
    return clustering.cluster_pairs(scored)


def attach_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every staged record with its model cluster; a record on no edge is its own cluster."""
    records, scored = _saved_scored(spark, base)
    return model_clusters(records, scored)


def conform_cluster_rows(spark: SparkSession, base: str) -> DataFrame:
    """Model clusters in the cluster-table layout."""
    records, scored = _saved_scored(spark, base, RESOLVED_COLUMNS)
    return golden.conform_cluster_rows(records.join(model_clusters(records, scored), "unique_id"))


def resolve_records(records: DataFrame, model) -> DataFrame:
    """Cluster rows of staged records under a finished model."""
    scored = model_plans.scored_pairs(model_plans.linkage_input(records), model)
    return golden.conform_cluster_rows(records.join(model_clusters(records, scored), "unique_id"))


def _resolved_with_saved_model(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The written cluster table and golden records of the latest saved model."""
    records, scored = _saved_scored(spark, base, RESOLVED_COLUMNS)
    rows = golden.conform_cluster_rows(records.join(model_clusters(records, scored), "unique_id"))
    rows = write_clusters(rows, table_path(spark, "saved_model/" + CLUSTERS_TABLE))
    return rows, write_final(golden.golden_records(golden.cluster_values(rows)),
                             table_path(spark, "saved_model/" + FINAL_TABLE))


def resolve_with_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Golden records of the clusters made with the latest saved model instead of retraining."""
    return _resolved_with_saved_model(spark, base)[1]


def weak_cluster_links(spark: SparkSession, base: str) -> DataFrame:
    """For each cluster of two or more records, the weakest match that holds it together and its parts.

    One row per part that the cluster falls into without matches of that weight: the part's smallest
    record id, its size and its names. Parts with unlike names point to a false merge.
    """
    records, scored = _saved_scored(spark, base)
    edges = snapshot(scored.where(F.col("match_probability") >= settings.CLUSTER_THRESHOLD).select(
        "unique_id_l", "unique_id_r", F.round("match_weight", 6).alias("match_weight")), "matches")
    parts = spanning.weakest_links(edges, snapshot(clustering.connected_components(edges), "clusters"))
    return parts.join(records.select("unique_id", "name"), "unique_id").groupBy("cluster_id", "part_id").agg(
        F.first("weakest_weight").alias("weakest_weight"), F.count("*").alias("records"),
        F.array_sort(F.collect_set("name")).alias("names"))


def company_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Golden records with industry, size, country, founding year, logos and tags; written as a table."""
    rows, final = _resolved_with_saved_model(spark, base)
    path = table_path(spark, "saved_model/company_profiles")
    profiles.with_profiles(final, rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def missed_merges(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of resolved companies with one country and founding year and similar names, for review."""
    rows, final = _resolved_with_saved_model(spark, base)
    companies = profiles.with_profiles(final, rows).select("cluster_id", "country", "founded").where(
        "country IS NOT NULL AND founded IS NOT NULL")
    names = rows.where("name_cleaned <> ''").select("cluster_id", F.col("name_cleaned").alias("name")).distinct()
    return similar_names.similar_owners(names.join(companies, "cluster_id"), "cluster_id", ["country", "founded"])


def clusters_by_run(records: DataFrame, model, runs: int) -> list[DataFrame]:
    """(unique_id, cluster_id) of each run. ``run`` of a record is the first one that sees it; later ones do, too.

    The runs are clustered together: a record has one node for each of them, and no edge joins two runs.
    """
    node = lambda side: (F.col(f"unique_id_{side}") * runs + F.col("run") - 1).alias(f"unique_id_{side}")
    nodes = clustering.connected_components(model_plans.matches_by_run(records, model, runs).select(node("l"), node("r")))
    components = snapshot(nodes.selectExpr(
        f"unique_id % {runs} + 1 AS run", f"unique_id div {runs} AS unique_id", f"cluster_id div {runs} AS cluster_id"), "clusters")
    return [clustering.attach_clusters(records.where(F.col("run") <= k).select("unique_id"),
                                       components.where(F.col("run") == k).drop("run")) for k in range(1, runs + 1)]


def cluster_id_history(spark: SparkSession, base: str, runs: int = 5) -> DataFrame:
    """For each cluster of today, the ids that its records had while the landing table grew.

    Run k sees the first k-th part of all arrivals. Record ids and cleaned names don't depend on
    later arrivals, so the table is staged once.
    """
    records = staged(spark, base)
    _, model = model_plans.saved_model(spark, base)
    arrivals = assign_unique_id(records.select("ingest_seq").distinct(), out="place")
    last = arrivals.count()
    ends = [-(-run * last // runs) for run in range(1, runs)]
    seen = {row["place"]: row["ingest_seq"] for row in arrivals.where(F.col("place").isin(ends)).collect()}
    first = F.coalesce(*[F.when(F.col("ingest_seq") <= seen.get(end, 0), F.lit(run)) for run, end in enumerate(ends, 1)], F.lit(runs))
    return stable_ids.id_history(clusters_by_run(records.withColumn("run", first), model, runs))


def resolve(spark: SparkSession, base: str, tables_prefix: str = "resolved/") -> dict:
    """The whole resolution run: stage, train, score candidates, cluster, merge, report.

    Writes the trained model, the cluster table and the golden-record table (each replaced on a
    rerun) and returns them with the cluster summary and the largest clusters' examples.
    """
    records = staged(spark, base, columns=RESOLVED_COLUMNS)
    linkage = model_plans.linkage_input(records)
    model = model_plans.training.train_model(linkage, records)
    model_df = model.to_frame(spark)
    model_df.write.mode("overwrite").parquet(table_path(spark, tables_prefix + MODEL_TABLE))
    scored = model_plans.scored_pairs(linkage, model)
    rows = golden.conform_cluster_rows(records.join(model_clusters(records, scored), "unique_id"))
    rows = write_clusters(rows, table_path(spark, tables_prefix + CLUSTERS_TABLE))
    final = write_final(golden.golden_records(golden.cluster_values(rows)),
                        table_path(spark, tables_prefix + FINAL_TABLE))
    report = {}
    for name, table in (("stats", stats(rows)), ("examples", examples(rows))):
        path = table_path(spark, tables_prefix + name)
        table.write.mode("overwrite").parquet(path)
        report[name] = spark.read.parquet(path)
    return {"model": model, "clusters": rows, "final": final, **report}


def resolve_companies(spark: SparkSession, base: str) -> DataFrame:
    """Landing rows to one golden record per company with a freshly trained model."""
    return resolve(spark, base)["final"]


def threshold_sweep(spark: SparkSession, base: str,
                    thresholds=(0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)) -> DataFrame:
    """Cluster count, largest cluster and singletons at each match-probability threshold."""
    records, scored = _saved_scored(spark, base)
    scored = snapshot(scored.where(F.col("match_probability") >= min(thresholds)).select(
        "unique_id_l", "unique_id_r", "match_probability"), "matches")
    parts = []
    for t in thresholds:
        s = sizes(model_clusters(records, scored, t))
        parts.append(s.agg(
            F.count(F.lit(1)).alias("clusters"), F.max("size").alias("largest_cluster"),
            F.count_if(F.col("size") == 1).alias("singletons")).select(
            F.lit(float(t)).alias("threshold"), "clusters", "largest_cluster", "singletons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_clusterings(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise agreement of the rule-based and the saved-model clusterings.

    Linked pairs are counted from group sizes (n records give n(n-1)/2 pairs), never listed.
    """
    records, scored = _saved_scored(spark, base)
    a = rule_based_clusters(records).withColumnRenamed("cluster_id", "a")
    b = model_clusters(records, scored).withColumnRenamed("cluster_id", "b")
    ab = a.join(b, "unique_id")
    linked = ab.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).select(F.lit("both").alias("kind"), "n").unionByName(
        a.groupBy("a").agg(F.count(F.lit(1)).alias("n")).select(F.lit("a").alias("kind"), "n")).unionByName(
        b.groupBy("b").agg(F.count(F.lit(1)).alias("n")).select(F.lit("b").alias("kind"), "n"))
    pairs = pairs_among(F.col("n"))
    totals = linked.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, pairs)), F.lit(0)).alias(k) for k in ("both", "a", "b")])
    out = totals.select(F.col("both").cast("bigint").alias("pairs_both"),
                        (F.col("a") - F.col("both")).cast("bigint").alias("pairs_a_only"),
                        (F.col("b") - F.col("both")).cast("bigint").alias("pairs_b_only"))
    return out.select("*",
                      F.try_divide(F.col("pairs_both").cast("double"), F.col("pairs_both") + F.col("pairs_b_only")).alias("precision"),
                      F.try_divide(F.col("pairs_both").cast("double"), F.col("pairs_both") + F.col("pairs_a_only")).alias("recall"))
