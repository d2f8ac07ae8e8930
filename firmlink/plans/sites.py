"""Which web sites belong to the same company, as a lookup for later matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions.domains import ascii_lower, host_of
from firmlink.operators import blocking
from firmlink.operators.clustering import connected_components
from firmlink.session import snapshot, table_path
from firmlink.settings import PROVIDER_KEY, BlockingRule
from firmlink.sources import tables

#: Sites of records that agree on one of these have one owner.
OWNER_RULES = (BlockingRule("record", ("ingest_seq",)), BlockingRule("linkedin_slug", ("linkedin_slug",), non_empty=True),
               BlockingRule("provider_key", PROVIDER_KEY))


def site_of(value: Column) -> Column:
    """Site of a domain or URL text, without ``www.``; NULL if it names none or the shared LinkedIn one."""
    site = F.regexp_replace(ascii_lower(host_of(F.trim(value))), r"^www\.", "")
    return F.when(site.contains(".") & ~F.concat(F.lit("."), site).endswith(".linkedin.com"), site)


def owners(landing: DataFrame) -> DataFrame:
    """(site, owner, owner_sites, records); the owner goes by its smallest site."""
    sites = F.array_distinct(F.array(site_of(F.col("domain")), site_of(F.col("url")), site_of(F.col("host"))))
    keys = [c for rule in OWNER_RULES for c in rule.columns]
    found = snapshot(landing.select(*keys, F.explode(sites).alias("site")).where("site IS NOT NULL"), "sites")
    groups = connected_components(blocking.key_star_edges(found, OWNER_RULES, "site")).select(
        F.col("unique_id").alias("site"), F.col("cluster_id").alias("owner"))
    seen = found.select("site", "ingest_seq").distinct().groupBy("site").agg(F.count("*").alias("records"))
    owned = seen.join(groups, "site", "left").withColumn("owner", F.coalesce("owner", "site"))
    sizes = owned.groupBy("owner").agg(F.count("*").alias("owner_sites"))
    return owned.join(sizes, "owner").select("site", "owner", "owner_sites", "records")


def site_owners(spark: SparkSession, base: str) -> DataFrame:
    """Web sites of all landing rows with their owner; written as a table."""
    path = table_path(spark, "site_owners")
    owners(tables.landing(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
