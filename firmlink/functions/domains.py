"""Domain labels: the first significant label of a record's domain, url or host."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host part of a domain or URL: optional scheme or '//', optional user info, then the host.
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://|//)?(?:[^/?#@]*@)?([^/:?#]*)"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_of(value: Column) -> Column:
    """Host of a domain or URL text, with one trailing dot dropped."""
    host = F.regexp_extract(value, HOST_PATTERN, 1)
    return F.when(host.endswith("."), host.substr(F.lit(1), F.char_length(host) - 1)).otherwise(host)


def _labels(value: Column) -> Column:
    return F.split(host_of(value), r"\.", -1)


def ascii_lower_py(s: str) -> str:
    return s.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def _last_two(value: Column) -> Column:
    labels = _labels(value)
    n = F.size(labels)
    return ascii_lower(F.concat_ws(".", F.get(labels, n - 2), F.get(labels, n - 1)))


def domain_label(domain: Column, url: Column, host: Column, known: Column,
                 stop_labels: list[str] | None = None) -> Column:
    """First significant label of ``coalesce(domain, url, host)``; NULL for LinkedIn domains.

    ``known`` tells whether the last two labels are a known suffix. If they are and there are
    three or more labels, the third label from the end
    is taken, else the second from the end; fewer than two labels give ''. ``stop_labels``
    (off by default) turns shared labels such as ``linkedin`` or ``k12`` into NULL.
    """
    value = F.coalesce(domain, url, host)
    labels = _labels(value)
    n = F.size(labels)
    label = (
        F.when(n < 2, F.lit(""))
        .when((n >= 3) & known, F.try_element_at(labels, n - 2))
        .otherwise(F.try_element_at(labels, n - 1))
    )
    result = F.when(ascii_lower(domain).contains("linkedin.com"), F.lit(None).cast("string")).when(
        value.isNull(), F.lit(None).cast("string")).otherwise(label)
    if stop_labels:
        result = F.when(ascii_lower(result).isin([ascii_lower_py(s) for s in stop_labels]),
                        F.lit(None).cast("string")).otherwise(result)
    return result


def with_domain_label(df: DataFrame, suffixes: DataFrame, out: str = "domain_without_tld",
                      domain: str = "domain", url: str = "url", host: str = "host",
                      stop_labels: list[str] | None = None) -> DataFrame:
    """Add the domain label column. Suffixes are matched by a join, so their number doesn't matter."""
    columns = [F.col(domain), F.col(url), F.col(host)]
    known = suffixes.select(ascii_lower(F.col("suffix")).alias("_suffix")).where("_suffix IS NOT NULL").distinct()
    joined = df.join(known, _last_two(F.coalesce(*columns)) == F.col("_suffix"), "left")
    return joined.withColumn(out, domain_label(*columns, F.col("_suffix").isNotNull(), stop_labels)).drop("_suffix")
