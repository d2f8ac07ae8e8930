"""Finds secrets in texts, also those that only look like one beside their other half.

Assignments, access keys and long hexadecimal runs are secrets by their form. A user name, a
random-looking string or an address alone is none. When an identifier and a random-looking
string stand within one scope of each other, they are two parts of one credential, and an address
in that scope tells where it opens; then each part is reported.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink.llm.texts import documents, map_texts
from firmlink.session import snapshot

#: Kinds that are secrets by form: pattern, the group whose length counts, and its least length.
#: A match that is too short is dropped, and the search goes on behind it.
BY_FORM = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Kinds that count only in company. A random-looking string has a digit, a capital and a small letter.
IN_COMPANY = {
    "identifier": r"""(?ai:client_?id|access_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "random": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}",
    "endpoint": r"""(?:https?|postgres|mysql|redis|mongodb|amqp|ftp)://[^\s"'<>]+""",
}
KINDS = [*BY_FORM, *IN_COMPANY]
#: Characters between two parts of a credential at most.
SCOPE = 300

_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _finder():
    by_form = [(kind, re.compile(pattern), group, least) for kind, (pattern, group, least) in enumerate(BY_FORM.values())]
    in_company = [(kind, re.compile(pattern)) for kind, pattern in enumerate(IN_COMPANY.values(), len(BY_FORM))]

    def find(text: str) -> tuple:
        spans = sorted((m.start(), kind, m.end()) for kind, pattern, group, least in by_form
                       for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
        parts = sorted((m.start(), kind, m.end()) for kind, pattern in in_company for m in pattern.finditer(text))
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(BY_FORM))]
        digest = hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        as_rows = lambda found: [{"start": a, "kind": k, "end": b} for a, k, b in found]
        return (*counts, digest, as_rows(spans), as_rows(parts), hashlib.md5(text.encode()).digest() if parts else None)

    return find


def _within(part: Column, scope: int, window) -> Column:
    """Whether a span with ``part`` lies within ``scope`` characters before or behind the row's."""
    before = F.max(F.when(part, F.col("end"))).over(window.rowsBetween(Window.unboundedPreceding, -1))
    behind = F.min(F.when(part, F.col("start"))).over(window.rowsBetween(1, Window.unboundedFollowing))
    return F.coalesce((F.col("start") - before <= scope), F.lit(False)) | F.coalesce(
        (behind - F.col("end") <= scope), F.lit(False))


def link_parts(spans: DataFrame, keys: list[str], scope: int = SCOPE) -> DataFrame:
    """The rows of ``spans`` (keys, start, kind, end) that count only in company and have it.

    Each row looks at the nearest complementary spans on both sides, in one pass over the spans of
    a text in order, so many parts in one text make no pairs.
    """
    place = {kind: i for i, kind in enumerate(KINDS)}
    is_kind = lambda *kinds: F.col("kind").isin([place[k] for k in kinds])
    order = Window.partitionBy(*keys).orderBy("start", "kind", "end")
    identifier, secret = is_kind("identifier", "access"), is_kind("random", "hex", "assign")
    near = spans.withColumn("by_identifier", _within(identifier, scope, order)).withColumn(
        "by_secret", _within(secret, scope, order))
    linked = F.when(is_kind("identifier"), F.col("by_secret")).when(is_kind("random"), F.col("by_identifier")).when(
        is_kind("endpoint"), F.col("by_identifier") & F.col("by_secret"))
    return near.where(linked).select(*keys, "start", "kind", "end")


def find_credentials(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_assign, n_access, n_hex, base_sha256, secrets) for every row of ``docs``.

    ``secrets`` lists all spans (start, kind as a place in KINDS, end) in code points, the end
    exclusive. ``base_sha256`` hashes those that are secrets by form. A NULL or empty text has none.
    """
    found = snapshot(map_texts(
        docs, _finder, f"n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans {_SPANS}, "
        f"parts {_SPANS}, text_key binary", id_col, text_col), "spans")
    # Rows that repeat an id with the same text have the same spans; their key is the same, too.
    keys = ["part_id", "part_key"]
    with_parts = found.where("text_key IS NOT NULL").select(
        F.col(id_col).alias("part_id"), F.col("text_key").alias("part_key"), F.concat("spans", "parts").alias("all"))
    spans = with_parts.dropDuplicates(keys).select(*keys, F.inline("all"))
    linked = link_parts(spans, keys, scope).groupBy(*keys).agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    joined = found.join(linked, found[id_col].eqNullSafe(linked["part_id"]) & (found["text_key"] == linked["part_key"]), "left")
    secrets = F.when(F.col("linked").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "linked")))
    return joined.select(found[id_col], "n_assign", "n_access", "n_hex", "base_sha256", secrets.alias("secrets"))


def document_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document, their spans written as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    written = F.transform("secrets", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return find_credentials(documents(spark, base)).withColumn("spans", F.array_join(written, ",")).drop("secrets")
