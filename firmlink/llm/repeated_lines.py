"""Deletes runs of lines that stand in an earlier document, too.

The lines of all documents form sequences of line ids. Prefix doubling ranks every suffix by its
first line, then its first two, four, eight lines, each time from the ranks of two neighbouring
halves. Suffixes that begin with the same lines are thus an interval of the suffix array, found by
equal ranks. Of each repeated run with enough words, the first copy in the order of the documents
stays and the later ones go.

It is enough to look at shortest runs: from each line on, and back from each line, just so many
lines that the words suffice. A longer repeated run is exactly the union of such shortest ones. As
every line counts at least one word, they bound the number of doublings. Lines that occur once can
be in no repeated run and leave the work after the first ranking.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from firmlink.llm.texts import documents, map_texts
from firmlink.operators.ids import assign_unique_id
from firmlink.session import snapshot

#: Words that a repeated run must have.
MIN_WORDS = 50

_DOC = ["id", "mixed"]  # a document is known by its id and the hash of its text


def _line_reader(min_words: int):
    """Lists a text's lines with words: place, digest, and the sizes of the shortest runs from and to each."""
    def read(text: str) -> tuple[list[dict]]:
        lines = [(line, len(line.encode().split())) for line in text.split("\n")]
        lines = [line for line in lines if line[1]]
        ahead, back = [0] * len(lines), [0] * len(lines)
        start = words = 0
        for end, (_, count) in enumerate(lines):
            words += count
            while words - lines[start][1] >= min_words:
                ahead[start] = ahead[start] or end + 1 - start
                words -= lines[start][1]
                start += 1
            if words >= min_words:
                ahead[start] = ahead[start] or end + 1 - start
                back[end] = end + 1 - start
        return ([{"place": place, "ahead": ahead[place], "back": back[place],
                  "line": hashlib.blake2b(line.encode(), digest_size=16).digest()}
                 for place, (line, _) in enumerate(lines)],)

    return read


def _ranked(rows: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """(keys, rank): the keys that occur more than once, numbered in ascending order."""
    repeated = rows.where(" AND ".join(f"{key} IS NOT NULL" for key in keys)).groupBy(*keys).agg(
        F.count("*").alias("times")).where("times > 1").drop("times")
    return assign_unique_id(repeated, keys, rank)


def _key(id_col: str, text_col: str) -> list[Column]:
    """A document is known by its id and text; one without an id comes behind all others."""
    return [F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(text_col).alias("mixed")]


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, mixed, runs): documents with later copies of line runs, each run by its start and size.

    Starts and sizes count lines with words only. Rows that repeat both id and text are one document.
    """
    known = docs.select(F.struct(*_key(id_col, text_col)).alias("doc"), text_col)
    lines = snapshot(map_texts(
        known, lambda: _line_reader(min_words), "lines array<struct<place:int,ahead:int,back:int,line:binary>>",
        "doc", text_col).select("doc.*", F.inline("lines")), "lines")
    ranks = snapshot(lines.join(_ranked(lines, ["line"], "rank_0"), "line").drop("line").dropDuplicates(
        [*_DOC, "place"]), "ranks")
    longest = ranks.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    doublings = max(longest.bit_length() - 1, 0)
    in_order = Window.partitionBy(*_DOC).orderBy("place")
    for k in range(doublings):
        is_next = F.lead("place", 2**k).over(in_order) == F.col("place") + 2**k
        halves = snapshot(ranks.withColumn("half", F.when(is_next, F.lead(f"rank_{k}", 2**k).over(in_order))), "halves")
        pair = [f"rank_{k}", "half"]
        ranks = halves.join(_ranked(halves, pair, f"rank_{k + 1}"), pair, "left").drop("half")
    ranks = snapshot(ranks.select(*_DOC, "place", "ahead", "back", F.array(
        *(f"rank_{k}" for k in range(doublings + 1))).alias("ranks")), "ranks")
    ahead = ranks.select(*_DOC, F.col("place").alias("start"), F.col("ahead").alias("size"))
    back = ranks.select(*_DOC, (F.col("place") - F.col("back") + 1).alias("start"), F.col("back").alias("size"))
    k = F.floor(F.log2("size")).cast("int")
    # A run of any size is known by the ranks of its first and of its last 2**k lines, which overlap.
    runs = ahead.unionByName(back).where("size > 0").distinct().withColumn(
        "last", (F.col("start") + F.col("size") - F.pow(F.lit(2), k)).cast("int"))
    at = lambda place, rank: ranks.select(*_DOC, F.col("place").alias(place), F.col("ranks").alias(rank))
    ranked = snapshot(runs.join(at("start", "from_start"), [*_DOC, "start"]).join(at("last", "from_last"), [*_DOC, "last"]).select(
        *_DOC, "start", "size", F.get("from_start", k).alias("first_rank"), F.get("from_last", k).alias("last_rank")).where(
        "first_rank IS NOT NULL AND last_rank IS NOT NULL"), "runs")
    same, position = ["size", "first_rank", "last_rank"], F.struct(*_DOC, "start")
    first = ranked.groupBy(*same).agg(F.min(position).alias("first"), F.count("*").alias("times")).where("times > 1")
    return ranked.join(first, same).where(position > F.col("first")).groupBy(*_DOC).agg(
        F.collect_list(F.struct("start", "size")).alias("runs"))


@F.pandas_udf(StringType())
def _without_runs(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
    def rest(text: str | None, starts, sizes) -> str | None:
        if text is None or starts is None:
            return text
        gone = {place for start, size in zip(starts, sizes) for place in range(start, start + size)}
        kept, place, stays = [], 0, True
        for line in text.split("\n"):
            if line.encode().split():
                stays = place not in gone
                place += 1
            if stays:  # a line without words goes with the line before it
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([rest(*row) for row in zip(texts, starts, sizes)], dtype=object)


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, their texts without later copies of line runs.

    A text that repeats earlier ones from end to end becomes empty; NULL stays NULL. Rows that
    repeat both id and text get the same text.
    """
    copies = later_copies(docs, min_words, id_col, text_col)
    id_key, text_key = _key(id_col, text_col)
    joined = docs.alias("docs").join(copies.alias("copies"), (id_key == F.col("copies.id")) & (
        text_key == F.col("copies.mixed")), "left")
    text = _without_runs(F.col(f"docs.{text_col}"), F.col("copies.runs.start"), F.col("copies.runs.size"))
    return joined.select(*(text.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without runs of lines with fifty words or more that an earlier one has, too."""
    return delete_repeated_lines(documents(spark, base).select("doc_id", "text"))
