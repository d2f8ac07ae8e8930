"""Keeps or rejects texts by rules that vote, weighed by how reliable they prove to be.

Each rule looks at one measure of a text and votes good or bad, or abstains. No labels are needed:
expectation-maximisation over the vote patterns of the corpus estimates how often each rule votes
which way on good and on bad texts, and a text stays if the votes make it probably good. A doubtful
measure alone rejects nothing. Two plain limits come first and reject whatever the votes say.

Everything runs as DataFrame expressions. There are at most three to the power of the number of
rules vote patterns, so the estimation works on a small table however many texts there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.texts import WORD, by_key, document_key, documents
from firmlink.session import snapshot

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measure: (a vote for good at or below this value, a vote for bad at or above that one).
#: Between the two the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "capitals_per_letter": (0.1, 0.3),
    "repeated_lines": (0.1, 0.4),
    "repeated_words": (0.1, 0.3),
    "odd_word_length": (1.0, 2.0),
    "odd_word_ends": (0.05, 0.2),
}
#: Mean characters per word in ordinary prose; the rule on word length looks at the distance from it.
USUAL_WORD_CHARS = 5.25
#: Ends of words that prose hardly has: signs before white space, and doubled exclamation marks.
ODD_END = r"""[^\p{L}\p{N}\x20\x09-\x0D.,;:?!)"'»”][\x20\n]|!!"""
#: Shares of each vote that good and bad texts are taken to get before any are counted, and how
#: many counted texts this assumption weighs as much as.
ASSUMED = {1: (0.9, 0.65), 0: (0.09, 0.1), -1: (0.01, 0.25)}
ASSUMED_TEXTS = 20.0
ASSUMED_GOOD_SHARE = 0.8
ROUNDS = 15


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per text, for every row of ``docs``; all are 0 for a text that is NULL or has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Each step is a column of its own that the next one reads more than once: Spark then computes
    # it once per row and doesn't copy it into the functions that run per element.
    split = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    hashed = split.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = hashed.withColumn("windows", F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))),
        1, F.greatest(F.size("hashes") - 2, F.lit(0))))
    # Sorted with their places, equal windows are neighbours; most texts have none and skip this.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    as_next = lambda at, i: at["h"] == F.get("ordered", i + 1)["h"]
    as_last = lambda at, i: (i > 0) & (at["h"] == F.get("ordered", F.greatest(i - 1, F.lit(0)))["h"])
    repeated = ordered.withColumn("repeated", F.filter(
        "ordered", lambda at, i: F.coalesce(as_next(at, i), F.lit(False)) | as_last(at, i))["i"])
    covered = F.array_distinct(F.concat("repeated", F.transform("repeated", lambda i: i + 1),
                                        F.transform("repeated", lambda i: i + 2)))
    return repeated.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("repeated").isNull(), 0).otherwise(F.size(covered)).cast("bigint").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(ODD_END)).alias("n_odd_ends"),
        F.size("lines").alias("n_lines"))


def votes() -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 for abstaining."""
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    measures = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals_per_letter": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "odd_word_length": F.abs(share("word_chars", "n_words") - USUAL_WORD_CHARS),
        "odd_word_ends": share("n_odd_ends", "n_words"),
    }
    return [F.when(measures[rule] <= good, 1).when(measures[rule] >= bad, -1).otherwise(0).alias(rule)
            for rule, (good, bad) in RULES.items()]


def _chance_good(good_share: float, rates: dict[tuple[str, int], tuple[float, float]]) -> Column:
    """Probability that a text with these votes is good; ``rates``: how often good and bad texts get a vote."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for rule in RULES:
        by_vote = {vote: math.log(rates[rule, vote][0] / rates[rule, vote][1]) for vote in (1, 0, -1)}
        odds = odds + F.when(F.col(rule) == 1, by_vote[1]).when(F.col(rule) == -1, by_vote[-1]).otherwise(by_vote[0])
    return 1 / (1 + F.exp(-odds))


def learn_rules(patterns: DataFrame, rounds: int = ROUNDS) -> Column:
    """Expression for the probability that a text is good, from (one column per rule, texts).

    With no texts the assumed shares stand.
    """
    rates = {(rule, vote): ASSUMED[vote] for rule in RULES for vote in ASSUMED}
    good_share = ASSUMED_GOOD_SHARE
    each_vote = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("vote")) for rule in RULES)))
    for _ in range(rounds):
        judged = patterns.coalesce(1).select("texts", (F.col("texts") * _chance_good(good_share, rates)).alias("good"),
                                             each_vote.alias("by"))
        counted = {(row["rule"], row["vote"]): (row["good"], row["texts"] - row["good"]) for row in judged.groupBy(
            "by.rule", "by.vote").agg(F.sum("good").alias("good"), F.sum("texts").alias("texts")).collect()}
        if not counted:
            break
        # Each text has one vote of the first rule, so these add up to all texts.
        totals = [sum(counted.get((next(iter(RULES)), vote), (0, 0))[i] for vote in ASSUMED) for i in (0, 1)]
        rates = {(rule, vote): tuple(
            (counted.get((rule, vote), (0, 0))[i] + ASSUMED_TEXTS * ASSUMED[vote][i]) / (totals[i] + ASSUMED_TEXTS)
            for i in (0, 1)) for rule, vote in rates}
        good_share = (totals[0] + ASSUMED_TEXTS * ASSUMED_GOOD_SHARE) / (sum(totals) + ASSUMED_TEXTS)
    return _chance_good(good_share, rates)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts, votes, ``base_failed``, ``chance_good`` and ``kept`` of every row of ``docs``.

    A text that is NULL, empty or shorter than fifty words fails the first limit.
    """
    few_words = F.col("n_words") < MIN_WORDS
    much_repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = snapshot(measure(docs, id_col, text_col).select("*", *votes()).withColumn(
        "base_failed", few_words | much_repeated), "measures")
    # The votes of texts that the plain limits reject anyway would teach little about the others.
    patterns = snapshot(measured.where(~F.col("base_failed")).groupBy(*RULES).agg(
        F.count("*").alias("texts")).coalesce(1), "patterns")
    return measured.withColumn("chance_good", learn_rules(patterns)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("chance_good") >= 0.5))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kept = judge(keyed, "key", "text").where("kept").select(F.col("doc_id").alias("key"))
    return by_key(docs, kept, "left_semi", id_col, text_col)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(documents(spark, base)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chance_good", *RULES)
