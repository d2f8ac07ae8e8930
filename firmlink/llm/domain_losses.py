"""Scores texts by how much better a target domain's language model predicts them than a general one.

Both models are bigram models over one vocabulary, counted over the target texts and over all texts. A text's
score is its mean loss per word under the target model less that under the general model: below zero it
reads like the target. A pair's chance is its own share after the first word, mixed with the second word's
chance alone:

    P(w | v) = (n(v, w) + BACKOFF_WORDS P(w)) / (n(v) + BACKOFF_WORDS)

Every word and every pair of words counts, however rare, so the counts grow with the texts and can't be sent to
every task. Texts are worked on in portions instead. A portion asks once for each different word and pair in it,
and its question already holds how often they occur there. The answers are the sums over all portions, in the
order of the questions. Words and pairs are known by 64-bit hashes and dealt out by them, so even the most common
word is one number per portion. Columns of numbers travel as compressed bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.texts import Memo, documents
from firmlink.session import snapshot
from firmlink.sources.tables import table

#: Words that the single-word model weighs as much as in the chances after a word.
BACKOFF_WORDS = 50.0
#: Words in a portion of texts, unless a single text has more.
PORTION = 1_000_000
#: Words for each of the parts in which counts are added up.
PART = 1_000_000

_WORDS, _PAIRS = 0, 1


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first, so that small ones take little room."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8")[:, 0]


class _Portion:
    """The words of some texts: different ones, the place of each in them, and the same for pairs within a text."""

    def __init__(self, words: np.ndarray, places: np.ndarray, sizes: np.ndarray):
        self.words, self.places = words, places
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.first = np.flatnonzero(self.text[1:] == self.text[:-1])  # words with another one behind
        mixed = words[places[self.first]] * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ (mixed >> np.uint64(29))) + words[places[self.first + 1]]) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.pairs, self.pair_places = np.unique(mixed ^ (mixed >> np.uint64(32)), return_inverse=True)

    def counts(self, kind: int, counted: np.ndarray) -> list[np.ndarray]:
        """How often each word or pair occurs in the ``counted`` texts, and words also before another one."""
        inside = counted[self.text]
        followed = self.first[inside[self.first]]
        if kind == _PAIRS:
            return [np.bincount(self.pair_places[inside[self.first]], minlength=len(self.pairs))]
        return [np.bincount(self.places[some], minlength=len(self.words)) for some in (inside, followed)]


def _portions(texts: DataFrame) -> DataFrame:
    """Rows (portion, ids, sizes, counted, words, places) of (id, text, counted)."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_of = Memo(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"))
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def portion() -> pa.RecordBatch:
            words, places = np.unique(np.concatenate([row[1] for row in held]), return_inverse=True)
            ids = pa.array([[row[0] for row in held]], pa.list_(id_type))
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), ids, pa.array([[len(row[1]) for row in held]], pa.list_(pa.int64())),
                pa.array([[bool(row[2]) for row in held]], pa.list_(pa.bool_())), pa.array([_packed(np.diff(words, prepend=np.uint64(0)))]),
                pa.array([_packed(places)])], ["portion", "ids", "sizes", "counted", "words", "places"])

        for batch in batches:
            id_type = batch.column(0).type
            for text_id, text, counts in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or "").encode().split()
                held.append((text_id, np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words)), counts))
                size += len(words) + 1
                if size >= PORTION:
                    yield portion()
                    number, held, size = number + 1, [], 0
        if held:
            yield portion()

    return texts.select("id", "text", "counted").mapInArrow(
        run, f"portion bigint, ids array<{kind}>, sizes array<bigint>, counted array<boolean>, words binary, places binary")


def _read(row: dict) -> _Portion:
    words = np.cumsum(_unpacked(row["words"]), dtype=np.uint64)
    return _Portion(words, _unpacked(row["places"]).astype(np.int64), np.array(row["sizes"]))


def _questions(portions: DataFrame, parts: int) -> DataFrame:
    """(part, kind, portion, keys, counts): each portion's words and pairs, dealt into ranges of their hashes.

    They are counted in the ``counted`` texts and in those of them whose places are in ``target``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                portion, counted = _read(row), np.array(row["counted"])
                target = np.zeros(len(counted), bool)
                target[row["target"] or []] = True
                for kind, keys in ((_WORDS, portion.words), (_PAIRS, portion.pairs)):
                    counts = [column for some in (counted, counted & target) for column in portion.counts(kind, some)]
                    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                    cuts = np.searchsorted(part, np.arange(parts + 1))
                    rows = [(at, kind, row["portion"], _packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                             [_packed(column[a:b]) for column in counts]) for at, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                        (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary())))],
                        ["part", "kind", "portion", "keys", "counts"])

    return portions.mapInArrow(run, "part int, kind int, portion bigint, keys binary, counts array<binary>")


def _answer(asked: pa.Table) -> pa.Table:
    """The sums of all counts for each key, in the order in which each portion asked."""
    keys = [np.cumsum(_unpacked(packed), dtype=np.uint64) for packed in asked["keys"].to_pylist()]
    different, place = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(some) for some in keys])[:-1]
    sums = []
    for column in zip(*asked["counts"].to_pylist()):
        total = np.zeros(len(different), np.int64)
        np.add.at(total, place, np.concatenate([_unpacked(packed) for packed in column]).astype(np.int64))
        sums.append([_packed(some) for some in np.split(total[place], cuts)])
        seen = np.count_nonzero(total) if len(sums) == 1 else seen
    return pa.table({"part": asked["part"], "kind": asked["kind"], "portion": asked["portion"],
                     "counts": pa.array([list(row) for row in zip(*sums)], pa.list_(pa.binary())), "seen": pa.array([seen] * len(asked), pa.int64())})


def score_texts(docs: DataFrame, target: DataFrame, counted: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, n_words, target_loss, general_loss, score) for every row; no losses for a text without words.

    The models are learned from the same texts: the general one from those that are ``counted`` (all if not given;
    NULL counts as no), the target one from those of them whose ids are in ``target``, a table of ids. Losses are
    means per word.
    """
    keep = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    portions = snapshot(_portions(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), keep.alias("counted"))), "portions")
    # Only ids are joined to the target's, so no text is shuffled.
    members = portions.select("portion", F.posexplode("ids").alias("place", "id")).join(
        target.toDF("id"), "id", "left_semi").groupBy("portion").agg(F.collect_list("place").alias("target"))
    marked = portions.join(members, "portion", "left")
    words = lambda some: F.sum(F.aggregate(some, F.lit(0).cast("bigint"), lambda a, b: a + b))
    of_counted = F.zip_with("sizes", "counted", lambda size, counts: F.when(counts, size).otherwise(0))
    of_target = F.transform(F.coalesce("target", F.array().cast("array<int>")), lambda place: F.get("counted", place))
    asked, general, of_domain = (n or 0 for n in marked.select("sizes", "target", of_counted.alias("counted")).withColumn(
        "target", of_target).agg(
        words("sizes"), words("counted"), words("target")).first())
    answers = snapshot(_questions(marked, asked // PART + 1).groupBy("part", "kind").applyInArrow(
        _answer, "part int, kind int, portion bigint, counts array<binary>, seen bigint"), "answers")
    different = answers.where(F.col("kind") == _WORDS).groupBy("part").agg(F.max("seen").alias("seen")).agg(F.sum("seen")).first()[0] or 0
    sizes = {"general": general + different + 1.0, "target": of_domain + different + 1.0}  # one for each word and the unseen ones
    kind = docs.schema[id_col].dataType.simpleString()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        portion = _read(row)
        counts = {}
        for at in sorted(answers.to_pylist(), key=lambda at: at["part"]):
            counts.setdefault(at["kind"], []).append([_unpacked(packed) for packed in at["counts"]])
        counts = {kind: [np.concatenate(column).astype(float) for column in zip(*found)] for kind, found in counts.items()}
        n = np.array(row["sizes"])
        found = {"id": texts["ids"].combine_chunks().flatten(), "n_words": pa.array(n, pa.int64())}
        for i, (model, size) in enumerate(sizes.items()):
            total = np.zeros(len(n))
            if len(portion.words):
                times, before = counts[_WORDS][2 * i:2 * i + 2]
                total += np.bincount(portion.text, -np.log((times + 1) / size)[portion.places], len(n))
            if len(portion.pairs):
                v, w = portion.places[portion.first], portion.places[portion.first + 1]
                gain = counts[_PAIRS][i][portion.pair_places] * size / (BACKOFF_WORDS * (times[w] + 1))
                total += np.bincount(portion.text[portion.first], np.log1p(before[v] / BACKOFF_WORDS) - np.log1p(gain), len(n))
            found[f"{model}_loss"] = pa.array(total / np.maximum(n, 1), mask=n == 0)
        return pa.table(found).select(["id", "n_words", "target_loss", "general_loss"])

    return portions.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(
        score, f"id {kind}, n_words bigint, target_loss double, general_loss double").select(
        F.col("id").alias(id_col), "n_words", "target_loss", "general_loss", (F.col("target_loss") - F.col("general_loss")).alias("score"))


def document_losses(spark: SparkSession, base: str) -> DataFrame:
    """All documents scored for likeness to those that are labelled sound and not toxic."""
    good = table(spark, base, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    return score_texts(documents(spark, base), good)
