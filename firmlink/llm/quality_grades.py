"""Grades texts by a regression on ordered ratings.

The model is a cumulative link: one score per text from weights of hashed text features, and
thresholds in ascending order between the grades. All grades share the weights, so a rating says
something about its neighbours, too. The result is the expected grade and the chance of at least
a wanted grade, which decides.

Weights are fitted on a bounded sample of rated texts; every text is graded.
"""

from __future__ import annotations

import re
import zlib
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.texts import Memo, documents, map_texts
from firmlink.sources.tables import table

FEATURE_BITS = 20
STEM_LETTERS = 5
#: Rated texts that the weights are fitted on, the first by a hash of their ids.
SAMPLE_TEXTS = 8000
#: A feature gets a weight if at least so many rated texts have it, and if for some grade the share of
#: them with it or a better one lies so many standard errors from that of all texts. What varies by
#: chance would only blur the grades.
MIN_TEXTS = 5
MIN_ERRORS = 4.0
STEPS = 300
STEP_SIZE = 0.1
SHRINK = 0.01
#: Shares of a text's words are small numbers; the score is their weighted sum times this.
SCALE = 30.0

_KINDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256)),
                         b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128)
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)


def features_of_word(word: bytes) -> tuple[int, int, int]:
    """The hashed word without case and punctuation, its first letters, and its form, as ``Aa,`` for ``Word,``.

    The first letters stand for words of one stem, most of which are too rare to learn from.
    """
    form = _RUNS.sub(rb"\1", word.translate(_KINDS))
    plain = word.decode().lower().strip(""".,;:!?()"'""")
    mask = (1 << FEATURE_BITS) - 1
    return (zlib.crc32(plain.encode()) & mask, zlib.crc32(f"{plain[:STEM_LETTERS]}-".encode()) & mask,
            zlib.crc32(b" " + form) & mask)


class GradeModel(NamedTuple):
    """``weights`` by feature; a text's score is their mean over its words, times ``SCALE``."""

    weights: dict[int, float]
    thresholds: list[float]

    def at_least(self, score: float) -> list[float]:
        """Chance of each grade from 1 up, or a better one."""
        return [1 / (1 + float(np.exp(np.clip(threshold - score, -500, 500)))) for threshold in self.thresholds]


def fit_grades(sizes: np.ndarray, features: np.ndarray, shares: np.ndarray, grade: np.ndarray,
               n_grades: int) -> GradeModel:
    """Most likely weights and thresholds.

    ``features`` and ``shares`` of words with them stand text after text, ``sizes`` of them for each.
    """
    rows = np.repeat(np.arange(len(grade), dtype=np.int32), sizes)
    seen = np.bincount(features, minlength=1 << FEATURE_BITS)
    tells = np.zeros(len(seen), bool)
    for least in range(1, n_grades):
        reached = grade >= least
        share = reached.mean() if len(grade) else 0.0
        from_share = np.bincount(features, (reached - share)[rows], len(seen))
        tells |= np.abs(from_share) >= MIN_ERRORS * np.maximum(np.sqrt(share * (1 - share) * seen), 1e-9)
    kept = np.flatnonzero((seen >= MIN_TEXTS) & tells)
    place = np.full(len(seen), -1)
    place[kept] = np.arange(len(kept))
    has_weight = place[features] >= 0
    rows, columns, shares = rows[has_weight], place[features[has_weight]], SCALE * shares[has_weight]
    # The parameters: weights, the first threshold and the logarithms of the gaps between thresholds.
    values = np.zeros(len(kept) + n_grades - 1)
    values[len(kept)] = -1.0
    speed, scale = np.zeros_like(values), np.zeros_like(values)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def thresholds() -> np.ndarray:
        ends = values[len(kept):]
        return ends[0] + np.concatenate([[0.0], np.cumsum(np.exp(ends[1:]))])

    for step in range(1, (STEPS if len(grade) else 0) + 1):
        bounds = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        score = np.bincount(rows, shares * values[columns], len(grade))
        upper, lower = sigmoid(bounds[grade + 1] - score), sigmoid(bounds[grade] - score)
        likely = np.maximum(upper - lower, 1e-9)
        slope = np.zeros_like(values)
        slope[:len(kept)] = np.bincount(columns, shares * (upper + lower - 1)[rows], len(kept)) - SHRINK * values[:len(kept)]
        by_bound = (np.bincount(grade + 1, upper * (1 - upper) / likely, n_grades + 1)
                    - np.bincount(grade, lower * (1 - lower) / likely, n_grades + 1))[1:n_grades]
        later = np.cumsum(by_bound[::-1])[::-1]  # a gap moves every threshold behind it
        slope[len(kept):] = np.concatenate([later[:1], later[1:] * np.exp(values[len(kept) + 1:])])
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        values += STEP_SIZE * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return GradeModel(dict(zip(kept.tolist(), values[:len(kept)].tolist())), thresholds().tolist())


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features, shares): the different features of each text and the share of words that have them."""
    def start():
        of_word = Memo(features_of_word)

        def features(text: str) -> tuple[np.ndarray, np.ndarray]:
            words = text.encode().split()
            found = np.fromiter(chain.from_iterable(map(of_word.__getitem__, words)), np.int32)
            different, counts = np.unique(found, return_counts=True)
            return different, counts / max(len(words), 1)

        return features

    return map_texts(docs, start, "features array<int>, shares array<double>", id_col, text_col)


def learn_grades(docs: DataFrame, ratings: DataFrame, grade: Column, n_grades: int,
                 sample_texts: int = SAMPLE_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """The model for ``grade``, an expression over ``ratings`` with values from 0 to ``n_grades - 1``.

    Ratings without a grade or a document are passed over. Without any, all texts score alike.
    """
    rated = ratings.select(F.col(id_col).alias("rated_id"), grade.cast("int").alias("grade")).where(
        F.col("grade").between(0, n_grades - 1) & F.col("rated_id").isNotNull())
    sample = rated.orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(sample_texts)
    # The sample has a fixed size, so it may go to every task that reads the documents.
    texts = docs.select(id_col, text_col).join(F.broadcast(sample), F.col(id_col) == F.col("rated_id")).select(
        F.struct(id_col, "grade").alias("rating"), text_col)
    # As Arrow columns the sample takes a fraction of the memory that Python numbers would.
    found = text_features(texts, "rating", text_col).toArrow()
    rating = found.column("rating").combine_chunks()
    order = pc.sort_indices(pa.table([rating.field(0), rating.field(1)], ["id", "grade"]),
                            [("id", "ascending"), ("grade", "ascending")])
    features, shares = (found.column(name).combine_chunks().take(order) for name in ("features", "shares"))
    return fit_grades(features.value_lengths().to_numpy(zero_copy_only=False), features.flatten().to_numpy(),
                      shares.flatten().to_numpy(), rating.field(1).take(order).to_numpy().astype(int), n_grades)


def grade_texts(docs: DataFrame, model: GradeModel, least_grade: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, expected_grade, chance, kept) for every row: ``chance`` is that of ``least_grade`` or better.

    A NULL or empty text has no features and gets what the thresholds alone say.
    """
    def start():
        weight_of = Memo(lambda word: sum(model.weights.get(feature, 0.0) for feature in features_of_word(word)))

        def grade(text: str) -> tuple[float, float, bool]:
            words = text.encode().split()
            chances = model.at_least(SCALE * sum(map(weight_of.__getitem__, words)) / max(len(words), 1))
            return sum(chances), chances[least_grade - 1], chances[least_grade - 1] >= 0.5

        return grade

    return map_texts(docs, start, "expected_grade double, chance double, kept boolean", id_col, text_col)


def graded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Grades of all documents: 0 is toxic, 1 junk, 2 good; those that are probably good stay."""
    docs = documents(spark, base)
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return grade_texts(docs, learn_grades(docs, table(spark, base, "labels"), grade, 3), 2)
