"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary matches of a text by their ends. Dynamic
programming keeps, for each position, the best score up to it and the number of pieces on that
path. Ties follow the ``tokenizers`` library's unigram model: of equal scores the piece that
starts first wins, and a character outside the vocabulary costs ten below the lowest score and
counts as its UTF-8 bytes if the vocabulary has byte pieces, else together with its neighbours
as one.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from firmlink.llm.texts import Memo, documents, map_texts
from firmlink.llm.vocabulary import SPACE, Vocabulary, chunk_pattern, default_path, read_vocabulary

UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of the best-scoring segmentation of a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.by_bytes = bool(vocabulary.bytes)
        self.matches = ahocorasick.Automaton()
        for piece, (_, score) in vocabulary.pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.unknown_score = min(score for _, score in vocabulary.pieces.values()) - UNKNOWN_PENALTY
        self.chunks = re.compile(chunk_pattern(vocabulary.pieces))
        self.count_of = Memo(self.count_chunk)

    def count_chunk(self, chunk: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in chunk]  # longest match first
        for end, match in self.matches.iter(chunk):
            ends[end].append(match)
        scores, counts, unknown = [0.0], [0], [False]
        for end, found in enumerate(ends):
            best = None
            for size, score in found:
                start = end + 1 - size
                if best is None or score + scores[start] > best:
                    best, count, odd = score + scores[start], counts[start] + 1, False
            if chunk[end] not in self.single and (best is None or self.unknown_score + scores[end] > best):
                best, odd = self.unknown_score + scores[end], True
                count = counts[end] + (len(chunk[end].encode()) if self.by_bytes else not unknown[end])
            scores.append(best)
            counts.append(count)
            unknown.append(odd)
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text; 0 for an empty one."""
        if not text:
            return 0
        return sum(map(self.count_of.__getitem__, self.chunks.findall(SPACE + text.replace(" ", SPACE))))


def count_pieces(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_chars) for each input row, repeated rows included; 0 for a NULL or empty text."""
    def start():
        counter = PieceCounter(vocabulary)
        return lambda text: (counter.count(text), len(text))

    return map_texts(docs, start, "n_tokens bigint, n_chars bigint", id_col, text_col)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with the 32,000 pieces and their scores as a unigram model."""
    return count_pieces(documents(spark, base), read_vocabulary(default_path()))
