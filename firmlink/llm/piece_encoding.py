"""Exact encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

Merging pair by pair gives one token sequence per text, and a sequence is that one exactly when
each two neighbours, merged again from their characters, come out as the same two tokens. So the
encoder walks the text, takes the longest vocabulary match that fits its left neighbour and steps
back when no match fits. A position from which no way led on is marked and never tried again,
which keeps the walk linear in the text's length.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from firmlink.llm.texts import Memo, documents, map_texts
from firmlink.llm.vocabulary import SPACE, Vocabulary, chunk_pattern, default_path, read_vocabulary


class PieceCodec:
    """``encode`` and ``decode`` as the sentencepiece library does them, without sampling."""

    def __init__(self, vocabulary: Vocabulary, memo_limit: int = 500_000):
        self.vocabulary = vocabulary
        self.scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        made = {piece for piece in self.scores if self.merged(piece) == [piece]}  # merging makes no others
        self.matches = ahocorasick.Automaton()
        for piece in made:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {piece: next((piece[:size] for size in range(len(piece) - 1, 1, -1) if piece[:size] in made), piece[0])
                        for piece in made if len(piece) > 1}
        self.chunks = re.compile(chunk_pattern(self.scores))
        self.fits = Memo(lambda pair: self.merged(pair[0] + pair[1]) == [*pair], memo_limit)
        self.ids_of = Memo(self._encode_chunk, memo_limit)
        self.ids_of_piece = {piece: (i,) for piece, (i, _) in vocabulary.pieces.items()}
        self.surfaces = self._surfaces()
        self.opens_with_space = {i for piece, (i, _) in vocabulary.pieces.items() if piece[0] == SPACE}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by plain merging: best score first, then leftmost."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def split(self, chunk: str) -> list[str]:
        """Pieces of a chunk; a character outside the vocabulary is a piece of its own."""
        # Matches come by their ends, so the last one kept for a start is the longest.
        longest = {end - before: piece for end, (before, piece) in self.matches.iter(chunk)}
        fits, shorter, size = self.fits, self.shorter, len(chunk)
        dead_ends = bytearray(size + 1)  # positions from which no way led on
        taken: list[str] = []
        at, piece = 0, longest.get(0, chunk[0])
        while True:
            while piece and (dead_ends[at + len(piece)] or taken and not fits[taken[-1], piece]):
                piece = shorter.get(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                if at == size:
                    return taken
                piece = longest.get(at) or chunk[at]
            else:
                dead_ends[at] = 1
                piece = taken.pop()
                at -= len(piece)
                piece = shorter.get(piece)

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        known = self.ids_of_piece
        return tuple(chain.from_iterable(known.get(piece) or self._ids_of_unknown(piece) for piece in self.split(chunk)))

    def _ids_of_unknown(self, character: str) -> list[int]:
        if self.vocabulary.bytes:
            return [self.vocabulary.bytes[byte] for byte in character.encode()]
        return [self.vocabulary.unknown]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without an end id; none for an empty text."""
        if not text:
            return []
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.ids_of.__getitem__, chunks)))

    def _surfaces(self) -> list[str]:
        """Text of each id. A byte above 127 is written as Python's escape for it, so that joined
        bytes become characters again when the whole text is encoded and decoded once."""
        ids = {i: piece.replace(SPACE, " ") for piece, (i, _) in self.vocabulary.pieces.items()}
        ids |= {i: bytes([byte]).decode("utf-8", "surrogateescape") for byte, i in enumerate(self.vocabulary.bytes)}
        ids.setdefault(self.vocabulary.unknown, " ⁇ ")
        return [ids.get(i, "") for i in range(max(ids) + 1)]

    def decode(self, ids: list[int]) -> str:
        text = "".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.surfaces[i]), None)
        if first in self.opens_with_space:  # the space that encoding put before the text
            text = text[1:]
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, ids): each text's token ids with the end id behind them.

    One row per input row, repeated rows included; a NULL or empty text has the end id alone.
    """
    def start():
        codec = PieceCodec(vocabulary)
        return lambda text: ([*codec.encode(text), vocabulary.end],)

    return map_texts(docs, start, "ids array<int>", id_col, text_col)


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): what encoding and decoding each text gives.

    The hashes are of the decimal ids joined by spaces and of the decoded text. One row per input
    row; a NULL or empty text has the end id alone and decodes to the empty text.
    """
    def start():
        codec = PieceCodec(vocabulary)
        names = [str(i) for i in range(len(codec.surfaces))]

        def digests(text: str) -> tuple[int, str, str]:
            ids = [*codec.encode(text), vocabulary.end]
            return (len(ids), hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(codec.decode(ids).encode()).hexdigest())

        return digests

    return map_texts(docs, start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count and round-trip hashes under the 32,000-piece vocabulary."""
    return round_trip_digests(documents(spark, base), read_vocabulary(default_path()))
