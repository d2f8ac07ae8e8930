"""Reads a SentencePiece vocabulary file into plain values that tasks can be sent."""

from __future__ import annotations

import os
from typing import NamedTuple

SPACE = "▁"  # how pieces write a space


class Vocabulary(NamedTuple):
    """``pieces``: text to (id, score), ordinary pieces only. ``bytes``: id of each byte value,
    empty if the vocabulary has no byte pieces. ``end``: the end-of-text id. ``unknown``: its id."""

    pieces: dict[str, tuple[int, float]]
    bytes: list[int]
    end: int
    unknown: int


def read_vocabulary(path: str) -> Vocabulary:
    """The file is read where this is called (Spark's driver); tasks get the values."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    ordinary = (i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return Vocabulary(
        {model.id_to_piece(i): (i, model.get_score(i)) for i in ordinary},
        [i for i in ids if model.is_byte(i)], model.eos_id(), model.unk_id())


def default_path() -> str:
    """The 32,000-piece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def chunk_pattern(pieces) -> str:
    """Pattern of the parts of a text (spaces already written as ``SPACE``) that no piece crosses.

    If each piece has spaces at its start only, a part is a run of spaces with the word behind it.
    """
    inner = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
    return "(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
