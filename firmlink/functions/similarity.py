"""Jaro-Winkler similarity on UTF-8 bytes, as an Arrow-batched pandas UDF.

Spark has no built-in Jaro-Winkler. Callers settle NULL and equal inputs with native
expressions and pass only the remaining pairs (others masked to NULL), so the UDF sees the
minimum of work; within each Arrow batch every different pair is computed once, all short ones together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_BITS = 64
_ALL = np.uint64(2**_BITS - 1)


def jaro_winkler_bytes(a: bytes, b: bytes) -> float:
    """Jaro-Winkler of two byte strings.

    Each byte of ``a``, left to right, matches the first unused equal byte of ``b`` at most
    ``max(max(la, lb) // 2 - 1, 0)`` positions away. Per byte value the candidate positions of
    ``b`` are consumed in increasing order, which makes the scan linear in the input length.
    """
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    positions: dict[int, list[int]] = {}
    for j, ch in enumerate(b):
        positions.setdefault(ch, []).append(j)
    pointer: dict[int, int] = {}
    used = bytearray(lb)
    a_matched = []
    for i, ch in enumerate(a):
        pos = positions.get(ch)
        if pos is None:
            continue
        k = pointer.get(ch, 0)
        lo = i - window
        while k < len(pos) and pos[k] < lo:
            k += 1
        if k < len(pos) and pos[k] <= i + window:
            used[pos[k]] = 1
            a_matched.append(ch)
            k += 1
        pointer[ch] = k
    c = len(a_matched)
    if c == 0:
        return 0.0
    b_matched = [b[j] for j in range(lb) if used[j]]
    half_transpositions = sum(1 for x, y in zip(a_matched, b_matched) if x != y) // 2
    jaro = (c / la + c / lb + (c - half_transpositions) / c) / 3.0
    if jaro > 0.7:
        prefix = 0
        for x, y in zip(a[:4], b[:4]):
            if x != y:
                break
            prefix += 1
        jaro += 0.1 * prefix * (1.0 - jaro)
    return jaro


def _byte_matrix(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.array(texts, f"S{width}").view(np.uint8).reshape(-1, width), np.fromiter(map(len, texts), np.int64, len(texts))


def _upto(places: np.ndarray) -> np.ndarray:
    """Masks with all bits from 0 to the given place, which is -1 for none."""
    return np.where(places < 0, np.uint64(0), _ALL >> (63 - np.maximum(places, 0)).astype(np.uint64))


def jaro_winkler_batch(a: list[bytes], b: list[bytes], width: int = _BITS) -> np.ndarray:
    """``jaro_winkler_bytes`` of many pairs of texts with 1 to ``width`` (16, 32 or 64) bytes each.

    The places of ``b`` that are equal to a byte of ``a``, in reach and unused are one mask, whose
    lowest bit is the match. One step handles the same place of all pairs that are long enough.
    """
    (left, la), (right, lb) = _byte_matrix(a, width), _byte_matrix(b, width)
    order = np.argsort(-la, kind="stable")  # those that still have bytes stay in front
    left, right, la, lb = left[order], right[order], la[order], lb[order]
    reach = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    used, matched = np.zeros(len(a), np.uint64), np.zeros(left.shape, bool)
    for i in range(int(la[0]) if len(a) else 0):
        n = int(np.searchsorted(-la, -i))  # pairs with more than i bytes
        same = np.packbits(right[:n] == left[:n, i:i + 1], axis=1, bitorder="little").view(f"<u{width // 8}")[:, 0]
        reachable = _upto(np.minimum(i + reach[:n], lb[:n] - 1)) & ~_upto(i - reach[:n] - 1)
        free = same.astype(np.uint64) & reachable & ~used[:n]
        used[:n] |= free & (~free + np.uint64(1))
        matched[:n, i] = free != 0
    common = matched.sum(axis=1)
    in_b = np.unpackbits(used.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width].astype(bool)
    # Both sides have equally many matched bytes in each row, so the k-th ones stand side by side.
    moved = np.bincount(np.repeat(np.arange(len(a)), common), left[matched] != right[in_b], len(a)).astype(np.int64) // 2
    jaro = np.where(common > 0, (common / la + common / lb + (common - moved) / np.maximum(common, 1)) / 3.0, 0.0)
    equal = (left[:, :4] == right[:, :4]) & (np.arange(4) < np.minimum(la, lb)[:, None])
    prefix = np.cumprod(equal, axis=1).sum(axis=1)
    found = np.empty(len(a))
    found[order] = np.where(jaro > 0.7, jaro + 0.1 * prefix * (1.0 - jaro), jaro)
    return found


def similarities(pairs: list[tuple[str, str]]) -> list[float]:
    """Jaro-Winkler of many pairs, in batches of about equal length; the few long ones one by one."""
    texts = [(a.encode(), b.encode()) for a, b in pairs]
    found = [0.0] * len(texts)
    longest = np.fromiter((max(len(a), len(b)) if a and b else 0 for a, b in texts), np.int64, len(texts))
    for low, width in ((0, 16), (16, 32), (32, 64)):
        batch = np.flatnonzero((longest > low) & (longest <= width)).tolist()
        for i, value in zip(batch, jaro_winkler_batch([texts[i][0] for i in batch], [texts[i][1] for i in batch], width).tolist()):
            found[i] = value
    for i in np.flatnonzero(longest > _BITS).tolist():
        found[i] = jaro_winkler_bytes(*texts[i])
    return found


@pandas_udf(DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    pairs = list(zip(a.tolist(), b.tolist()))
    different = [pair for pair in dict.fromkeys(pairs) if pair[0] is not None and pair[1] is not None]
    known = dict(zip(different, similarities(different)))
    return pd.Series(map(known.get, pairs), dtype="float64")


# Marked so, the optimizer keeps filters on a result above it and does not compute it again for them.
_jaro_winkler_once = _jaro_winkler_udf.asNondeterministic()


def jaro_winkler(a: Column, b: Column) -> Column:
    """Jaro-Winkler of two string Columns; NULL if either is NULL.

    Equal strings are 1 (two empty strings 0) without calling Python; only unequal non-NULL
    pairs reach the UDF.
    """
    need = a.isNotNull() & b.isNotNull() & (a != b)
    udf_value = _jaro_winkler_once(F.when(need, a), F.when(need, b))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(a == b, F.when(F.length(a) == 0, F.lit(0.0)).otherwise(F.lit(1.0)))
        .otherwise(udf_value)
    )
