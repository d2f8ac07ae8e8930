"""Finds stretches of text that repeat the same words over and over, and shortens them to one turn.

A run is a stretch of words that is its own copy some words further on, as far as that holds on both sides. The
words of a text are read one after the other. A suffix automaton knows all passages of the text, and each of its
states the place where its passages last ended. Those with the same last end lie on one piece of the way
from the newest state to the root; a link-cut tree holds these pieces as splay trees, so that a word looks at a
few pieces and not at the whole way. If the longest passage of a piece is at least as long as the distance
between its last end and the new one, it overlaps or meets its own copy: a square, whose start is that of its run.
Once the text goes on differently, the last end seen for that start and distance is the end of the run.

A long run also repeats windows of fixed size at the distance of its period. So windows are hashed first, and
the automaton reads only stretches that are covered by windows found twice in them. That loses no run.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.texts import Memo, map_texts

#: Words that a run must have.
MIN_WORDS = 24
#: Times that its period must fit in.
MIN_TURNS = 3
#: Times that stretches are narrowed before the automaton reads them.
NARROWINGS = 3


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest passages of all states, and the state of each prefix. State 1 is the root."""
    links, sizes, ways, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(links)
        sizes.append(sizes[last] + 1)
        links.append(1)
        ways.append({})
        at = last
        while at and word not in ways[at]:
            ways[at][word] = new
            at = links[at]
        if at:
            target = ways[at][word]
            if sizes[target] == sizes[at] + 1:
                links[new] = target
            else:
                copy = len(links)
                links.append(links[target])
                sizes.append(sizes[at] + 1)
                ways.append(ways[target].copy())
                links[target] = links[new] = copy
                while at and ways[at].get(word) == target:
                    ways[at][word] = copy
                    at = links[at]
        prefixes.append(new)
        last = new
    return links, sizes, prefixes


def _repeats(words: list, min_words: int, min_turns: int) -> dict[tuple[int, int], int]:
    """Last word of each run, by its first word and period."""
    above, sizes, prefixes = _automaton(words)
    low, high, seen = [0] * len(above), [0] * len(above), [0] * len(above)  # low: nearer to the root
    found = {}

    def splay(x: int) -> None:
        """Makes x the top of its splay tree. The top keeps where the tree's passages last ended."""
        y = above[x]
        while y and (low[y] == x or high[y] == x):
            z = above[y]
            inner = z and (low[z] == y or high[z] == y)
            if inner and (low[z] == y) == (low[y] == x):
                turns = ((y, z), (x, y))
            else:
                turns = ((x, y), (x, z)) if inner else ((x, y),)
            for a, b in turns:
                c = above[b]
                if low[c] == b and c:
                    low[c] = a
                elif high[c] == b and c:
                    high[c] = a
                else:
                    seen[a] = seen[b]
                if low[b] == a:
                    child = low[b] = high[a]
                    high[a] = b
                else:
                    child = high[b] = low[a]
                    low[a] = b
                if child:
                    above[child] = b
                above[b], above[a] = a, c
            y = above[x]

    for end, state in enumerate(prefixes, 1):
        below = 0
        while state:
            splay(state)
            before = seen[state]
            if before:
                period, size = end - before, sizes[state]
                if size >= period * (min_turns - 1) and size + period >= min_words:
                    found[end - size - period, period] = end - 1
            if high[state]:
                seen[high[state]] = before
            high[state] = below
            below, state = state, above[state]
        seen[below] = end
    return found


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbouring words, put together from those of 1, 2, 4, ... words."""
    hashes, windows, width, done = np.zeros(len(words) - size + 1, np.uint64), words, 1, 0
    while True:
        if size & width:
            hashes = (hashes ^ windows[done:done + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
            done += width
        if done == size:
            return hashes
        ahead = windows[width:]
        windows = (windows[:-width] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ ahead ^ (ahead >> np.uint64(31))
        width *= 2


def _covered(words: np.ndarray, first: int, behind: int, size: int) -> list[tuple[int, int]]:
    """Parts of a stretch (first word, word behind) that are covered by windows found twice in it."""
    if behind - first <= size:
        return []
    hashes = _window_hashes(words[first:behind], size)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if not len(same):
        return []
    starts = np.unique(np.concatenate([order[same], order[same + 1]])) + first
    parts = np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1)
    return [(int(part[0]), int(part[-1]) + size) for part in parts]


def find_runs(words: list, hashes: np.ndarray, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> list[tuple[int, int, int]]:
    """(first word, length, period) of all runs, ascending."""
    size = max(min_words - min_words // min_turns, 1)
    stretches = [(0, len(words))]
    for _ in range(NARROWINGS):
        stretches = [part for stretch in stretches for part in _covered(hashes, *stretch, size)]
    return sorted((first + start, end + 1 - start, period) for first, behind in stretches
                  for (start, period), end in _repeats(words[first:behind], min_words, min_turns).items())


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed): each text's runs and its words without all turns of a run but the first.

    ``runs`` are ordered by start, then period. ``collapsed`` has one space between words. One row per
    input row, repeated rows included; a NULL text or one without words has no runs and is empty.
    ``min_turns`` is at least 2.
    """
    def start():
        hash_of = Memo(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"))

        def collapse(text: str) -> tuple[list[dict], str]:
            words = text.encode().split()
            runs = []
            if len(words) >= min_words:
                runs = find_runs(words, np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words)), min_words, min_turns)
            stays = np.ones(len(words), bool)
            for first, length, period in runs:
                stays[first + period:first + length] = False
            kept = [words[i] for i in np.flatnonzero(stays)] if runs else words
            return ([{"start": a, "length": b, "period": c} for a, b, c in runs], b" ".join(kept).decode())

        return collapse

    return map_texts(docs, start, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", id_col, text_col)


def describe_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, the run with most turns, and digests of all runs and of the collapsed text.

    The run with the greatest length per period counts as the one with most turns, ties by start and period.
    It is NULL without runs.
    """
    found = collapse_runs(docs, id_col=id_col, text_col=text_col)
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
