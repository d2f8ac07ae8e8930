"""Links texts whose word shingles overlap, and groups them.

Texts with equal shingle sets are taken together first, so any number of copies costs one text.
The others are dealt into blocks that no link leaves: texts that agree in any of many short MinHash
keys share a block. The number of keys follows from the threshold, so that a pair right at it is
missed once in a thousand million times, and closer pairs more rarely still.

Within a block a signature tree finds the pairs. A leaf is a text's shingles as a bitmap. A node
above holds the combined bitmap of its leaves and the range of their sizes. Two nodes are compared
by the largest overlap that any of their texts could have; if that is too small for a link, nothing
below them is looked at. What is left is compared shingle by shingle, but texts that are connected
already need no further proof.

A large block is cut into slices that are joined one by one, each with the block's first text. Then
only texts outside the block's main group have to meet the other slices.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.texts import Memo, document_key, documents, map_texts
from firmlink.operators.clustering import connected_components
from firmlink.operators.ids import assign_unique_id
from firmlink.session import snapshot

MISSED = 1e-9  # chance that a pair at the threshold shares no key
KEY_HASHES = 5  # MinHash values per key
SLICE = 1000  # texts of a block that one task joins
LEAVES = 16  # texts or nodes below a node
BITMAP_BITS = 4096

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Shingler:
    """Turns texts into sorted arrays of hashed shingles. Letters A-Z count as a-z."""

    def __init__(self, width: int):
        self.width = width
        self.hash_of = Memo(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"))

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        hashes = np.fromiter(map(self.hash_of.__getitem__, words), np.uint64, len(words))
        if not len(words):
            return hashes
        width = min(self.width, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * _MIX[i % 3]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def _key_maker(width: int, threshold: float):
    """Size, digest and MinHash keys of a text's shingle set."""
    keys = math.ceil(math.log(MISSED) / math.log(1 - threshold**KEY_HASHES))
    factors = np.random.default_rng(1).integers(0, 2**63, (keys * KEY_HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    of_key = np.arange(keys, dtype=np.uint64)

    def start():
        shingles_of = Shingler(width)

        def describe(text: str) -> tuple[int, bytes | None, np.ndarray]:
            shingles = shingles_of(text)
            if not len(shingles):
                return 0, None, np.zeros(0, np.int64)
            least = np.full(len(factors), np.uint64(2**64 - 1))
            for part in range(0, len(shingles), 2048):
                least = np.minimum(least, (shingles[part:part + 2048] * factors).min(1))
            mixed = of_key
            for column in least.reshape(keys, KEY_HASHES).T:
                mixed = (mixed ^ column) * _MIX[0]
                mixed ^= mixed >> np.uint64(31)
            return len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), mixed.view(np.int64)

        return describe

    return start


class SignatureTree:
    """Levels of nodes over texts, from the texts up: bitmap, least and largest size, most hidden shingles.

    Shingles that fall on the same bit hide each other. Two texts share at most as many shingles as
    their bitmaps share bits, and as many more as either hides.
    """

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        for row, shingles in enumerate(sets):
            bits[row, (shingles >> np.uint64(64 - BITMAP_BITS.bit_length() + 1)).astype(int)] = True
        sizes = np.array([len(shingles) for shingles in sets])
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, sizes - bits.sum(1))]
        while len(self.levels[-1][1]) > 1:
            bitmap, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(least), LEAVES)
            self.levels.append((np.bitwise_or.reduceat(bitmap, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(hidden, starts)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
        bitmap, least, most, hidden = self.levels[level]
        overlap = np.bitwise_count(bitmap[a] & bitmap[b]).sum(1, dtype=int) + np.minimum(hidden[a], hidden[b])
        overlap = np.minimum(overlap, np.minimum(most[a], most[b]))
        return overlap * (1 + threshold) >= threshold * (least[a] + least[b]) - 1e-6

    def node_pairs(self, threshold: float):
        """Pairs (a, b) of lowest nodes, a <= b, below which texts may link."""
        ends = [(len(self.levels) - 1, 0, 0)]
        while ends:
            level, a, b = ends.pop()
            if level <= 1:
                yield a, b
                continue
            below = len(self.levels[level - 1][1])
            left = np.arange(a * LEAVES, min((a + 1) * LEAVES, below))
            right = np.arange(b * LEAVES, min((b + 1) * LEAVES, below))
            left, right = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
            left, right = left[left <= right], right[left <= right]
            may = self.may_link(level - 1, left, right, threshold)
            ends.extend((level - 1, i, j) for i, j in zip(left[may].tolist(), right[may].tolist()))


def group_linked(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """A group number per text: texts with links, or in one of the given ``groups`` before, share it."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
    sets, group = [sets[i] for i in order], np.unique(groups[order], return_inverse=True)[1]
    tree, threshold = SignatureTree(sets), percent / 100
    for a, b in tree.node_pairs(threshold):
        left = np.arange(a * LEAVES, min((a + 1) * LEAVES, len(sets)))
        right = np.arange(b * LEAVES, min((b + 1) * LEAVES, len(sets)))
        if (group[left] == group[left[0]]).all() and (group[right] == group[left[0]]).all():
            continue
        left, right = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
        open_pairs = (left < right) & (group[left] != group[right])
        left, right = left[open_pairs], right[open_pairs]
        may = tree.may_link(0, left, right, threshold)
        for i, j in zip(left[may].tolist(), right[may].tolist()):
            if group[i] != group[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    group[group == group[j]] = group[i]
    back = np.empty(len(sets), int)
    back[order] = group
    return back


def _join_cells(members: DataFrame, percent: int) -> DataFrame:
    """(text_id, root): each text of a cell with the smallest id in its group.

    ``members`` has the columns cell, text_id, root and shingles; texts with one root are connected.
    """
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(shingles, np.uint64) for shingles in rows["shingles"]]
        group = group_linked(sets, rows["root"].to_numpy(), percent)
        return pd.DataFrame({"text_id": rows["text_id"], "root": rows["text_id"].groupby(group).transform("min")})

    return members.groupBy("cell").applyInPandas(join, "text_id bigint, root bigint")


def _components(links: DataFrame) -> DataFrame:
    found = connected_components(links.where("text_id <> root"), "text_id", "root")
    return found.select(F.col("unique_id").alias("text_id"), F.col("cluster_id").alias("root"))


def link_texts(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two texts link if they share at least ``percent`` of all their different shingles of ``width``
    words. A shorter text is one shingle. ``component_id`` is the smallest id that links lead to. A
    text without words links with nothing and is its own component, and rows without an id take
    their component from others only.
    """
    named = docs.select(document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    described = snapshot(map_texts(named, _key_maker(width, percent / 100),
                                   "n_shingles bigint, digest binary, keys array<bigint>", "doc", "text").select(
        F.col("doc.id").alias("doc_id"), "doc", "n_shingles", "digest", "keys"), "described")
    # An id may stand for several texts, so texts have numbers of their own, in the order of their smallest ids.
    texts = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc").alias("doc"), F.first("keys").alias("keys")).withColumn("least_id", F.col("doc.id"))
    texts = assign_unique_id(texts, ["least_id", "digest"], "text_id")
    keys = texts.select("text_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("text_id").alias("root"), F.count("*").alias("texts")).where("texts > 1")
    blocks = snapshot(_components(keys.join(shared, "key").select("text_id", "root").distinct()), "blocks")

    def start():
        shingles_of = Shingler(width)
        return lambda text: (shingles_of(text).tobytes(),)

    in_block = named.join(blocks.join(texts.select("doc", "text_id"), "text_id"), "doc")
    sizes = blocks.groupBy("root").agg(F.count("*").alias("texts"))
    members = map_texts(in_block.select(F.struct("text_id", F.col("root").alias("block")).alias("of"), "text"),
                        start, "shingles binary", "of", "text").select("of.*", "shingles").dropDuplicates(["text_id"])
    members = snapshot(members.join(sizes.withColumnRenamed("root", "block"), "block").withColumn(
        "slices", F.ceil(F.col("texts") / SLICE).cast("int")).drop("texts"), "members")
    slice_of = F.pmod(F.xxhash64("text_id"), F.col("slices")).cast("int")
    is_first = F.col("text_id") == F.col("block")
    # The block's first text, whose id names the block, goes to all slices.
    sliced = members.withColumn("slice", F.explode(
        F.when(is_first, F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(slice_of))))
    links = snapshot(_join_cells(sliced.select(F.struct("block", "slice").alias("cell"), "text_id", F.col(
        "text_id").alias("root"), "shingles"), percent), "links")
    roots = _components(links)
    large = members.where("slices > 1")
    if large.limit(1).count():
        roots = _components(links.unionByName(_join_across(large, roots, slice_of, percent)))
    of_root = texts.select(F.col("text_id").alias("root"), F.col("least_id").alias("root_id"))
    components = texts.select("digest", "text_id", "least_id").join(roots, "text_id", "left").join(of_root, "root", "left")
    component = described.join(components.select("digest", F.coalesce("root_id", "least_id").alias("root_id")), "digest", "left")
    return component.select("doc_id", "n_shingles", F.coalesce("root_id", "doc_id").alias("component_id"))


def _join_across(large: DataFrame, roots: DataFrame, slice_of, percent: int) -> DataFrame:
    """Links between the slices of large blocks.

    A missing link has an end outside the block's largest group. Those texts, in portions, meet
    every slice; members of the largest group need not meet each other.
    """
    grouped = snapshot(large.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id")), "grouped")
    main = grouped.groupBy("block", "root").agg(F.count("*").alias("texts")).groupBy("block").agg(
        F.max_by("root", F.struct("texts", "root")).alias("main"))
    marked = grouped.join(main, "block").withColumn("outside", F.col("root") != F.col("main"))
    outside = marked.where("outside").groupBy("block").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("portions"))
    marked = marked.join(outside, "block").withColumn("slice", slice_of)
    portion = F.pmod(F.xxhash64("text_id", F.lit(1)), F.col("portions")).cast("int")
    cell = lambda portion, slice_: F.struct("block", portion.alias("portion"), slice_.alias("slice")).alias("cell")
    columns = ["text_id", "root", "shingles"]
    visitors = marked.where("outside").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        cell(portion, F.col("at")), *columns)
    hosts = marked.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("portions") - 1))).select(
        cell(F.col("at"), F.col("slice")), *columns)
    return snapshot(_join_cells(visitors.unionByName(hosts).dropDuplicates(["cell", "text_id"]), percent), "links")


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a row with a smaller id stands for. Rows without an id stay,
    and so do all rows of an id that stays."""
    stands = F.col("doc_id") == F.col("component_id")
    gone = link_texts(docs, width, percent, id_col, text_col).groupBy("doc_id").agg(F.max(stands).alias("stays")).where(
        "NOT stays").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs[id_col] == gone["gone_id"], "left_anti")


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_texts(documents(spark, base), width=3, percent=90)
