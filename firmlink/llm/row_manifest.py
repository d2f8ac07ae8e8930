"""A manifest of a table as a tree of digests, and the check of rows against it.

Each row is a leaf: the digest of its columns. The leaves of a part of the table (a language, say) are
folded in the order of their ids, eight neighbours to a parent, until one digest remains. The digests of
all parts are folded in the same way to the root. Whoever knows the root can check a row from its own
columns and the digests beside its way up.

A parent's digest is a running hash over its children. Its state before each child is kept. To see what
the root would be with another child there, the hash goes on from that state with the new digest and
those to its right; nothing to the left is hashed again.

Three levels are folded together in one task, so a task holds 512 digests however large the table is. What
is left of the table shrinks by that factor with each step. Only numbers and digests are shuffled, never
the rows' texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.operators.ids import assign_unique_id
from firmlink.session import snapshot

CHILDREN = 8
#: Levels that one task folds, and so many digests it holds.
LEVELS = 3
SPAN = CHILDREN ** LEVELS

_NODE = "tree bigint, place bigint, node string, last bigint"
_WAY = "way array<struct<left:string,right:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over all values, each as its size in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


class _Folded:
    """Up to ``SPAN`` neighbouring nodes and what they fold to.

    ``whole`` says that they are a whole tree, which is folded until one node remains. Otherwise there
    are others beside them and they are folded by all ``LEVELS``.
    """

    def __init__(self, nodes: list[bytes], whole: bool):
        self.levels: list[list[tuple]] = []  # per node: state before it, digests to its left and right
        while len(nodes) > 1 if whole else len(self.levels) < LEVELS:
            level, parents = [], []
            for first in range(0, len(nodes), CHILDREN):
                run, state = nodes[first:first + CHILDREN], sha256()
                for i, node in enumerate(run):
                    level.append((state.copy(), b"".join(run[:i]), b"".join(run[i + 1:])))
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.levels.append(level)
            nodes = parents
        self.top = nodes[0]

    def way(self, place: int) -> list[tuple]:
        """State, left and right digests at each level above the node."""
        found = []
        for level in self.levels:
            found.append(level[place])
            place //= CHILDREN
        return found


def _in_order(table: pa.Table) -> tuple[pa.Table, _Folded]:
    table = table.sort_by("place")
    last = table["last"][0].as_py()
    return table, _Folded([node.encode() for node in table["node"].to_pylist()], last < SPAN)


def _span() -> Column:
    return F.floor(F.col("place") / SPAN).cast("bigint").alias("span")


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes ``LEVELS`` levels up, or the single one where a tree ends before that."""
    def fold(table: pa.Table) -> pa.Table:
        table, folded = _in_order(table)
        return pa.table({"tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // SPAN], pa.int64()),
                         "node": [folded.top.decode()], "last": pa.array([table["last"][0].as_py() // SPAN], pa.int64())})

    return snapshot(nodes.groupBy("tree", _span()).applyInArrow(fold, _NODE), "nodes")


def _ways_up(nodes: DataFrame) -> DataFrame:
    """(tree, place, way, top): the digests beside each node's way to the top of its tree."""
    def below(table: pa.Table, above: pa.Table) -> pa.Table:
        return ways(table, above["way"][0].as_py(), above["top"][0].as_py())

    def whole(table: pa.Table) -> pa.Table:
        return ways(table, [], None)

    def ways(table: pa.Table, rest: list, top: str | None) -> pa.Table:
        table, folded = _in_order(table)
        found = [[{"left": left.decode(), "right": right.decode()} for _, left, right in folded.way(i)] + rest
                 for i in range(len(table))]
        sides = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": table["tree"], "place": table["place"], "way": pa.array(found, sides),
                         "top": [top or folded.top.decode()] * len(table)})

    schema = f"tree bigint, place bigint, {_WAY}, top string"
    if (nodes.agg(F.max("last")).first()[0] or 0) < SPAN:
        return snapshot(nodes.groupBy("tree", _span()).applyInArrow(whole, schema), "ways")
    above = _ways_up(_parents(nodes))
    return snapshot(nodes.groupBy("tree", _span()).cogroup(above.groupBy("tree", "place")).applyInArrow(below, schema), "ways")


def check_rows(rows: DataFrame, columns: list[str], received: dict[str, str], part_col: str = "lang",
               id_col: str = "doc_id") -> DataFrame:
    """Builds the manifest of ``rows`` and checks the values received for each row against it.

    ``columns`` are the columns that the manifest covers. ``received`` maps those that may have been
    changed on the way to the columns of ``rows`` that hold what arrived. One row per input row: its id, ``leaf``,
    the digests of its part and of the table (``subroot``, ``root``), ``proof_sha256`` over the digests
    beside its way up, the root that follows from the received values (``folded_root``), and whether it
    is the true one (``verified``). Rows with equal ids are ordered by their digests; rows without an
    id come first; a NULL part is a part of its own. No rows give no rows.
    """
    digests = snapshot(rows.select(
        F.col(id_col).alias("id"), F.col(part_col).alias("part"), row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([F.col(received.get(c, c)) for c in columns]).alias("arrived")), "digests")
    numbered = assign_unique_id(digests, ["part", "id", "leaf"], "number")
    parts = snapshot(assign_unique_id(numbered.groupBy("part").agg(
        F.min("number").alias("first"), F.count("*").alias("size")), ["first"], "tree").withColumnRenamed("part", "of"), "parts")
    leaves = numbered.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), F.col("leaf").alias("node"),
        (F.col("size") - 1).alias("last"), "id", "arrived")
    ways = _ways_up(_parents(leaves.select("tree", "place", "node", "last")))
    tops = ways.where("place = 0").select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                                          F.col("top").alias("node"), F.lit(parts.count() - 1).cast("bigint").alias("last"))
    to_root = _ways_up(tops).select((F.col("place") + 1).alias("tree"), F.col("way").alias("rest"), F.col("top").alias("root"))
    above = ways.join(to_root, "tree").select("tree", "place", F.concat("way", "rest").alias("way"), F.col("top").alias("subroot"), "root")

    def check(table: pa.Table, above: pa.Table) -> pa.Table:
        table, folded = _in_order(table)
        subroot, root = above["subroot"][0].as_py(), above["root"][0].as_py()
        sides = [(side["left"].encode(), side["right"].encode()) for side in above["way"][0].as_py()]
        shared = [(sha256(left), left, right) for left, right in sides]
        proofs, roots = [], []
        for place, node in enumerate(table["arrived"].to_pylist()):
            node, proof = node.encode(), sha256()
            for before, left, right in folded.way(place) + shared:
                proof.update(left + right)
                state = before.copy()
                state.update(node + right)
                node = state.hexdigest().encode()
            proofs.append(proof.hexdigest())
            roots.append(node.decode())
        n = len(table)
        return pa.table({"id": table["id"], "leaf": table["node"], "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": roots, "verified": [found == root for found in roots]})

    kind = digests.schema["id"].dataType.simpleString()
    return leaves.groupBy("tree", _span()).cogroup(above.groupBy("tree", "place")).applyInArrow(
        check, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    ).withColumnRenamed("id", id_col)
