"""Pair generation by blocking: equi-joins of the records with themselves.

Every pair appears once with ``unique_id_l < unique_id_r``. NULL keys never join; '' is an
ordinary value unless a rule says otherwise. A key held by n records yields every one of its
n(n-1)/2 pairs. To keep a hot key from landing in one task, its records are cut into slices of
about ``slice_rows``, and every slice meets every other one in a cell of its own: no cell holds
more than two slices, however many records share the key.

Only records are shuffled, never pairs. They bring the columns that later steps read and those of
the earlier rules, so that each pair is listed by the first rule that holds and by no other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlink import settings
from firmlink.functions.counts import pairs_among
from firmlink.session import snapshot
from firmlink.settings import BlockingRule

ID = "unique_id"


def _suffixed(cols, side: str) -> list[Column]:
    return [F.col(c).alias(f"{c}_{side}") for c in cols]


def _held(columns, non_empty: bool = False) -> Column:
    """Whether a record has a key of these columns."""
    tests = [F.col(c).isNotNull() for c in columns]
    if non_empty:
        tests += [F.col(c) != "" for c in columns]
    return reduce(lambda a, b: a & b, tests)


def lone_keys(records: DataFrame, key, id_col: str = ID) -> DataFrame:
    """Ids of the records whose ``key`` no other record has.

    Keys are told apart by their hash. Two keys with one hash both count as shared.
    """
    return records.where(_held(key)).groupBy(F.xxhash64(*key).alias("_key")).agg(
        F.min(id_col).alias(id_col), F.count("*").alias("_records")).where("_records = 1").select(id_col)


def without_lone_keys(records: DataFrame, lone: DataFrame, key, id_col: str = ID) -> DataFrame:
    """``records`` with a NULL in the ``key`` of those in ``lone``, so that no rule looks for pairs by it."""
    last = key[-1]
    return records.join(lone.withColumn("_lone", F.lit(True)), id_col, "left").withColumn(
        last, F.when(F.col("_lone").isNull(), F.col(last))).drop("_lone")


def hot_keys(records: DataFrame, key_columns, slice_rows: int = settings.SLICE_ROWS) -> DataFrame:
    """(hot_columns, hot_key, slices): keys that more than ``slice_rows`` records share.

    ``key_columns`` lists the columns of each key; ``hot_columns`` is a place in that list and
    ``hot_key`` the key's hash. Two keys with one hash are sliced alike, which does no harm. There is
    at most one row per ``slice_rows`` records and key, and it is written, so that joins know its size.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("hot_columns"), F.when(_held(columns), F.xxhash64(*columns)).alias(
        "hot_key")) for i, columns in enumerate(key_columns)])
    counted = records.select(F.inline(keys)).where("hot_key IS NOT NULL").groupBy("hot_columns", "hot_key").agg(
        F.count("*").alias("n"))
    return snapshot(counted.where(F.col("n") > slice_rows).select(
        "hot_columns", "hot_key", F.ceil(F.col("n") / slice_rows).cast("int").alias("slices")), "hot_keys")


def _sliced(records: DataFrame, columns, hot: DataFrame, place: int, id_col: str) -> DataFrame:
    """``records`` with the number of ``slices`` of their key and their own ``slice``."""
    slices = hot.where(F.col("hot_columns") == place).select("hot_key", "slices")
    joined = records.withColumn("hot_key", F.xxhash64(*columns)).join(slices, "hot_key", "left").drop("hot_key")
    return joined.withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "slice", F.pmod(F.xxhash64(id_col), F.col("slices")).cast("int"))


def _block(records: DataFrame, keys, carry, left_where: Column | None, right_where: Column | None,
           hot: DataFrame, place: int, id_col: str) -> DataFrame:
    """Every pair agreeing on ``keys`` once, with ``<c>_l``/``<c>_r`` of the id, the keys and each carried column."""
    sliced = _sliced(records.where(_held(keys)), keys, hot, place, id_col)
    # A slice's records are in the same cells on both sides, so one shuffle of them serves both.
    cells = sliced.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).withColumns({
        "_row": F.least("slice", "_other"), "_column": F.greatest("slice", "_other")})
    columns = dict.fromkeys([id_col, *keys, *carry, "slice", "_row", "_column"])
    left = (cells if left_where is None else cells.where(left_where)).select(*_suffixed(columns, "l"))
    right = (cells if right_where is None else cells.where(right_where)).select(*_suffixed(columns, "r"))
    # Two records of one slice also meet beside every other slice; they count where it meets itself.
    once = (F.col("slice_l") != F.col("slice_r")) | (F.col("_row_l") == F.col("_column_l"))
    return left.join(right, reduce(lambda a, b: a & b, [
        *(F.col(f"{c}_l") == F.col(f"{c}_r") for c in [*keys, "_row", "_column"]),
        F.col(f"{id_col}_l") < F.col(f"{id_col}_r"), once]))


def _listed(pairs: DataFrame, carry, id_col: str, *tag: Column) -> DataFrame:
    carry = [c for c in dict.fromkeys(carry) if c != id_col]
    return pairs.select(f"{id_col}_l", f"{id_col}_r", *tag, *(f"{c}_l" for c in carry), *(f"{c}_r" for c in carry))


def block_pairs(records: DataFrame, keys, carry=(), left_where: Column | None = None,
                right_where: Column | None = None, slice_rows: int = settings.SLICE_ROWS,
                id_col: str = ID) -> DataFrame:
    """All pairs of records that agree on every column of ``keys``.

    Returns ``unique_id_l``, ``unique_id_r`` and ``<c>_l``/``<c>_r`` for each carried column.
    ``left_where``/``right_where`` restrict the lower-id and higher-id record of a pair.
    """
    keys = list(keys)
    hot = hot_keys(records, [keys], slice_rows)
    return _listed(_block(records, keys, carry, left_where, right_where, hot, 0, id_col), carry, id_col)


def _rule_side(rule: BlockingRule) -> Column | None:
    if not rule.non_empty:
        return None
    return reduce(lambda a, b: a & b, [F.col(c) != F.lit("") for c in rule.columns])


def _agree(rule: BlockingRule) -> Column:
    """Whether the two records of a pair agree by ``rule``; never NULL."""
    tests = [F.col(f"{c}_l") == F.col(f"{c}_r") for c in rule.columns]
    if rule.non_empty:
        tests += [F.col(f"{c}_l") != "" for c in rule.columns]
    return F.coalesce(reduce(lambda a, b: a & b, tests), F.lit(False))


def union_of_rules(records: DataFrame, rules, carry=(), slice_rows: int = settings.SLICE_ROWS,
                   tag: str | None = "match_key", right_where: Column | None = None) -> DataFrame:
    """Distinct union of the pairs of several rules. ``tag`` names the column with the index of
    the first rule that holds; ``right_where`` restricts the higher-id record of every pair.

    A rule leaves out the pairs that an earlier one lists, so the parts have no pair in common.
    """
    rules = list(rules)
    hot = hot_keys(records, [rule.columns for rule in rules], slice_rows)
    parts = []
    for i, rule in enumerate(rules):
        side = _rule_side(rule)
        rside = side if right_where is None else (right_where if side is None else side & right_where)
        earlier = [c for other in rules[:i] for c in other.columns]
        pairs = _block(records, rule.columns, [*earlier, *carry], side, rside, hot, i, ID)
        for other in rules[:i]:
            pairs = pairs.where(~_agree(other))
        parts.append(_listed(pairs, carry, ID, *([F.lit(i).cast("int").alias(tag)] if tag else [])))
    return reduce(lambda a, b: a.unionByName(b), parts)


def candidate_pairs(records: DataFrame, rules=settings.CANDIDATE_RULES, carry=(),
                    slice_rows: int = settings.SLICE_ROWS, right_where: Column | None = None) -> DataFrame:
    """Pairs meeting at least one blocking rule, tagged with the first rule that holds."""
    return union_of_rules(records, rules, carry, slice_rows, "match_key", right_where)


def exact_key_matches(records: DataFrame, rules=settings.EXACT_RULES, carry=(),
                      slice_rows: int = settings.SLICE_ROWS) -> DataFrame:
    """Pairs the deterministic rules call certain: a shared non-empty identifier or provider key."""
    return union_of_rules(records, rules, carry, slice_rows, None)


SPARSE_COLUMNS = ("url", "host", "linkedin_slug")


def sparse_name_matches(records: DataFrame, name: str = "name_cleaned", sparse_columns=SPARSE_COLUMNS,
                        carry=(), symmetric: bool = False,
                        slice_rows: int = settings.SLICE_ROWS) -> DataFrame:
    """Pairs with equal ``name`` where the lower-id record has none of ``sparse_columns`` and the
    higher-id record has at least one. ``symmetric=True`` also lists the mirrored case."""
    sparse = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in sparse_columns])
    pairs = block_pairs(records, [name], carry, sparse, ~sparse, slice_rows)
    if symmetric:
        mirrored = block_pairs(records, [name], carry, ~sparse, sparse, slice_rows)
        pairs = pairs.unionByName(mirrored)
    return pairs


def pairs_by_rule_set(records: DataFrame, rules) -> DataFrame:
    """(rules, pairs): for every set of rules, the pairs that agree on all of them.

    ``rules`` is a bitmap, the first rule being 1. The pairs follow from group sizes and are never
    listed. Sets that no two records agree on have no row.
    """
    rules = list(rules)
    held = reduce(lambda a, b: a + b, [F.when(_held(rule.columns, rule.non_empty), 1 << i).otherwise(0)
                                       for i, rule in enumerate(rules)])
    # A set is only looked at for records that have all of its keys.
    sets = F.filter(F.sequence(F.lit(1), F.lit(2**len(rules) - 1)), lambda s: s.bitwiseAND(F.col("_held")) == s)
    columns = list(dict.fromkeys(c for rule in rules for c in rule.columns))
    listed = records.withColumn("_held", held).select(*columns, F.explode(sets).alias("rules"))
    keys = [F.when(F.col("rules").bitwiseAND(1 << i) != 0, F.struct(*rule.columns)).alias(f"_k{i}")
            for i, rule in enumerate(rules)]
    sizes = listed.select("rules", *keys).groupBy("rules", *(f"_k{i}" for i in range(len(rules)))).agg(
        F.count("*").alias("n")).where("n > 1")
    return sizes.groupBy("rules").agg(F.sum(pairs_among(F.col("n"))).alias("pairs"))


def _signed(count: str) -> Column:
    """A set's share in the size of the union: added for an odd number of rules, else taken off."""
    return F.when(F.bit_count("rules") % 2 == 1, F.col(count)).otherwise(-F.col(count))


def first_rule_counts(by_set: DataFrame) -> DataFrame:
    """(match_key, pairs): pairs for which a rule is the first to hold, from ``pairs_by_rule_set``.

    These are the pairs that the union gains with the rule, so they follow from the sets in which it
    is the last one.
    """
    return by_set.groupBy(F.floor(F.log2("rules")).cast("int").alias("match_key")).agg(F.sum(_signed("pairs")).alias("pairs"))


_ID_BITS = 16  # ids per block when earlier records are counted


def _count_after(rows: DataFrame, keys: list[str], early: Column) -> DataFrame:
    """(keys, n): pairs with equal keys of an ``early`` record and a later one that isn't early.

    Ids are unique, so a block of ids is small, and a hot key is counted block by block.
    """
    marked = rows.select(*keys, ID, F.shiftright(ID, _ID_BITS).alias("_block"), early.cast("bigint").alias("_early"))
    inside = Window.partitionBy(*keys, "_block").orderBy(ID)
    blocks = marked.withColumn("_seen", F.sum("_early").over(inside)).groupBy(*keys, "_block").agg(
        F.sum((1 - F.col("_early")) * F.col("_seen")).alias("_inside"), F.sum("_early").alias("_early"),
        F.sum(1 - F.col("_early")).alias("_late"))
    before = F.sum("_early").over(Window.partitionBy(*keys).orderBy("_block")) - F.col("_early")
    return blocks.withColumn("_before", before).groupBy(*keys).agg(
        F.sum(F.col("_inside") + F.col("_before") * F.col("_late")).alias("n"))


def count_deterministic_pairs(records: DataFrame, rules=settings.EXACT_RULES, name: str = "name_cleaned",
                              sparse_columns=SPARSE_COLUMNS) -> int:
    """Number of different pairs in ``exact_key_matches`` and ``sparse_name_matches``, without listing them."""
    exact = pairs_by_rule_set(records, rules).agg(F.sum(_signed("pairs"))).first()[0] or 0
    # A record without the sparse columns can agree with another one only by the remaining rules.
    open_rules = [rule for rule in rules if not set(rule.columns) & set(sparse_columns)]
    held = reduce(lambda a, b: a + b, [F.when(_held(rule.columns, rule.non_empty), 1 << i).otherwise(0)
                                       for i, rule in enumerate(open_rules)], F.lit(0))
    sets = F.filter(F.sequence(F.lit(0), F.lit(2**len(open_rules) - 1)), lambda s: s.bitwiseAND(F.col("_held")) == s)
    sparse = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in sparse_columns])
    columns = list(dict.fromkeys(c for rule in open_rules for c in rule.columns))
    listed = records.where(F.col(name).isNotNull()).withColumn("_held", held).select(
        ID, F.col(name).alias("_name"), sparse.alias("_sparse"), *columns, F.explode(sets).alias("rules"))
    keys = [F.when(F.col("rules").bitwiseAND(1 << i) != 0, F.struct(*rule.columns)).alias(f"_k{i}")
            for i, rule in enumerate(open_rules)]
    counted = _count_after(listed.select(ID, "_name", "_sparse", "rules", *keys),
                           ["rules", "_name", *(f"_k{i}" for i in range(len(open_rules)))], F.col("_sparse"))
    # Pairs that no other rule holds for: all by name, less those that agree on more.
    return exact - (counted.agg(F.sum(_signed("n"))).first()[0] or 0)


def key_star_edges(records: DataFrame, rules=settings.EXACT_RULES, id_col: str = ID,
                   slice_rows: int = settings.SLICE_ROWS) -> DataFrame:
    """Edges that connect the same records as ``union_of_rules`` without listing every pair.

    Per rule and key value, every record links to the smallest id of its slice, and these to the
    smallest id holding that value: a key of n records gives n - 1 edges instead of n(n-1)/2, and no
    task meets all of them. Connected components of these edges equal those of the pairs.
    """
    rules = list(rules)
    hot = hot_keys(records, [rule.columns for rule in rules], slice_rows)
    parts = []
    for i, rule in enumerate(rules):
        cols = list(rule.columns)
        keyed = _sliced(records.select(id_col, *cols).where(_held(cols, rule.non_empty)), cols, hot, i, id_col)
        firsts = keyed.groupBy(*cols, "slices", "slice").agg(F.min(id_col).alias("_root"))
        of_key = firsts.where("slices > 1")
        roots = of_key.groupBy(*cols).agg(F.min("_root").alias("_first"))
        parts.append(keyed.join(firsts.drop("slices"), [*cols, "slice"]).select(
            F.col(id_col).alias("unique_id_l"), F.col("_root").alias("unique_id_r")))
        parts.append(of_key.join(roots, cols).select(
            F.col("_root").alias("unique_id_l"), F.col("_first").alias("unique_id_r")))
    return reduce(lambda a, b: a.unionByName(b), parts).where("unique_id_l <> unique_id_r")
