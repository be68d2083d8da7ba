"""Exact set-similarity join with prefix, length and position filters (Xiao, Wang, Lin and Yu, WWW 2008).

Items are globally ordered by ascending frequency. Two sets with enough overlap must share an item in their prefixes,
so only the prefixes are joined, and a very frequent item does not generate candidate pairs on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.concurrency import map_concurrently
from product_signals.functions.expressions import TOLERANCE, literal, to_aliased_columns
from product_signals.operators.joins import HotKeys, find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

# Items are bucketed into frequency bands. Counting a set's items per band instead of ranking them bounds the number
# of rows per set, regardless of its size. A prefix is extended to the end of its last band.
_BANDS_PER_DOUBLING = 8
_TIE_BANDS = 64
# Sets are joined only if their size classes are compatible; up to size eight, each size has its own class.
_SIZE_CLASSES_PER_DOUBLING = 4
# Pair generation is quadratic in group size, so use a low threshold for salting.
HOT_GROUP_ROWS = 1_000


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    min_shared: int = 1,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return all set pairs with at least ``min_shared`` common items and a Jaccard index of at least ``min_jaccard``.

    ``members`` has the non-null columns ``set_id`` and ``item``, and may contain duplicates. The result has ``set_a``,
    ``set_b`` (with ``set_a < set_b``), ``shared`` and ``jaccard``. No set is ever collected into a single row or task.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    members = materialize(members.distinct())
    hot_sets, hot_items = map_concurrently(
        members.sparkSession,
        lambda key: find_hot_keys(members, key, hot_rows),
        ["set_id", "item"],
    )
    # The filters use a slightly lower threshold so that floating-point error cannot drop a pair on the boundary.
    threshold = literal(min_jaccard * (1 - TOLERANCE))
    items = materialize(_filter_shared_items(members, hot_sets, hot_items))
    candidates = _find_candidate_pairs(items, threshold, min_shared, hot_items)
    return (
        _count_shared_items(candidates, items, hot_sets)
        .selectExpr(
            "least(set_id, larger) AS set_a",
            "greatest(set_id, larger) AS set_b",
            "shared",
            "shared / (both_sizes - shared) AS jaccard",
        )
        .filter(f"shared >= {min_shared} AND jaccard >= {literal(float(min_jaccard))}")
    )


def _filter_shared_items(
    members: DataFrame, hot_sets: HotKeys, hot_items: HotKeys
) -> DataFrame:
    """Keep items found in multiple sets, adding the set's ``size`` and its item count in this and later bands."""
    band_expr = f"floor({_BANDS_PER_DOUBLING} * log2(count)) * {_TIE_BANDS} + pmod(hash(item), {_TIE_BANDS})"
    item_bands = (
        members.groupBy("item")
        .count()
        .filter("count > 1")
        .selectExpr("item", f"{band_expr} AS band")
    )
    banded_members = salted_join(
        members, item_bands, ["item"], hot_items, "set_id", "left"
    ).fillna({"band": 0})
    positions = (
        banded_members.groupBy("set_id", "band")
        .count()
        .selectExpr(
            "set_id",
            "band",
            "sum(count) OVER (PARTITION BY set_id ORDER BY band DESC) AS remaining",
            "sum(count) OVER (PARTITION BY set_id) AS size",
        )
    )
    return salted_join(
        banded_members.filter("band > 0"),
        positions,
        ["set_id", "band"],
        hot_sets,
        "item",
    )


def _find_candidate_pairs(
    items: DataFrame, threshold: str, min_shared: int, hot_items: HotKeys
) -> DataFrame:
    """Return pairs (``set_id``, ``larger``) with enough items from their rarest common item onward to be similar.

    Sets of sizes a and b need t * (a + b) / (1 + t) common items to reach the threshold t.
    """

    def size_class_expr(size: str) -> str:
        return f"floor({_SIZE_CLASSES_PER_DOUBLING} * log2({size}))"

    prefixes = items.filter(f"remaining >= {min_shared}").selectExpr(
        "*",
        f"greatest(ceil({threshold} * size), {min_shared}) AS least_partner",
        f"floor(remaining * (1 + {threshold}) / {threshold}) - size AS greatest_partner",
    )
    smaller_sets = prefixes.filter("greatest_partner >= size").selectExpr(
        "item",
        f"{size_class_expr('size')} AS size_class",
        "set_id",
        "size",
        "greatest_partner",
    )
    compatible_classes = f"sequence({size_class_expr('least_partner')}, {size_class_expr('least(size, greatest_partner)')})"
    larger_sets = prefixes.filter("greatest_partner >= least_partner").selectExpr(
        "item",
        f"explode({compatible_classes}) AS size_class",
        "set_id AS larger",
        "size AS larger_size",
    )
    return (
        salted_join(
            larger_sets, smaller_sets, ["item", "size_class"], hot_items, "larger"
        )
        .filter(
            "larger_size <= greatest_partner AND (size < larger_size OR size = larger_size AND set_id < larger)"
        )
        .selectExpr("set_id", "larger", "size + larger_size AS both_sizes")
        .distinct()
    )


def _count_shared_items(
    candidates: DataFrame, items: DataFrame, hot_sets: HotKeys
) -> DataFrame:
    """Count each candidate pair's common items by looking up the smaller set's items in the larger set."""
    return (
        salted_join(
            items.selectExpr("set_id", "item"), candidates, ["set_id"], hot_sets, "item"
        )
        .join(
            items.selectExpr("set_id AS larger", "item"),
            ["larger", "item"],
            "left_semi",
        )
        .groupBy("set_id", "larger", "both_sizes")
        .agg(*to_aliased_columns(shared="count(*)"))
    )
