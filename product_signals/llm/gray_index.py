"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray code order.

Based on Tang, Yu, Aref, Malluhi and Ouzzani (EDBT 2015). Adjacent values in Gray order share most leading bits. Each
index node covers a contiguous range of fingerprints and stores a *mask* of their common bits and the *pattern* of
those bits. If two nodes' patterns differ at a bit set in both masks, so do all their descendants. The distance never
decreases with depth, so a node pair that already exceeds the threshold is pruned along with its subtrees.

The index is a tree of pages. A page is a row holding a bounded range of nodes, and is itself a node in its parent page.
Spark joins the page pairs that the parent level could not prune, and each task traverses one pair at a time. Pages
are split by sort position rather than by value, so they stay balanced even when the fingerprints are skewed.

If two fingerprints are within ``d`` bits, one of their halves differs by at most ``d // 2``. The index is therefore
built twice, once with each half leading, and applies that tighter bound to the leading half without losing any edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.workers import map_batches
from product_signals.sources.workspace import materialize

PAGE_NODES = 16_384
# Number of children per node within a page.
FAN_OUT = 4

# Maximum number of node pairs expanded at once, which bounds task memory.
_FRONTIER_BATCH_SIZE = 16_384
_NODE_COLUMNS = ("keys", "masks", "patterns")

Pairs = tuple[np.ndarray, np.ndarray]


class Nodes(NamedTuple):
    """Index nodes in Gray order, each identified by the key of one descendant fingerprint."""

    keys: np.ndarray
    masks: np.ndarray
    patterns: np.ndarray

    def parents(self) -> Nodes:
        """Build the parent level from the bits common to each group of ``FAN_OUT`` consecutive nodes."""
        group_starts = np.arange(0, len(self.keys), FAN_OUT)
        common_ones = np.bitwise_and.reduceat(self.patterns & self.masks, group_starts)
        common_zeros = np.bitwise_and.reduceat(
            ~self.patterns & self.masks, group_starts
        )
        return Nodes(self.keys[group_starts], common_ones | common_zeros, common_ones)


def gray_rank(bits_expr: str) -> str:
    """Return SQL for a 64-bit value's rank in the reflected Gray code, computed as a prefix XOR from the top bit."""
    return f"aggregate(array(1, 2, 4, 8, 16, 32), {bits_expr}, (rank, shift) -> rank ^ shiftrightunsigned(rank, shift))"


def find_hamming_edges(
    fingerprints: DataFrame, max_bits: int, page_nodes: int = PAGE_NODES
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) whose components equal those of all pairs within ``max_bits`` bits.

    The ``fingerprint`` column must hold distinct values. Each task reduces its matching pairs to a spanning forest,
    so a dense cluster produces about one edge per member rather than one per pair.
    """
    if not 0 <= max_bits <= 64 or page_nodes < 2:
        raise ValueError(
            "max_bits must lie between 0 and 64, and a page must hold at least two nodes"
        )

    def find_edges(pattern_expr: str) -> DataFrame:
        leaves = fingerprints.selectExpr(
            "fingerprint AS key", "-1L AS mask", f"{pattern_expr} AS pattern"
        )
        ranked = leaves.selectExpr("*", f"{gray_rank('pattern')} AS rank")
        return _find_candidate_pairs(
            ranked, fingerprint_count, max_bits, page_nodes, _emit_spanning_forest
        )

    fingerprint_count = fingerprints.count()
    swapped_halves = "shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)"
    return find_edges("fingerprint").unionByName(find_edges(swapped_halves))


def _find_candidate_pairs(
    nodes: DataFrame,
    node_count: int,
    max_bits: int,
    page_nodes: int,
    emit_pairs: Callable,
) -> DataFrame:
    """Find the node pairs that cannot be pruned and return the key pairs that ``emit_pairs`` yields for them."""
    pages = materialize(_build_pages(nodes, node_count, page_nodes))
    page_pairs = pages.selectExpr("key AS node", "key AS neighbour")
    page_count = pages.count()
    if page_count > 1:
        page_pairs = page_pairs.unionByName(
            _find_candidate_pairs(
                pages.drop(*_NODE_COLUMNS),
                page_count,
                max_bits,
                page_nodes,
                _emit_all_pairs,
            )
        )

    def traverse_page_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for left_page, right_page in zip(batch["one"], batch["other"]):
                left = _unpack_page(left_page)
                right = _unpack_page(right_page)
                yield from emit_pairs(
                    find_near_node_pairs(left, right, max_bits), left, right
                )

    page_contents = pages.selectExpr("key", f"struct({', '.join(_NODE_COLUMNS)})")
    joined = page_pairs.join(page_contents.toDF("node", "one"), "node").join(
        page_contents.toDF("neighbour", "other"), "neighbour"
    )
    return map_batches(
        joined.select("one", "other"), traverse_page_pairs, "node long, neighbour long"
    )


def _build_pages(nodes: DataFrame, node_count: int, page_nodes: int) -> DataFrame:
    """Group nodes into pages in Gray order, each with its own node ``key``, ``mask``, ``pattern`` and ``rank``."""
    # Give each partition several pages, so most pages are full and each level is much smaller than the one below.
    num_partitions = min(
        -(-node_count // (4 * page_nodes)),
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = (
        nodes.repartitionByRange(num_partitions, "rank")
        if num_partitions > 1
        else nodes.repartition(1)
    )
    indexed = partitioned.sortWithinPartitions("rank").selectExpr(
        "*", "monotonically_increasing_id() AS place"
    )
    pages = indexed.groupBy(*to_aliased_columns(page=f"place div {page_nodes}")).agg(
        *to_aliased_columns(
            key="min(key)",
            mask="bit_and(pattern & mask) | bit_and(~pattern & mask)",
            pattern="bit_and(pattern & mask)",
            rank="min(rank)",
            nodes="sort_array(collect_list(struct(rank, key, mask, pattern)))",
        )
    )
    node_exprs = "nodes.key AS keys", "nodes.mask AS masks", "nodes.pattern AS patterns"
    return pages.selectExpr("key", "mask", "pattern", "rank", *node_exprs)


def _unpack_page(page: pa.StructScalar) -> Nodes:
    keys, masks, patterns = (page[name].values.to_numpy() for name in _NODE_COLUMNS)
    return Nodes(keys, masks.view(np.uint64), patterns.view(np.uint64))


def find_near_node_pairs(left: Nodes, right: Nodes, max_bits: int) -> Iterator[Pairs]:
    """Yield the indices of two pages' node pairs that cannot be pruned. Within one page, each pair is yielded once."""
    same_page = left.keys[0] == right.keys[0]
    levels = [(left, right)]
    while max(len(nodes.keys) for nodes in levels[-1]) > 1:
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    root = np.zeros(1, np.int64)
    frontier = [(len(levels) - 1, root, root)]
    while frontier:
        level, i, j = frontier.pop()
        left_nodes, right_nodes = levels[level]
        valid = (i < len(left_nodes.keys)) & (j < len(right_nodes.keys))
        if same_page:
            valid &= i <= j if level else i < j
        i, j = i[valid], j[valid]
        diff_bits = (
            (left_nodes.patterns[i] ^ right_nodes.patterns[j])
            & left_nodes.masks[i]
            & right_nodes.masks[j]
        )
        within_threshold = (np.bitwise_count(diff_bits) <= max_bits) & (
            np.bitwise_count(diff_bits >> 32) <= max_bits // 2
        )
        i, j = i[within_threshold], j[within_threshold]
        if not level:
            if len(i):
                yield i, j
            continue
        for start in range(0, len(i), _FRONTIER_BATCH_SIZE):
            batch = slice(start, start + _FRONTIER_BATCH_SIZE)
            children = (
                i[batch, None] * FAN_OUT + left_offsets,
                j[batch, None] * FAN_OUT + right_offsets,
            )
            frontier.append((level - 1, *(indices.ravel() for indices in children)))


def _emit_all_pairs(
    found: Iterable[Pairs], left: Nodes, right: Nodes
) -> Iterator[Pairs]:
    for i, j in found:
        yield left.keys[i], right.keys[j]


def _emit_spanning_forest(
    found: Iterable[Pairs], left: Nodes, right: Nodes
) -> Iterator[Pairs]:
    """Run union-find over the pairs and yield an edge from each non-root node to the first node in its component."""
    right_offset = 0 if left.keys[0] == right.keys[0] else len(left.keys)
    keys = np.concatenate([left.keys[:right_offset], right.keys])
    roots = np.arange(len(keys))
    for i, j in found:
        while (unmerged := roots[i] != roots[j + right_offset]).any():
            i, j = i[unmerged], j[unmerged]
            left_roots = roots[i]
            right_roots = roots[j + right_offset]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_non_root = roots != np.arange(len(keys))
    yield keys[is_non_root], keys[roots[is_non_root]]
