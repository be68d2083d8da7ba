"""Verify near-duplicate candidate pairs in blocks, shuffling each text once per block rather than once per pair.

Candidate texts are assigned to pages by size, so the texts paired with any one text fall in only a few pages. A block
contains the candidate pairs between two pages, and only the texts that those pairs reference.

In a large corpus, most candidate pairs are false positives. Blocks are therefore built from compact sketches first,
and full texts are shuffled only for the pairs that the sketches cannot rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.bloom import BloomFilter
from product_signals.llm.documents import (
    MAX_KEY_FILTER_WORDS,
    join_balanced,
    long_array_literal,
)
from product_signals.llm.edit_distance import within_limits
from product_signals.llm.gram_sketches import may_be_within_limits, sketch
from product_signals.llm.workers import map_batches, map_texts, iter_text_slices
from product_signals.sources.workspace import materialize

PAGE_CHARACTERS = 2 << 20

# Added to each text's length to bound the number of texts per page, and therefore the number of pairs per block.
_PER_TEXT_OVERHEAD = 512
# Sizes within a class differ by about 1%, so all possible text sizes fit in fewer than 2,200 classes.
_SIZE_CLASS_SQL = "int(100 * log1p({}))"
_ENDPOINT_TYPE = "struct<node: long, size: int>"


def filter_near_duplicate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    max_edit_ratio: float,
    page_characters: int = PAGE_CHARACTERS,
) -> DataFrame:
    """Return the pairs whose texts are near-duplicates, as a materialized table of ``node`` and ``neighbour``.

    ``pairs`` has columns ``one`` and ``other``, each a struct of ``node`` and ``size``. Pairs may appear in either
    order and may be duplicated. ``texts`` is a materialized table of ``node`` and ``text``.
    """

    def prefilter_texts(block_members: DataFrame) -> DataFrame:
        node_filter = BloomFilter.of(
            block_members, "xxhash64(node)", MAX_KEY_FILTER_WORDS
        )
        candidate_texts, _ = node_filter.split(
            texts.select("node", "text"), "xxhash64(node)"
        )
        return candidate_texts.selectExpr("node", "length(text) AS size", "text")

    def filter_pairs(
        block_members: DataFrame,
        payloads: DataFrame,
        predicate: Callable[..., np.ndarray],
    ) -> DataFrame:
        def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in _rebatch_by_block(batches):
                nodes = batch["node"]
                partners = batch["partners"]
                sizes = batch["size"].to_numpy()
                left_indices = partners.value_parent_indices().to_numpy()
                right_indices = pc.index_in(partners.flatten(), nodes).to_numpy()
                max_edits = np.floor(
                    max_edit_ratio
                    * np.maximum(sizes[left_indices], sizes[right_indices])
                )
                is_match = predicate(
                    batch["text"].to_pylist(), left_indices, right_indices, max_edits
                )
                endpoints = batch.select(["node", "size"]).to_struct_array()
                yield endpoints.take(left_indices[is_match]), endpoints.take(
                    right_indices[is_match]
                )

        blocks = (
            join_balanced(block_members, payloads, ["node"], "block")
            .repartition("block")
            .sortWithinPartitions("block")
        )
        return materialize(
            map_batches(
                blocks, verify_batches, f"one {_ENDPOINT_TYPE}, other {_ENDPOINT_TYPE}"
            )
        )

    canonical_pairs = materialize(
        pairs.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        ).distinct()
    )
    candidate_members = materialize(
        assign_block_members(canonical_pairs, page_characters)
    )
    sketches = map_texts(
        prefilter_texts(candidate_members),
        lambda text_batch: [list(map(sketch, text_batch.to_pylist()))],
        "text binary",
    )
    filtered_members = materialize(
        assign_block_members(
            filter_pairs(candidate_members, sketches, may_be_within_limits),
            page_characters,
        )
    )
    verified_pairs = filter_pairs(
        filtered_members, prefilter_texts(filtered_members), within_limits
    )
    return verified_pairs.selectExpr("other.node AS node", "one.node AS neighbour")


def assign_block_members(pairs: DataFrame, page_characters: int) -> DataFrame:
    """Return one row per ``block`` and ``node``. Each pair is listed once, in the ``partners`` of its ``one`` node."""
    build_page_sql = _build_page_assigner(
        pairs.selectExpr("inline(array(one, other))").distinct(), page_characters
    )
    paged_pairs = pairs.selectExpr(
        "*", f"array({build_page_sql('one')}, {build_page_sql('other')}) AS pages"
    )
    endpoints = paged_pairs.selectExpr(
        "shiftleft(array_min(pages), 32) + array_max(pages) AS block",
        "stack(2, one.node, other.node, other.node, NULL) AS (node, partner)",
    )
    return endpoints.groupBy("block", "node").agg(
        *to_aliased_columns(partners="collect_list(partner)")
    )


def _build_page_assigner(
    nodes: DataFrame, page_characters: int
) -> Callable[[str], str]:
    """Return a function that builds the page-number SQL for an endpoint struct column.

    Size classes occupy consecutive offset ranges, and each node is hashed to an offset within its class's range.
    """
    by_class = nodes.groupBy(
        *to_aliased_columns(size_class=_SIZE_CLASS_SQL.format("size"))
    )
    load_by_class = dict(
        by_class.agg(
            *to_aliased_columns(load=f"sum(bigint(size) + {_PER_TEXT_OVERHEAD})")
        ).collect()
    )
    loads = [
        load_by_class.get(size_class, 0)
        for size_class in range(max(load_by_class, default=0) + 1)
    ]
    offsets = list(accumulate(loads, initial=0))

    def build_page_sql(endpoint_col: str) -> str:
        offset_sql, load_sql = (
            f"{long_array_literal(values)}[{_SIZE_CLASS_SQL.format(f'{endpoint_col}.size')}]"
            for values in (offsets, loads)
        )
        return f"({offset_sql} + pmod(xxhash64({endpoint_col}.node), {load_sql})) div {page_characters}"

    return build_page_sql


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch block-sorted rows so that no block spans batches. Small blocks share a batch to be verified together."""
    buffered: list[pa.RecordBatch] = []
    for batch in iter_text_slices(batches):
        block_ids = batch["block"].to_numpy()
        last_block_start = int(np.searchsorted(block_ids, block_ids[-1]))
        if last_block_start or (
            buffered and buffered[0]["block"][0].as_py() != block_ids[0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_block_start]])
            buffered = []
        buffered.append(batch[last_block_start:])
    if buffered:
        yield pa.concat_batches(buffered)
