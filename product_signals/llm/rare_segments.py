"""Generate near-duplicate candidate pairs within a large group of similar texts, without an all-pairs comparison.

Each text is split into short segments. An edit changes at most one segment, so a text within ``k`` edits contains ``m``
of any ``k + m`` segments unchanged, shifted by at most ``k`` positions (Qin, Wang, Lu, Xiao and Lin, SIGMOD 2011). Each
query text probes with its rarest segments. Pages that share a header are therefore paired only if they also share
several segments of their own content, and there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from product_signals.functions.expressions import TOLERANCE, literal
from product_signals.llm.bloom import BloomFilter, might_contain
from product_signals.llm.documents import join_balanced
from product_signals.llm.edit_distance import hash_ngrams
from product_signals.llm.workers import map_batches, iter_text_slices
from product_signals.sources.workspace import materialize

# Above this edit ratio, a text may have too few segments to guarantee that one is unchanged.
MAX_SUPPORTED_EDIT_RATIO = 0.3

_MAX_SEGMENT_LENGTH = 32
# Probe segments cover about this fraction of a text, so the remainder can be boilerplate.
_COVERAGE_RATIO = 0.43
# Matching segments required per pair, if the texts have enough. In a large group, many pairs share one by chance.
_MIN_MATCHES = 4
# Maximum size of the probe segment Bloom filter, in 64-bit words: 16 MB, enough for eight million keys.
_MAX_FILTER_WORDS = 1 << 21
# Every character can produce an output row, so texts are processed in small slices.
_SLICE_BYTES = 1 << 18


def size_class_expr(size: str, max_edit_ratio: float) -> str:
    """Return SQL that buckets ``size`` so that near-duplicates fall into the same or adjacent size classes."""
    return f"floor(ln(greatest({size}, 1)) / {literal(math.log1p(_max_edit_rate(max_edit_ratio)) + TOLERANCE)})"


def find_segment_candidates(
    queries: DataFrame, corpus: DataFrame, max_edit_ratio: float
) -> DataFrame:
    """Return candidate pairs of ``one`` from ``corpus`` and ``other`` from ``queries``, covering all near-duplicates.

    Both inputs have ``node``, ``size``, ``component`` and distinct, non-null ``text``s. Each side of a pair is a struct
    of its ``node`` and ``size``. Pairs within the same component are excluded.
    """
    edit_rate = _max_edit_rate(max_edit_ratio)
    segment_length = min(int(_COVERAGE_RATIO / edit_rate), _MAX_SEGMENT_LENGTH)
    size_class_sql = size_class_expr("size", max_edit_ratio)
    max_edits_sql = f"floor(size * {literal(edit_rate + TOLERANCE)})"

    def extract_segments(text: str, _: int) -> Sequence[np.ndarray]:
        hashes = hash_ngrams(text, segment_length)
        return hashes[::segment_length], np.arange(0, len(hashes), segment_length)

    def find_matching_ngrams(text: str, size_class: int) -> Sequence[np.ndarray]:
        keys = hash_ngrams(text, segment_length) ^ size_class
        positions = np.flatnonzero(
            might_contain(filter_broadcast.value, keys.view(np.uint64))
        )
        unique_keys, first_indices, inverse = np.unique(
            keys[positions], return_index=True, return_inverse=True
        )
        last_positions = positions[first_indices]
        np.maximum.at(last_positions, inverse, positions)
        return unique_keys, positions[first_indices], last_positions

    segments = materialize(
        _explode_texts(queries, size_class_sql, extract_segments, "gram long, at long")
    )
    repeated_segments = segments.groupBy("gram").count().filter("count > 1")
    ranked_segments = join_balanced(
        segments, repeated_segments, ["gram"], "node", "left"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY count NULLS FIRST, at) AS rarity",
    )
    rarest_segments = materialize(
        ranked_segments.filter(f"rarity <= {max_edits_sql} + {_MIN_MATCHES}").drop(
            "count", "rarity"
        )
    )
    probes = rarest_segments.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS step"
    ).selectExpr(
        f"gram ^ ({size_class_sql} + step) AS key",
        "at",
        "node AS seeker",
        "size",
        "component AS seeker_component",
    )
    filter_broadcast = corpus.sparkSession.sparkContext.broadcast(
        BloomFilter.of(probes, "key", _MAX_FILTER_WORDS).to_array()
    )
    corpus_ngrams = materialize(
        _explode_texts(
            corpus,
            size_class_sql,
            find_matching_ngrams,
            "key long, first long, last long",
        )
    )
    filter_broadcast.destroy()
    return (
        join_balanced(
            corpus_ngrams.withColumnRenamed("size", "own_size"), probes, ["key"], "node"
        )
        .filter(
            f"component != seeker_component AND at BETWEEN first - {max_edits_sql} AND last + {max_edits_sql}"
        )
        .groupBy("node", "own_size", "seeker", "size")
        .count()
        .filter(
            f"count >= least({_MIN_MATCHES}, size div {segment_length} - {max_edits_sql})"
        )
        .selectExpr(
            "struct(node, own_size AS size) AS one",
            "struct(seeker AS node, size) AS other",
        )
    )


def _max_edit_rate(max_edit_ratio: float) -> float:
    """Return the maximum edits per character of a text, allowing for its near-duplicate being the longer of the two."""
    return max(max_edit_ratio / (1 - max_edit_ratio), TOLERANCE)


def _explode_texts(
    texts: DataFrame,
    size_class_sql: str,
    explode_fn: Callable[[str, int], Sequence[np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Replace each ``text`` with the rows that ``explode_fn`` generates from it and its size class."""
    passthrough_cols = ("node", "size", "component")

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            results = list(
                map(
                    explode_fn,
                    batch["text"].to_pylist(),
                    batch["size_class"].to_pylist(),
                )
            )
            parent_indices = np.repeat(
                np.arange(len(results)), [len(arrays[0]) for arrays in results]
            )
            yield *(
                batch[name].take(parent_indices) for name in passthrough_cols
            ), *map(np.concatenate, zip(*results))

    input_df = texts.selectExpr(
        *passthrough_cols, "text", f"{size_class_sql} AS size_class"
    )
    return map_batches(
        input_df,
        explode_batches,
        f"{texts.select(*passthrough_cols).schema.toDDL()}, {output_schema}",
    )
