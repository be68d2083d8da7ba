"""Near-duplicate detection with SimHash (Charikar, 2002): texts sharing most shingles differ in few fingerprint bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.documents import (
    join_balanced,
    select_keyed_texts,
    deduplicate_by_group,
)
from product_signals.llm.gray_index import PAGE_NODES, find_hamming_edges
from product_signals.llm.workers import to_utf8_bytes, map_texts
from product_signals.operators.graph import connected_components
from product_signals.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEED = 42

# Shingle bits are counted in batches of this size to bound memory usage on long texts.
_SHINGLES_PER_BATCH = 1 << 15


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_nodes: int = PAGE_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, its 64-bit ``fingerprint``, and the smallest id in its group as ``component_id``.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Texts without words,
    including nulls, have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and a null id
    sorts first. Other columns are ignored, and empty input gives empty output.
    """
    rows, representatives = _find_group_representatives(
        docs, shingle_words, max_distance, page_nodes
    )
    grouped = join_balanced(rows, representatives, ["fingerprint"], "row")
    return grouped.selectExpr(
        "row.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_simhash_groups`` group, the one with the smallest id, with all its columns."""
    rows, representatives = _find_group_representatives(
        docs, shingle_words, max_distance, PAGE_NODES
    )
    row_counts = materialize(
        rows.groupBy("row", "fingerprint").agg(*to_aliased_columns(repeats="count(*)"))
    )
    return deduplicate_by_group(
        docs, join_balanced(row_counts, representatives, ["fingerprint"], "row")
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed fingerprint of UTF-8 text. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, page_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row fingerprints, and each distinct fingerprint's ``first`` row and representative (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle must hold at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in to_utf8_bytes(texts)]]

    rows = materialize(
        map_texts(select_keyed_texts(docs), compute_fingerprints, "fingerprint long")
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(*to_aliased_columns(first="min(row)"))
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, page_nodes)
    ).toDF("fingerprint", "component")
    members = materialize(fingerprints.join(components, "fingerprint"))
    component_leaders = members.groupBy("component").agg(
        *to_aliased_columns(leader="min(first)")
    )
    member_leaders = join_balanced(
        members, component_leaders, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    representatives = fingerprints.join(member_leaders, "fingerprint", "left")
    return rows, representatives.selectExpr(
        "fingerprint", "first", "coalesce(leader, first) AS leader"
    )
