"""Exact deduplication using composable polynomial fingerprints with byte-for-byte verification.

A text's fingerprint is the sum of ``byte[i] * HASH_BASE ** i``, modulo two primes (Karp and Rabin, 1987). A chunk that
starts at byte ``n`` contributes its hash times ``HASH_BASE ** n``, so the chunks of a large text can be hashed in
separate tasks and summed. Matching fingerprints only identify candidates: each is compared, chunk by chunk, with the
first row of its group. The result is therefore exact regardless of hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.llm.documents import (
    HOT_KEY_ROW_THRESHOLD,
    WHITESPACE,
    join_balanced,
    select_keyed_texts,
    split_by_bloom_filter,
    deduplicate_by_group,
)
from product_signals.llm.workers import map_batches, iter_text_slices
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

CHUNK_BYTES = 1 << 16
# The two largest primes below 2**31, so the sum over a chunk of up to 2**24 bytes fits in a 64-bit integer.
PRIMES = (2_147_483_647, 2_147_483_629)
MAX_CHUNK_BYTES = 1 << 24
HASH_BASE = 1_000_003

# Matches any whitespace run that is not already a single space.
_WHITESPACE_TO_NORMALIZE = rf"[\x09-\x0D][{WHITESPACE}]*|\x20[{WHITESPACE}]+"

# DuckDB SQL equivalent of ``exact_duplicates`` for a table with unique ids.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(tidy) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS tidy FROM documents)
WINDOW copies AS (PARTITION BY tidy)
"""


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and normalized-text hash ``text_sha256``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null and empty texts form one
    group. The row with the smallest id is kept, with nulls ordered first. Identical rows all count towards the group
    size, but only one is marked ``kept``. Other columns are ignored, and empty input returns an empty result.
    """
    grouped = _group_duplicates(docs, chunk_bytes, primes)
    group_sizes = grouped.groupBy("fingerprint", "leader").agg(
        *to_aliased_columns(group_size="sum(repeats)")
    )
    with_group_size = join_balanced(
        grouped, group_sizes, ["fingerprint", "leader"], "row"
    )
    # Explode in two steps to avoid building a single array with every occurrence of a row.
    blocks = with_group_size.selectExpr(
        "*", "explode(sequence(1L, repeats, 4096L)) AS block"
    )
    return blocks.selectExpr(
        "*", "explode(sequence(block, least(block + 4095, repeats))) AS copy"
    ).selectExpr(
        "row.doc_id",
        "leader.doc_id AS keep_id",
        "group_size",
        "row = leader AND copy = 1 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns and the original text preserved."""
    return deduplicate_by_group(docs, _group_duplicates(docs, chunk_bytes, PRIMES))


def compute_polynomial_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Compute the ``fingerprint``, ``n_bytes`` and ``text_sha256`` of each distinct ``row``'s normalized text.

    ``repeats`` is the row's occurrence count. The results are independent of ``chunk_bytes``.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {MAX_CHUNK_BYTES}")

    def normalize_and_chunk(texts: DataFrame) -> DataFrame:
        return _split_into_chunks(
            _normalize_whitespace(texts).selectExpr(
                "*", "sha2(text, 256) AS text_sha256"
            ),
            chunk_bytes,
        )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches):
            chunks = list(zip(batch["text"].to_pylist(), batch["offset"].to_pylist()))
            lengths = [len(chunk) for chunk, _ in chunks]
            hash_terms = (
                [
                    _compute_chunk_hash_term(chunk, offset, chunk_bytes, prime)
                    for chunk, offset in chunks
                ]
                for prime in primes
            )
            yield batch["row"], batch["text_sha256"], batch[
                "offset"
            ], lengths, *hash_terms

    # Only multi-chunk texts are shuffled. The rest are hashed in their input partition.
    texts = select_keyed_texts(docs)
    is_large = f"octet_length(text) > {chunk_bytes}"
    repartitioned_chunks = normalize_and_chunk(texts.filter(is_large)).repartition(
        "row", "offset"
    )
    hash_terms = map_batches(
        normalize_and_chunk(texts.filter(f"NOT {is_large}")).unionByName(
            repartitioned_chunks
        ),
        hash_chunks,
        "row struct<doc_id: bigint, variant: bigint>, text_sha256 string, offset int, length int, high long, low long",
    )
    high_prime, low_prime = primes
    return (
        hash_terms.groupBy(*hash_terms.columns)
        .count()
        .groupBy("row", "text_sha256")
        .agg(
            *to_aliased_columns(
                fingerprint=f"shiftleft(sum(high) % {high_prime}, 31) | sum(low) % {low_prime}",
                n_bytes="sum(length)",
                repeats="max(count)",
            )
        )
    )


def _compute_chunk_hash_term(
    chunk: bytes, offset: int, chunk_bytes: int, prime: int
) -> int:
    """Return the chunk's hash multiplied by ``HASH_BASE ** offset``, modulo ``prime``."""
    chunk_hash = int(
        np.frombuffer(chunk, np.uint8)
        @ _compute_base_powers(chunk_bytes, prime)[: len(chunk)]
    )
    return chunk_hash * pow(HASH_BASE, offset, prime) % prime


@cache
def _compute_base_powers(count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(HASH_BASE, len(powers), prime) % prime]
        )
    return powers


def _normalize_whitespace(texts: DataFrame) -> DataFrame:
    other_columns = texts.drop("text").columns
    return texts.selectExpr(
        *other_columns,
        f"binary(regexp_replace(text, {literal(_WHITESPACE_TO_NORMALIZE)}, ' ')) AS text",
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per chunk, with its ``offset``. An empty text produces one empty chunk."""
    offset_expr = (
        f"explode(sequence(0, greatest(length(text) - 1, 0), {chunk_bytes})) AS offset"
    )
    chunk_expr = f"substring(text, offset + 1, {chunk_bytes}) AS text"
    return texts.selectExpr("*", offset_expr).selectExpr(
        *texts.drop("text").columns, "offset", chunk_expr
    )


def _group_duplicates(
    docs: DataFrame, chunk_bytes: int, primes: tuple[int, int]
) -> DataFrame:
    """Fingerprint the rows and assign each a ``leader``, the first row with the same text.

    Rows whose text differs from the first row with their fingerprint (hash collisions) are regrouped in the next pass.
    """
    pending = materialize(compute_polynomial_fingerprints(docs, chunk_bytes, primes))
    resolved = []
    while True:
        leaders = pending.groupBy("fingerprint", "n_bytes").agg(
            *to_aliased_columns(leader="min(row)", suspect="count(*) > 1")
        )
        with_leader = materialize(
            join_balanced(pending, leaders, ["fingerprint", "n_bytes"], "row")
        )
        collisions = materialize(
            _find_hash_collisions(docs, with_leader.filter("suspect"), chunk_bytes)
        )
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, resolved, with_leader)
        resolved.append(with_leader.join(collisions, "row", "left_anti"))
        pending = materialize(
            with_leader.join(collisions, "row", "left_semi").drop("leader", "suspect")
        )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the candidates with a chunk that differs from their leader's. A text's chunks are compared across tasks.

    Only texts that pass the candidates' Bloom filter are shuffled, and identical rows are deduplicated map-side.
    """
    prefiltered, _ = split_by_bloom_filter(docs, candidates)
    texts = (
        select_keyed_texts(prefiltered)
        .dropDuplicates(["row"])
        .join(candidates.select("row", "fingerprint", "leader"), "row")
    )
    chunks = materialize(_split_into_chunks(_normalize_whitespace(texts), chunk_bytes))
    leader_chunks = chunks.filter("row = leader").selectExpr(
        "fingerprint", "leader", "offset", "text AS original"
    )
    hot_keys = find_hot_keys(candidates, "fingerprint", HOT_KEY_ROW_THRESHOLD)
    join_keys = ["fingerprint", "leader", "offset"]
    chunk_pairs = salted_join(
        chunks.filter("row != leader"),
        leader_chunks.distinct(),
        join_keys,
        hot_keys,
        "row",
    )
    return chunk_pairs.filter("text != original").select("row").distinct()
