"""Compute exact counts of all frequent phrases from a dictionary of distinct chunks.

Phrases are counted in one pass per length. A phrase can be frequent only if its subphrases are, so a Bloom filter of
the frequent phrases from earlier passes prunes most candidates. Counts are keyed by phrase text, so they stay exact
regardless of the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from product_signals.llm.bloom import BloomFilter, might_contain
from product_signals.llm.prefix_free import SEPARATORS
from product_signals.llm.words import (
    TokenizedTexts,
    unflatten_strings,
    extend_hashes,
    flatten_strings,
    hash_words,
)
from product_signals.llm.workers import map_batches, iter_text_slices
from product_signals.operators.frames import union_all
from product_signals.sources.workspace import materialize

# Maximum Bloom filter size per phrase length, in 64-bit words: 16 MB, enough for eight million frequent phrases.
MAX_FILTER_WORDS = 1 << 21

# Partial counts are shuffled as one packed row per bucket of phrases. There is one bucket per this many corpus words.
_WORDS_PER_BUCKET = 1 << 20
# Chunks are batched up to this size before counting. Larger batches allow more map-side aggregation.
_COUNT_BATCH_BYTES = 6 << 20
# A bucket merges its partial counts whenever this many are buffered, which bounds memory use for hot phrases.
_MAX_BUFFERED_COUNTS = 1 << 20

_FREQUENT_PHRASE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.string(),
        "count": pa.int64(),
        "hash": pa.int64(),
    }
)


def find_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return each ``lang``'s ``phrase``s of one to ``max_words`` ``words`` with a ``count`` of at least ``min_count``.

    ``dictionary`` is a materialized result of ``build_chunk_dictionary`` whose chunks overlap by at least
    ``max_words - 1`` words.
    """
    num_buckets = (
        1 + (dictionary.selectExpr("sum(own)").first()[0] or 0) // _WORDS_PER_BUCKET
    )
    sc = dictionary.sparkSession.sparkContext
    frequent_by_length = []
    filter_broadcasts = []

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunks in _coalesce_batches(
            iter_text_slices(batches, _COUNT_BATCH_BYTES // 4)
        ):
            yield _compute_partial_counts(
                chunks,
                [broadcast.value for broadcast in filter_broadcasts],
                num_buckets,
            )

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _add_phrase_hashes(
            _merge_partial_counts(batches).filter(pc.field("count") >= min_count)
        )

    for length in range(1, max_words + 1):
        if frequent_by_length:
            filter_broadcasts.append(
                sc.broadcast(
                    BloomFilter.of(
                        frequent_by_length[-1], "hash", MAX_FILTER_WORDS
                    ).to_array()
                )
            )
        partial_counts = map_batches(
            dictionary,
            count_phrases,
            "bucket long, lang string, phrases string, counts array<long>",
        )
        frequent_df = partial_counts.groupBy("bucket").applyInArrow(
            aggregate_bucket, from_arrow_schema(_FREQUENT_PHRASE_SCHEMA)
        )
        frequent_by_length.append(
            materialize(frequent_df.selectExpr("*", f"{length} AS words"))
        )
    for broadcast in filter_broadcasts:
        broadcast.destroy()
    return union_all(frequent_by_length).drop("hash")


def _coalesce_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch_slice in slices:
        buffer.append(batch_slice)
        if sum(batch["text"].nbytes for batch in buffer) >= _COUNT_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_partial_counts(
    chunks: pa.RecordBatch, bloom_filters: Sequence[np.ndarray], num_buckets: int
) -> Sequence:
    """Return packed, frequency-weighted counts of the phrases one word longer than those in the last Bloom filter."""
    words = TokenizedTexts.of(chunks["text"], SEPARATORS)
    langs = chunks["lang"].dictionary_encode()
    encoded_words = words.values.dictionary_encode()
    word_codes = encoded_words.indices.to_numpy()
    lang_codes = words.per_word(langs.indices.to_numpy())
    word_hashes = hash_words(encoded_words.dictionary)[word_codes]
    clause_continues = words.data[words.ends] == ord(" ")

    starts, hashes = np.arange(len(words)), extend_hashes(
        _compute_lang_seeds(langs.dictionary)[lang_codes], word_hashes
    )
    for length, bloom_filter in enumerate(bloom_filters, 1):
        maybe_frequent = np.zeros(len(words) + 1, bool)
        maybe_frequent[starts] = might_contain(bloom_filter, hashes)
        can_extend = (
            maybe_frequent[starts]
            & maybe_frequent[starts + 1]
            & clause_continues[starts]
        )
        starts = starts[can_extend]
        hashes = extend_hashes(hashes[can_extend], word_hashes[starts + length])
    is_owned = (
        starts < words.per_word(words.bounds[:-1] + chunks["own"].to_numpy())[starts]
    )
    starts, hashes = starts[is_owned], hashes[is_owned]

    # Pack the phrases into one row per language and bucket.
    keys = {
        "row": lang_codes[starts].astype(np.int64) * num_buckets
        + (hashes >> 1).view(np.int64) % num_buckets
    }
    keys |= {
        f"word_{offset}": word_codes[starts + offset]
        for offset in range(len(bloom_filters) + 1)
    }
    weighted = pa.table(
        {**keys, "count": words.per_word(chunks["frequency"].to_numpy())[starts]}
    )
    row_ids, *phrase_words, counts = (
        column.combine_chunks()
        for column in _sum_by_key(weighted).sort_by("row").columns
    )
    row_ids, row_starts = np.unique(row_ids.to_numpy(), return_index=True)
    row_offsets = np.append(row_starts, len(counts))
    data, phrase_offsets = flatten_strings(
        pc.binary_join_element_wise(
            *map(encoded_words.dictionary.take, phrase_words), ".", " "
        )
    )
    packed_counts = pa.ListArray.from_arrays(row_offsets.astype(np.int32), counts)
    return (
        row_ids % num_buckets,
        langs.dictionary.take(row_ids // num_buckets),
        unflatten_strings(data, phrase_offsets[row_offsets]),
        packed_counts,
    )


def _merge_partial_counts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    totals = _FREQUENT_PHRASE_SCHEMA.empty_table().drop_columns("hash")
    buffer = []
    for batch in batches:
        phrases = pc.split_pattern(pc.ascii_rtrim(batch["phrases"], " ."), " .")
        langs = batch["lang"].take(phrases.value_parent_indices())
        buffer.append(
            pa.table(
                [langs, phrases.flatten(), batch["counts"].flatten()],
                schema=totals.schema,
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            totals = _sum_by_key(pa.concat_tables([totals, *buffer]))
            buffer = []
    return _sum_by_key(pa.concat_tables([totals, *buffer])) if buffer else totals


def _sum_by_key(counts: pa.Table) -> pa.Table:
    """Sum the last column, grouping by all other columns."""
    *key_cols, count_col = counts.column_names
    summed = counts.group_by(key_cols, use_threads=False).aggregate(
        [(count_col, "sum")]
    )
    return summed.select([*key_cols, f"{count_col}_sum"]).rename_columns(
        counts.column_names
    )


def _add_phrase_hashes(frequent_phrases: pa.Table) -> pa.RecordBatch:
    """Add the hash used to look up each phrase in the Bloom filter. All phrases must have the same number of words."""
    langs, phrases, counts = (
        column.combine_chunks() for column in frequent_phrases.columns
    )
    hashes = _compute_lang_seeds(langs)
    word_hashes = hash_words(pc.split_pattern(phrases, " ").flatten())
    for next_word_hashes in word_hashes.reshape(
        len(phrases), len(word_hashes) // max(len(phrases), 1)
    ).T:
        hashes = extend_hashes(hashes, next_word_hashes)
    return pa.record_batch(
        [langs, phrases, counts, hashes.view(np.int64)], schema=_FREQUENT_PHRASE_SCHEMA
    )


def _compute_lang_seeds(langs: pa.Array) -> np.ndarray:
    return extend_hashes(np.ones(len(langs), np.uint64), hash_words(langs))
