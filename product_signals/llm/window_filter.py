"""Use a Bloom filter to discard, in one scan, texts that share no n-gram window with a benchmark of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from product_signals.llm.bloom import BloomFilter, might_contain
from product_signals.llm.window_index import SEPARATORS
from product_signals.llm.words import TokenizedTexts, extend_hashes, hash_words
from product_signals.llm.workers import map_batches, iter_text_slices
from product_signals.sources.workspace import materialize

# Maximum Bloom filter size in 64-bit words: 64 MB, enough for eleven million windows.
MAX_FILTER_WORDS = 1 << 23

# Every window of a text is probed, so the false positive rate must be very low. Each window gets several hashes.
_HASH_INDICES = np.arange(3, dtype=np.uint64)


def find_candidate_texts(
    texts: DataFrame,
    items: DataFrame,
    width: int,
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return a materialized table of the rows whose ``text`` may contain a window of a benchmark item's ``text``.

    Neither ``text`` column may be null. There are no false negatives; false positives increase as the filter fills.
    """
    windows = materialize(_compute_window_hashes(items, width))
    widths = {row.width for row in windows.select("width").distinct().collect()}
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(windows, "hash", max_filter_words).to_array()
    )

    def filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"], SEPARATORS)
            is_candidate = np.zeros(len(batch), bool)
            for _, starts, hashes in _iter_ngram_hashes(words, widths):
                for salt in _HASH_INDICES:
                    hashes = extend_hashes(hashes, salt)
                    is_hit = might_contain(bloom_broadcast.value, hashes)
                    starts, hashes = starts[is_hit], hashes[is_hit]
                is_candidate[words.text_of(starts)] = True
            yield batch.filter(is_candidate).columns

    candidates = materialize(map_batches(texts, filter_candidates, texts.schema))
    bloom_broadcast.destroy()
    return candidates


def _compute_window_hashes(items: DataFrame, width: int) -> DataFrame:
    """Return a ``width``, ``hash`` row per hash of every window. An item under ``width`` words is one shorter window."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"], SEPARATORS)
            widths = words.per_word(np.minimum(np.diff(words.bounds), width))
            for ngram_width, starts, hashes in _iter_ngram_hashes(
                words, set(np.unique(widths).tolist())
            ):
                hashes = hashes[widths[starts] == ngram_width]
                for salt in _HASH_INDICES:
                    hashes = extend_hashes(hashes, salt)
                    yield np.full(len(hashes), ngram_width), hashes.view(np.int64)

    return map_batches(items.select("text"), hash_windows, "width long, hash long")


def _iter_ngram_hashes(
    words: TokenizedTexts, widths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and hashes of its n-grams. N-grams never cross text boundaries."""
    encoded_words = words.values.dictionary_encode()
    word_hashes = hash_words(encoded_words.dictionary)[encoded_words.indices.to_numpy()]
    text_ends = words.per_word(words.bounds[1:])
    starts = np.arange(len(words))
    hashes = np.ones(len(words), np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        in_bounds = starts + width <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = extend_hashes(hashes[in_bounds], word_hashes[starts + width - 1])
        if width in widths:
            yield width, starts, hashes
