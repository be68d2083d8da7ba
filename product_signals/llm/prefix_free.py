"""Prefix-free parsing of a corpus into a dictionary of distinct chunks (Boucher et al., 2019).

A window of words is a trigger if its hash is a multiple of a modulus. A chunk runs from one trigger to the end of the
next, so adjacent chunks overlap by one window. Chunk boundaries are content-defined, so a repeated passage is split the
same way wherever it occurs. Counts can then be computed once per distinct chunk and multiplied by its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.words import (
    TokenizedTexts,
    byte_class_mask,
    unflatten_strings,
    extend_hashes,
    flatten_strings,
    concat_ranges,
    sizes_to_offsets,
    hash_words,
)
from product_signals.llm.workers import map_batches, iter_text_slices

# Punctuation and line breaks end a clause. Phrases never cross a clause boundary.
PHRASE_DELIMITERS = r".,;:!?\x0A-\x0D"
SEPARATORS = rf"\x20\x09{PHRASE_DELIMITERS}"
TRIGGER_MODULUS = 32


def build_chunk_dictionary(
    texts: DataFrame, window: int, modulus: int = TRIGGER_MODULUS
) -> DataFrame:
    """Return the distinct chunks of each ``lang``'s ``text``s with their ``frequency``. The input must have no nulls.

    In a chunk's ``text``, each word is followed by a space, or by a full stop if it ends a clause. A chunk owns its
    first ``own`` words, and the rest are overlap with the next chunk. Every word in the corpus is therefore owned by
    exactly one chunk, which also contains the ``window`` words that follow it.
    """
    if window < 1 or modulus < 1:
        raise ValueError("a trigger needs at least one word and a positive modulus")

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"], SEPARATORS)
            starts = _find_chunk_starts(words, window, modulus)
            text_indices = words.text_of(starts)
            next_starts = np.append(starts, len(words))[1:]
            stops = np.minimum(next_starts + window, words.bounds[text_indices + 1])
            yield batch["lang"].take(text_indices), _join_word_ranges(
                words, starts, stops
            ), next_starts - starts

    chunks = map_batches(
        texts.select("lang", "text"),
        split_into_chunks,
        "lang string, text string, own long",
    )
    return chunks.groupBy(*chunks.columns).agg(
        *to_aliased_columns(frequency="count(*)")
    )


def _find_chunk_starts(words: TokenizedTexts, window: int, modulus: int) -> np.ndarray:
    """Return the index of the first word of each text and each trigger."""
    encoded_words = words.values.dictionary_encode()
    word_hashes = hash_words(encoded_words.dictionary)[encoded_words.indices.to_numpy()]
    window_hashes = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for offset in range(window):
        window_hashes = extend_hashes(
            window_hashes, word_hashes[offset : offset + len(window_hashes)]
        )
    triggers = np.flatnonzero(window_hashes % modulus == 0)
    within_text = triggers + window <= words.bounds[words.text_of(triggers) + 1]
    return np.union1d(triggers[within_text], words.bounds[words.bounds < len(words)])


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Concatenate each range of words into a string."""
    is_clause_start = np.zeros(len(words) + 1, np.int8)
    is_clause_start[
        np.searchsorted(
            words.starts, np.flatnonzero(byte_class_mask(words.data, PHRASE_DELIMITERS))
        )
    ] = 1
    is_clause_start[words.bounds] = 1
    delimited_words = pc.binary_join_element_wise(
        words.values, pa.array([" ", "."]).take(is_clause_start[1:]), ""
    )
    data, word_offsets = flatten_strings(
        delimited_words.take(concat_ranges(starts, stops))
    )
    return unflatten_strings(data, word_offsets[sizes_to_offsets(stops - starts)])
