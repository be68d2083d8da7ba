"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from product_signals.llm.documents import select_texts
from product_signals.llm.workers import map_texts

# Token ids are serialized as binary values, one little-endian unsigned 32-bit integer per id.
ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20

_TEXTS_PER_CALL = 256
# Per-text overhead is about the cost of one word, so uncached words are batched into lines with a rare delimiter.
_WORDS_PER_LINE = 48
_DELIMITER = "^"
# Words separated by every kind of ASCII whitespace, to detect whether tokenization depends on neighboring words.
_PROBE_TEXT = " It's  New York\tin 20 24 .\n\nof the\r\ne ́ \x0b( x )\x0c¿ naïve 東京 "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON ``definition`` and the end-of-document token id. Serialized to executors with the job."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Encoder:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                "name the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        return cls(Path(folder, name).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that ``encode`` can produce."""
        return max(
            self.end_id,
            *_load_tokenizer(self.definition).tokenizer.get_vocab().values(),
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids followed by the end id, without adding other special tokens."""
        end_bytes = np.array(self.end_id, ID_TYPE).tobytes()
        return pc.binary_join_element_wise(
            _load_tokenizer(self.definition).encode(texts), end_bytes, b""
        )


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each row's ``doc_id`` and binary token ``ids``. A null or empty text encodes to just the end id."""
    return map_texts(
        select_texts(docs), lambda texts: [encoder.encode(texts)], "ids binary"
    )


class _CachedTokenizer:
    """A tokenizer with an LRU cache of token ids per word, used when words tokenize independently of their context.

    This applies to tokenizers that split on whitespace and discard it, and makes them several times faster. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        text_ids, *word_ids = self._encode_each(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        [self._mark] = self._id_lists([_DELIMITER])
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of the given distinct words and move them to the front of the cache."""
        word_indices = pc.index_in(self._words, value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_unused = word_indices.is_null()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = pa.concat_arrays(
            [
                self._ids.filter(word_indices.is_valid()),
                self._encode_words(words.take(miss_indices)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        recent_words = pa.concat_arrays([words, self._words.filter(is_unused)])
        recent_ids = pa.concat_arrays([ids, self._ids.filter(is_unused)])
        entry_sizes = pc.add(
            pc.binary_length(recent_words), pc.binary_length(recent_ids)
        ).to_numpy()
        n_retained = np.searchsorted(np.cumsum(entry_sizes), CACHE_BYTES)
        self._words, self._ids = recent_words[:n_retained], recent_ids[:n_retained]
        # Arrow would otherwise retain the old cache's memory, which the executor's other workers need.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's token ids by encoding delimited lines of words and splitting on the delimiter id."""
        if len(self._mark) != 1:
            return self._encode_each(words)
        [delimiter_id], ids, ends = self._mark, array("I"), array("i")
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(word_list), _WORDS_PER_LINE):
            line = word_list[start : start + _WORDS_PER_LINE]
            [line_ids] = self._id_lists([f" {_DELIMITER} ".join([*line, ""])])
            # A word whose tokens include the delimiter id would be split in two, so fall back to per-word encoding.
            for word_ids in (
                _split_ids(delimiter_id, line_ids)
                if line_ids.count(delimiter_id) == len(line)
                else self._id_lists(line)
            ):
                ids.extend(word_ids)
                ends.append(len(ids))
        return _to_binary_array(np.asarray(ids, ID_TYPE), ends)

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            ids = self._id_lists(texts[start : start + _TEXTS_PER_CALL].to_pylist())
            chunks.append(
                _to_binary_array(
                    np.fromiter(chain.from_iterable(ids), ID_TYPE),
                    np.cumsum([*map(len, ids)]),
                )
            )
        return pa.concat_arrays(chunks)

    def _id_lists(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _split_ids(delimiter_id: int, ids: list[int]) -> Iterator[list[int]]:
    start = 0
    while start < len(ids):
        end = ids.index(delimiter_id, start)
        yield ids[start:end]
        start = end + 1


def _to_binary_array(ids: np.ndarray, ends: Sequence[int]) -> pa.BinaryArray:
    """Split ``ids`` at the offsets in ``ends`` into one binary value per sequence."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * ID_TYPE.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


# Worker processes are reused, so the cache persists across tasks.
_load_tokenizer = lru_cache(maxsize=1)(_CachedTokenizer)
