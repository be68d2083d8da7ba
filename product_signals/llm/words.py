"""Vectorised tokenisation of text batches into flat arrays, and word n-gram hashing."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, with ASCII letters lowercased.

    ``starts`` and ``ends`` hold each word's byte offsets into ``data``. Text ``i`` spans bytes
    ``byte_bounds[i]:byte_bounds[i + 1]`` and words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, separators: str) -> TokenizedTexts:
        """Tokenise non-null texts on ``separators``, the body of an ASCII regex character class such as ``\\x20,``."""
        data, byte_bounds = flatten_strings(pc.ascii_lower(texts))
        in_word = ~byte_class_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        word_bytes = data.tobytes().translate(None, _bytes_in_class(separators))
        values = unflatten_strings(word_bytes, sizes_to_offsets(ends - starts))
        return cls(
            data,
            byte_bounds,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
            values,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(text_values, np.diff(self.bounds))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(words),
    )


def extend_hashes(hashes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    mixed = (hashes ^ next_words.astype(np.uint64, copy=False)) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 29


def byte_class_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    class_bytes = _bytes_in_class(characters)
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in class_bytes for byte in range(256))),
        bool,
    )


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string array."""
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying the data. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


@cache
def _bytes_in_class(characters: str) -> bytes:
    return b"".join(re.findall(f"[{characters}]".encode(), bytes(range(128))))
