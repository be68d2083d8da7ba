"""Reader and writer for a shard of token ids in the zstandard seekable format.

    frame per document | directory | seek table

Each document is an independent zstandard frame of little-endian ids. The directory and the seek table are skippable
frames, so any zstandard tool decompresses the file to the raw stream of ids. The seek table stores the compressed
size, uncompressed size and checksum of every frame. The directory stores the bytes per id, the number of leading
documents with a null ``doc_id``, and the remaining documents' ids in ascending order.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the seekable format. The directory uses the first skippable-frame magic number.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_DIRECTORY_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_DIRECTORY_HEADER = struct.Struct("<II")


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or corrupted."""


class ShardWriter:
    """Writes documents to an open file. They must be added in ascending ``doc_id`` order, nulls first."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_documents = self.n_tokens = self.n_bytes = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append one document."""
        uncompressed = token_ids.astype(self._id_type).tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        if doc_id is not None:
            self.doc_ids.append(doc_id)
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Append the directory and the seek table."""
        header = _DIRECTORY_HEADER.pack(
            self._id_type.itemsize, self.n_documents - len(self.doc_ids)
        )
        self._add_frame(
            _pack_skippable_frame(
                _DIRECTORY_MAGIC, header + np.array(self.doc_ids, "<i8").tobytes()
            ),
            b"",
        )
        footer = _FOOTER.pack(self.n_documents + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._file.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )
        self.n_bytes += len(frame)


class ShardReader:
    """Random-access document reader for an open, seekable file. Initialization reads only the trailing metadata."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.seek(0, os.SEEK_END) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._bytes(footer_start, _FOOTER.size))
        if magic != _FOOTER_MAGIC or flags != _CHECKSUM_FLAG or not n_frames:
            raise CorruptShardError("the file does not end in a seek table")
        table_start = footer_start - n_frames * _ENTRY.size
        entries = np.frombuffer(
            self._bytes(table_start, n_frames * _ENTRY.size), "<u4"
        ).reshape(-1, 3)
        self._sizes, uncompressed_sizes, self._checksums = entries.astype(np.int64).T
        self._starts = np.cumsum(self._sizes) - self._sizes
        if self._sizes.sum() != table_start - _FRAME_HEADER.size:
            raise CorruptShardError(
                "the seek table does not match the length of the file"
            )

        directory = self._frame(n_frames - 1)[_FRAME_HEADER.size :]
        id_bytes, self._unnamed = _DIRECTORY_HEADER.unpack_from(directory)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._doc_ids = np.frombuffer(directory, "<i8", offset=_DIRECTORY_HEADER.size)
        self.token_counts = uncompressed_sizes[:-1] // id_bytes

    def __len__(self) -> int:
        return len(self.token_counts)

    def doc_id(self, index: int) -> int | None:
        """Return the id of the document at ``index``."""
        return (
            None if index < self._unnamed else int(self._doc_ids[index - self._unnamed])
        )

    def find(self, doc_ids: Iterable[int]) -> list[int]:
        """Return the indices of all documents whose id is in ``doc_ids``."""
        return (
            np.flatnonzero(np.isin(self._doc_ids, list(doc_ids))) + self._unnamed
        ).tolist()

    def read(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``, reading and decompressing only its frame."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"frame {index} cannot be decompressed") from error
        if _checksum(uncompressed) != self._checksums[index]:
            raise CorruptShardError(f"frame {index} does not match its checksum")
        return np.frombuffer(uncompressed, self._id_type)

    def _frame(self, index: int) -> bytes:
        return self._bytes(int(self._starts[index]), int(self._sizes[index]))

    def _bytes(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptShardError("the file is too short")
        self._file.seek(offset)
        return self._file.read(length)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
