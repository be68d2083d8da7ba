"""Write a corpus as token ids in seekable zstandard shards, and read it back in full or by document id.

A folder contains ``shards/*.zst`` (see ``shard_format``) and a Parquet ``manifest`` with one row per file. Every task
attempt writes uniquely named files, and only files from successful attempts are listed in the manifest. Readers use
the manifest, so executor loss or speculative execution never exposes partial or duplicate files.
"""

from __future__ import annotations

import io
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from product_signals.llm.documents import (
    TEXT_SQL,
    select_texts,
    add_exclusive_prefix_sum,
)
from product_signals.llm.shard_format import ShardReader, ShardWriter
from product_signals.llm.tokens import ID_TYPE, Encoder
from product_signals.llm.workers import SLICE_BYTES, map_batches, iter_text_slices
from product_signals.sources.files import Folder
from product_signals.sources.sinks import write_in_place
from product_signals.sources.workspace import materialize

SHARD_BYTES = 256 << 20

_BUFFER_BYTES = 1 << 20
_MANIFEST_SCHEMA = "file string, position long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"


def write_token_shards(
    docs: DataFrame, folder: str, encoder: Encoder, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write every row's token ids in ascending ``doc_id`` order and return the manifest.

    The folder must be on Arrow-compatible storage shared by the executors, and must not contain a completed corpus.
    A null or empty text is stored as just the end id. Rows with a null id come first, and rows with duplicate ids are
    all stored, ordered by text hash. Other columns are ignored, and empty input produces no shard files.
    """
    target = Folder(docs.sparkSession, str(folder))
    if target.has("manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds token shards")
    shards_uri = _shards_uri(target)
    id_bytes = 2 if encoder.largest_id() < 1 << 16 else 4

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in iter_text_slices(batches):
            columns = batch["position"], batch["doc_id"], encoder.encode(batch["text"])
            yield from zip(*(column.to_pylist() for column in columns))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        fs, path = FileSystem.from_uri(shards_uri)
        documents = encode_documents(batches)
        for first_document in documents:
            fs.create_dir(path)
            position = first_document[0]
            file_name = f"{position:016x}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                shard = ShardWriter(file, id_bytes)
                for _, doc_id, token_ids in chain([first_document], documents):
                    shard.add(doc_id, np.frombuffer(token_ids, ID_TYPE))
                    if shard.n_bytes >= shard_bytes:
                        break
                shard.finish()
            id_range = min(shard.doc_ids, default=None), max(
                shard.doc_ids, default=None
            )
            yield [
                [value]
                for value in (
                    file_name,
                    position,
                    *id_range,
                    shard.n_documents,
                    shard.n_tokens,
                )
            ]

    sort_columns = "doc_id", "variant"
    sorted_df = (
        select_texts(docs, f"xxhash64({TEXT_SQL}) AS variant")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    indexed_df = sorted_df.selectExpr("*", "monotonically_increasing_id() AS position")
    files = materialize(map_batches(indexed_df, write_files, _MANIFEST_SCHEMA))
    manifest = add_exclusive_prefix_sum(files, ["position"], "n_tokens", "start").drop(
        "position"
    )
    return write_in_place(manifest, f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``, as ``doc_id``, ``start``, ``n_tokens`` and binary ``ids``.

    ``start`` is the document's token offset in the corpus. Only the requested frames are decompressed, files are
    pruned by id range, and a checksum mismatch fails the job.
    """
    shards_uri = _shards_uri(Folder(spark, str(folder)))
    requested_ids = None if doc_ids is None else sorted(set(doc_ids))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        fs, path = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            candidate_ids = requested_ids and _ids_in_range(
                requested_ids, entry["first_doc_id"], entry["last_doc_id"]
            )
            if candidate_ids == []:
                continue
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                shard = ShardReader(
                    file if candidate_ids else io.BufferedReader(file, _BUFFER_BYTES)
                )
                yield from _read_document_batches(
                    shard,
                    shard.find(candidate_ids) if candidate_ids else range(len(shard)),
                    entry["start"],
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        num_partitions, "file"
    )
    return map_batches(
        manifest, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _shards_uri(folder: Folder) -> str:
    """Return the percent-encoded shards URI. Hadoop leaves characters such as spaces unescaped; Arrow needs them escaped."""
    return quote(f"{folder.uri()}/shards", safe=":/@")


def _ids_in_range(
    doc_ids: list[int], min_id: int | None, max_id: int | None
) -> list[int]:
    return (
        []
        if min_id is None
        else doc_ids[bisect_left(doc_ids, min_id) : bisect_right(doc_ids, max_id)]
    )


def _read_document_batches(
    shard: ShardReader, indices: Sequence[int], token_offset: int
) -> Iterator[Sequence]:
    """Yield the documents at ``indices`` in batches of bounded size."""
    counts = shard.token_counts
    starts = token_offset + np.cumsum(counts) - counts
    indices = np.array(indices, np.int64)
    batch_ids = np.cumsum(counts[indices]) * ID_TYPE.itemsize // SLICE_BYTES
    for batch_indices in np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        token_ids = [
            shard.read(index).astype(ID_TYPE).tobytes() for index in batch_indices
        ]
        yield [shard.doc_id(index) for index in batch_indices], starts[
            batch_indices
        ], counts[batch_indices], token_ids
