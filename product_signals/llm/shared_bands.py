"""Find LSH bands shared by multiple texts without exploding every band into a row.

A text has hundreds of bands, nearly all unique to it. Bands are shuffled as packed arrays, one row per band bucket and
text slice, and only the shared ones are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from product_signals.llm.anchored_walks import compute_anchored_bands
from product_signals.llm.edit_embedding import EmbeddingConfig
from product_signals.llm.words import extend_hashes
from product_signals.llm.workers import (
    SLICE_BYTES,
    map_batches,
    slice_bounds,
    iter_text_slices,
)

# One bucket is allocated per this many texts, which gives about a million bands per bucket.
TEXTS_PER_BUCKET = 4096

# Walks are vectorized across texts, so texts are processed in large slices.
_WALK_BATCH_BYTES = 40 << 20
# A band with more members than this within one slice is hot, which is flagged in the lowest bit of the packed band.
_HOT_BAND_SIZE = 16


def find_shared_bands(
    texts: DataFrame,
    embedding: EmbeddingConfig,
    texts_per_bucket: int = TEXTS_PER_BUCKET,
) -> DataFrame:
    """Return a ``band``, ``node`` row for each member of a band shared by several ``text``s of a materialized table.

    Bands with identical members are deduplicated unless they are hot. Hot bands are salted across all buckets. Each
    slice leaves one member unsalted, so members from slices where the band is not hot are still detected as shared.
    """
    num_buckets = 1 + texts.count() // texts_per_bucket

    def pack_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches, _WALK_BATCH_BYTES):
            bands, text_indices = _compute_band_hashes(batch["text"], embedding)
            yield _pack_by_bucket(
                bands,
                batch["node"].to_numpy().view(np.uint64)[text_indices],
                num_buckets,
            )

    def unpack_shared_bands(bucket: pa.Table) -> pa.Table:
        arrays = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.uint64)
            for name in ("bands", "nodes")
        )
        return pa.table(
            [values.view(np.int64) for values in _find_shared_band_members(*arrays)],
            ["band", "node"],
        )

    packed = map_batches(
        texts.select("node", "text"),
        pack_bands,
        "bucket long, bands binary, nodes binary",
    )
    return (
        packed.groupBy("bucket")
        .applyInArrow(unpack_shared_bands, "band long, node long")
        .distinct()
    )


def _compute_band_hashes(
    texts: pa.Array, embedding: EmbeddingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band hashes of the full-text and anchored walks, and the text index of each hash."""
    samples = embedding.fingerprints(texts).reshape(
        len(texts), -1, embedding.band_samples
    )
    full_text_bands = np.arange(1, samples.shape[1] + 1, dtype=np.uint64) << 8
    for sample_index in range(embedding.band_samples):
        full_text_bands = extend_hashes(full_text_bands, samples[:, :, sample_index])
    anchored_bands = pa.concat_arrays(
        [
            compute_anchored_bands(texts[start:stop])
            for start, stop in slice_bounds(texts, SLICE_BYTES)
        ]
    )
    text_indices = (
        np.repeat(np.arange(len(texts)), samples.shape[1]),
        anchored_bands.value_parent_indices().to_numpy(),
    )
    return np.concatenate(
        [full_text_bands.ravel(), anchored_bands.flatten().to_numpy().view(np.uint64)]
    ), np.concatenate(text_indices)


def _pack_by_bucket(bands: np.ndarray, nodes: np.ndarray, num_buckets: int) -> Sequence:
    bands = bands >> 1
    is_hot = _occurs_more_than(_HOT_BAND_SIZE, bands)
    bucket_keys = bands.copy()
    salted_indices = np.delete(
        np.flatnonzero(is_hot), np.unique(bands[is_hot], return_index=True)[1]
    )
    bucket_keys[salted_indices] = extend_hashes(
        bands[salted_indices], nodes[salted_indices]
    )
    bucket_keys = (bucket_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    # A stable sort keeps repeated node ids adjacent, so they compress well.
    order = np.argsort(bucket_keys, kind="stable")
    bucket_ids, offsets = np.unique(bucket_keys[order], return_index=True)
    columns = (
        [chunk.tobytes() for chunk in np.split(values[order], offsets[1:])]
        for values in (bands << 1 | is_hot, nodes)
    )
    return bucket_ids.astype(np.int64), *columns


def _find_shared_band_members(
    flagged_bands: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members of a bucket's shared bands. Bands that are not hot are re-keyed by a hash of their members."""
    is_shared = (flagged_bands & 1 == 1) | _occurs_more_than(1, flagged_bands >> 1)
    flagged_bands = flagged_bands[is_shared]
    nodes = nodes[is_shared]
    bands, band_indices = np.unique(flagged_bands >> 1, return_inverse=True)
    band_keys = np.zeros_like(bands)
    np.add.at(
        band_keys,
        band_indices,
        extend_hashes(extend_hashes(~nodes, np.uint64(0)), nodes),
    )
    hot_indices = band_indices[flagged_bands & 1 == 1]
    band_keys[hot_indices] = bands[hot_indices]
    return band_keys[band_indices], nodes


def _occurs_more_than(threshold: int, values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    frequent_values = sorted_values[threshold:][
        sorted_values[threshold:] == sorted_values[:-threshold]
    ]
    return pc.is_in(values, pa.array(frequent_values)).to_numpy(zero_copy_only=False)
