"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.bin_search import pack_best_fit_decreasing, improve_by_swaps
from product_signals.llm.documents import get_unused_column_name
from product_signals.llm.tokens import ID_TYPE
from product_signals.llm.workers import ship_package
from product_signals.sources.workspace import materialize

SEQUENCE_TOKENS = 4096
# Approximate number of pieces packed per task.
PIECES_PER_GROUP = 20_000


def split_into_pieces(tokens: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split the output of ``tokenize`` into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A document that fits yields a single piece. Rows
    with null or empty ``ids`` are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    bytes_per_token = ID_TYPE.itemsize
    starts_sql = f"posexplode(sequence(0L, length(ids) div {bytes_per_token} - 1, {capacity}L)) AS (piece, start)"
    return (
        tokens.filter("length(ids) > 0")
        .selectExpr("doc_id", "ids", starts_sql)
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"least(length(ids) div {bytes_per_token} - start, {capacity}L) AS length",
            f"substring(ids, start * {bytes_per_token} + 1, {capacity * bytes_per_token}) AS ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows by ``length`` into few sequences, assigning each row a ``sequence_id`` and an ``offset``.

    Pieces are hash-partitioned into groups of about ``pieces_per_group`` with similar length distributions, and each
    group is packed by ``bin_search``. Underfilled sequences are then repartitioned into fewer groups and repacked
    until one group remains. Token data is never sent to the packer. Offsets are contiguous and start at 0.

    Duplicate rows are packed as separate pieces. Rows with a null or zero length take no space and get a null sequence
    and offset; a length above ``capacity`` raises ``ValueError``. Other columns pass through, but an existing
    ``sequence_id`` or ``offset`` is replaced. Empty input returns an empty DataFrame.
    """
    key_col = get_unused_column_name(pieces, "key")
    # Materialize so that the generated keys stay stable across task retries.
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    piece_count, max_length = keyed.selectExpr(
        "count(*)", "coalesce(max(length), 0)"
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    ship_package(pieces.sparkSession)
    singleton_sequences = keyed.filter("length > 0").selectExpr(
        f"{key_col} AS key", "bigint(length) AS length", f"{key_col} AS sequence_id"
    )
    assignments = _repack_sequences(
        singleton_sequences, piece_count, capacity, pieces_per_group
    ).selectExpr(f"key AS {key_col}", "sequence_id", "offset")
    return keyed.join(assignments, key_col, "left").drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated binary ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks and position ids reset.
    """
    pieces = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return pieces.agg(
        *to_aliased_columns(
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
        )
    ).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _repack_sequences(
    pieces: DataFrame, piece_count: int, capacity: int, pieces_per_group: int
) -> DataFrame:
    """Partition whole sequences into groups and repack them recursively.

    At most half of the pieces carry over to the next pass, so the total cost is at most twice that of the first.
    """
    num_groups = max(1, math.ceil(piece_count / pieces_per_group))
    grouped = pieces.groupBy(
        *to_aliased_columns(
            group=f"pmod(xxhash64(sequence_id, {num_groups}), {num_groups})"
        )
    )
    schema = "key long, length long, sequence_id long, offset long, goes_on boolean"
    packed = grouped.applyInArrow(
        lambda group: _pack_group(group.sort_by("key"), capacity), schema
    )
    if num_groups == 1:
        return packed
    packed = materialize(packed)
    underfilled = packed.filter("goes_on")
    return packed.filter("NOT goes_on").union(
        _repack_sequences(underfilled, underfilled.count(), capacity, pieces_per_group)
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Repack a group without increasing its sequence count. Each sequence's id is the key of its first piece."""
    lengths = group["length"].to_pylist()
    rows_by_length = defaultdict(list)
    existing_bins = defaultdict(list)
    for row, (length, sequence_id) in enumerate(
        zip(lengths, group["sequence_id"].to_pylist())
    ):
        rows_by_length[length].append(row)
        existing_bins[sequence_id].append(length)
    initial_bins = min(
        pack_best_fit_decreasing(lengths, capacity),
        list(existing_bins.values()),
        key=len,
    )
    first_rows, offsets, needs_repack = (
        np.zeros(len(lengths), dtype) for dtype in (np.int64, np.int64, bool)
    )
    assigned_count = 0
    for bin_lengths in sorted(improve_by_swaps(initial_bins, capacity), key=sum):
        rows = [rows_by_length[length].pop() for length in bin_lengths]
        assigned_count += len(rows)
        first_rows[rows], offsets[rows] = rows[0], np.cumsum(bin_lengths) - bin_lengths
        needs_repack[rows] = sum(bin_lengths) < capacity and 2 * assigned_count <= len(
            lengths
        )
    assignments = {
        "sequence_id": group["key"].take(first_rows),
        "offset": offsets,
        "goes_on": needs_repack,
    }
    return pa.table({"key": group["key"], "length": group["length"], **assignments})
