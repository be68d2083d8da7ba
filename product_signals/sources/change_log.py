"""Merge-on-read tables for streaming updates, where write cost scales with the size of each batch's changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from product_signals.operators.frames import union_all
from product_signals.sources.files import Folder
from product_signals.sources.sinks import rebalance_for_write, write_in_place
from product_signals.sources.tables import read_or_empty

# Number of parts in one size tier that are compacted into a single part of the next tier.
PARTS_PER_FOLD = 8

_MARKER_PREFIX = "_BATCHES_"


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as Parquet folders of changes (parts), which ``fold`` merges into the current rows on read.

    Each batch writes one part. Compaction is size-tiered: every 8th batch merges the previous 7 into its own part,
    every 64th the previous 63, and so on. Each row is therefore rewritten only a few times, and a read opens few
    folders. Later batches reuse the folders of compacted parts. The output folder depends only on the batch ID, so
    writes are idempotent: a replayed batch overwrites its own output and nothing is double counted.

    ``columns`` maps names to types. ``fold`` must give the same result however its input was previously merged.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    partition_by: str | None = None

    def add(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch's changes. Batch IDs must be consecutive, starting from 0."""
        if batch_id and not Folder(self.spark, self.path).has(
            f"*/{_MARKER_PREFIX}{batch_id}"
        ):
            raise ValueError(
                f"{self.path} lacks the batches before number {batch_id}; start again in a new folder"
            )
        *retained_parts, target_part = _folders_for_batch_count(batch_id + 1)
        dfs_to_compact = [
            self._read_part(part)
            for part in _folders_for_batch_count(batch_id)
            if part not in retained_parts
        ]
        merged_df = self.fold(
            union_all([changes_df.select(*self.columns), *dfs_to_compact])
        )
        if self.partition_by:
            merged_df = rebalance_for_write(merged_df, self.partition_by)
        write_in_place(merged_df, f"{self.path}/{target_part}", self.partition_by)
        Folder(self.spark, f"{self.path}/{target_part}").mark(
            f"{_MARKER_PREFIX}{batch_id + 1}"
        )

    def read(self, batch_count: int | None = None) -> DataFrame:
        """Read the table as of the first ``batch_count`` batches, which must be all stored ones or all but the last."""
        if batch_count is None:
            markers = Folder(self.spark, self.path).names(f"*/{_MARKER_PREFIX}*")
            batch_count = max(
                (int(name.removeprefix(_MARKER_PREFIX)) for name in markers), default=0
            )
        part_dfs = [
            self._read_part(part)
            for part in _folders_for_batch_count(batch_count) or ["none"]
        ]
        return part_dfs[0] if len(part_dfs) == 1 else self.fold(union_all(part_dfs))

    def touched(self, batch_id: int) -> list[str]:
        """Return the partition values, as strings, in the folder that a batch has just written."""
        batch_folder = Folder(
            self.spark, f"{self.path}/{_folders_for_batch_count(batch_id + 1)[-1]}"
        )
        prefix = f"{self.partition_by}="
        return [name.removeprefix(prefix) for name in batch_folder.names(f"{prefix}*")]

    def _read_part(self, part: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{part}", self.columns).select(
            *self.columns
        )


def _folders_for_batch_count(batch_count: int) -> list[str]:
    """Return the names of the folders that hold ``batch_count`` batches, oldest first.

    Each digit of the count in base ``PARTS_PER_FOLD`` gives the number of parts in that size tier.
    """
    parts, part_size = [], 1
    while batch_count:
        batch_count, part_count = divmod(batch_count, PARTS_PER_FOLD)
        parts[:0] = (f"batches-{part_size}-{index}" for index in range(part_count))
        part_size *= PARTS_PER_FOLD
    return parts
