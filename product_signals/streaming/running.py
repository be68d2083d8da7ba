"""Run streaming queries so that they can be stopped and resumed at any point.

Late data is accepted no matter how late it arrives, so a watermark could never expire state. The streams therefore
avoid the state store: each micro-batch is merged with persisted tables, reading only the data it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from product_signals.functions.expressions import literal
from product_signals.sources.change_log import ChangeLog
from product_signals.sources.files import Folder
from product_signals.sources.sinks import (
    read_back,
    overwrite_partitions,
    write_in_place,
    write_snapshot,
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an ``interval``, the query processes all available files and stops, which suits scheduled jobs. With
    one, such as ``"5 minutes"``, it polls for new files until it is stopped.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    pace: TriggerConfig,
) -> None:
    """Call ``write_batch`` on each micro-batch. It writes to ``path`` and must be idempotent for a replayed last batch."""
    spark = stream.sparkSession
    checkpoint = f"{path}.checkpoint"
    if Folder(spark, path).is_folder() and not Folder(spark, checkpoint).is_folder():
        raise ValueError(
            f"{path} exists without {checkpoint}, so there is no telling which rows it already holds"
        )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A plain Parquet table that is upserted by a stream and can be read independently of it.

    Each batch is first added to a change log at ``<path>.changes``, with schema ``columns`` and merge function
    ``fold``. The table is then published by applying ``finish`` to the log's rows, so replaying a batch is idempotent.
    If the columns include ``month``, both the log and the table are partitioned by it, and a batch overwrites only the
    partitions that it wrote to the log.
    """

    path: str
    columns: Mapping[str, str]
    fold: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def follow(self, changes: DataFrame, pace: TriggerConfig) -> DataFrame:
        """Upsert a stream of changes into the table and return the stored table without the ``month`` column."""
        spark = changes.sparkSession
        partition_col = "month" if "month" in self.columns else None
        change_log = ChangeLog(
            spark, f"{self.path}.changes", self.columns, self.fold, partition_col
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            change_log.add(batch_id, batch_df)
            current_df = self.finish(change_log.read(batch_id + 1))
            if not partition_col:
                write_snapshot(current_df, self.path)
            elif changed_months := change_log.touched(batch_id):
                overwrite_partitions(
                    current_df.filter(
                        f"month IN ({', '.join(map(literal, changed_months))})"
                    ),
                    self.path,
                    partition_col,
                )

        for_each_batch(changes, upsert_batch, self.path, pace)
        empty_df = self.finish(change_log.read(0))
        return (
            read_back(empty_df, self.path)
            if Folder(spark, self.path).is_folder()
            else empty_df
        ).drop("month")


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch to its own ``batch_id`` partition and return the stored rows. A replay overwrites the partition."""
    return write_in_place(rows, f"{path}/batch_id={batch_id}")


def build_batch_date_filter(batch_df: DataFrame, date_col: str = "date") -> str:
    """Build a SQL predicate that restricts a table partitioned by ``month`` to the dates in a batch.

    The predicate's size is bounded by the number of calendar days, not the number of rows.
    """
    dates = {row[0] for row in batch_df.select(date_col).distinct().collect()} - {None}
    values_by_column = {"month": {day.replace(day=1) for day in dates}, date_col: dates}
    return " AND ".join(
        f"{name} IN ({', '.join(map(literal, values)) or 'NULL'})"
        for name, values in values_by_column.items()
    )
