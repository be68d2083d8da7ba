"""Compact old history into each product's last known state, so that daily builds avoid full table scans.

Costs, fees, CPC, audits, competition and review deltas have an unbounded lookback, so a regular build scans those
tables in full. An opening state is a snapshot of the few rows needed from on or before a horizon date. A build then
reads the snapshot, the rows after the horizon, and older rows from new files only, so late-arriving data is included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.features.retention import RetentionPolicy
from product_signals.functions.expressions import literal
from product_signals.operators.frames import union_all
from product_signals.operators.timeseries import as_date, point_in_time
from product_signals.sources.arrivals import ListedTable
from product_signals.sources.files import Folder
from product_signals.sources.schemas import HISTORIES
from product_signals.sources.sinks import read_back, write_in_place, write_once
from product_signals.sources.staging import staged
from product_signals.sources.tables import read_table, table_path

# The horizon marker and file manifest are stored in the state directory, so they are replaced together with its data.
# Parquet readers ignore them. The manifest path includes the retention depth, so changing it forces a full rebuild.
_HORIZON = "_HORIZON_"
_SOURCE_FILES = "_depth_{}/source_files"


def load_histories_from_state(
    spark: SparkSession, data_dir: str, state_dir: str, cutoff: dt.date | None
) -> dict[str, DataFrame]:
    """Load compacted history tables that yield the same features as the full tables, at or after ``cutoff``.

    Also advances the opening states in ``state_dir`` to the cutoff. A state is rebuilt if a source file was modified
    or deleted. A state that is already past the cutoff is left unchanged, and its source table is read in full.
    """

    def load_history(table: str) -> DataFrame:
        if cutoff is None or not RetentionPolicy.of(table).depth:
            return read_table(spark, data_dir, table)
        return _advance_state(
            ListedTable(spark, data_dir, table),
            Folder(spark, table_path(state_dir, table)),
            cutoff,
        )

    return dict(zip(HISTORIES, map_concurrently(spark, load_history, HISTORIES)))


def _advance_state(source: ListedTable, state: Folder, cutoff: dt.date) -> DataFrame:
    spark = source.rows.sparkSession
    retention = RetentionPolicy.of(source.name)
    horizon = retention.horizon(cutoff)
    manifest_subpath = _SOURCE_FILES.format(retention.depth)
    stored_horizon = next(
        (as_date(name.removeprefix(_HORIZON)) for name in state.names(f"{_HORIZON}*")),
        None,
    )
    if stored_horizon and stored_horizon > horizon:
        return source.rows

    def read_state_and_rows_after(day: dt.date) -> list[DataFrame]:
        return [
            read_back(source.rows, state.path),
            source.rows.filter(f"date > {literal(day)}"),
        ]

    history_df = source.rows
    new_rows_df = source.rows_since(f"{state.path}/{manifest_subpath}")
    if new_rows_df is not None:
        history_df = union_all(
            [
                *read_state_and_rows_after(stored_horizon),
                point_in_time(new_rows_df, stored_horizon),
            ]
        )
    with staged(spark, state.path) as staging_path:
        write_in_place(retention.opening_rows(history_df, cutoff), staging_path)
        write_once(source.files, f"{staging_path}/{manifest_subpath}")
        Folder(spark, staging_path).mark(f"{_HORIZON}{horizon}")
    return union_all(read_state_and_rows_after(horizon))
