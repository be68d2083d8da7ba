"""Archive old rows to keep the active history tables small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.features.retention import RetentionPolicy
from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.frames import stack_tables, union_all
from product_signals.operators.timeseries import DateLike
from product_signals.plans.inputs import load_tables_with_cutoff
from product_signals.sources.schemas import HISTORIES
from product_signals.sources.sinks import (
    read_back,
    check_path_not_input,
    write_in_place,
)
from product_signals.sources.staging import staged
from product_signals.sources.tables import table_path
from product_signals.sources.workspace import resolve_output_folder

STORES = ("active", "archive")


def archive_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Split each history table into active and archived rows, and return row counts for both.

    ``histories/active`` is a data directory that yields the same features as the full histories for builds on or after
    the cutoff, and ``histories/archive`` holds all other rows. All eighteen tables are replaced atomically, so every row
    is always in exactly one store. The source tables are not modified.
    """
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, HISTORIES, cutoff)
    histories_dir = (
        f"{resolve_output_folder(spark, data_dir, output_dir, 'archived')}/histories"
    )

    with staged(spark, histories_dir) as staging_dir:

        def split_and_write(table: str) -> None:
            check_path_not_input(tables[table], histories_dir)
            for store, df in zip(
                STORES, RetentionPolicy.of(table).split(tables[table], cutoff_date)
            ):
                write_in_place(df, table_path(f"{staging_dir}/{store}", table))

        map_concurrently(spark, split_and_write, HISTORIES)

    def read_store(store: str) -> DataFrame:
        stored_tables = {
            table: read_back(df, table_path(f"{histories_dir}/{store}", table))
            for table, df in tables.items()
        }
        return stack_tables(
            stored_tables,
            f"'{store}' AS store",
            "coalesce(product_id, 'unknown') AS product_id",
            "date",
        )

    return (
        union_all(map(read_store, STORES))
        .groupBy("table_name", "store", "product_id")
        .agg(
            *to_aliased_columns(
                row_count="count(*)", first_date="min(date)", last_date="max(date)"
            )
        )
    )
