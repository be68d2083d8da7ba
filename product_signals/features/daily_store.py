"""Store each signal as daily aggregates bucketed by product, so that feature builds need no shuffle.

Bucketing raw rows would cause skew: a best seller could put a third of a table in one bucket. Daily aggregates are
bounded at one row per product and day. The shuffle happens once, on ingestion, and only for the affected months.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from product_signals.concurrency import map_concurrently
from product_signals.features.table import combine_feature_families
from product_signals.functions.expressions import literal
from product_signals.operators.timeseries import date_span, drop_null_keys
from product_signals.operators.trailing import Signal
from product_signals.sources.arrivals import ListedTable
from product_signals.sources.buckets import BucketedTable
from product_signals.sources.sinks import mark_finished, write_in_place
from product_signals.sources.tables import table_path

_SOURCE_FILES = "_source/files"


def refresh_daily_signals(
    spark: SparkSession, data_dir: str, store_dir: str, num_buckets: int
) -> dict[Signal, DataFrame]:
    """Incrementally refresh the tables in ``store_dir`` from ``data_dir`` and return each signal's daily aggregates.

    New files trigger an overwrite of all months from their earliest row onward. A table is fully rebuilt if a source
    file was modified or deleted. The source file manifest is written last, so the next run retries an interrupted update.
    """
    if num_buckets < 1:
        raise ValueError(f"a table needs at least one bucket, got {num_buckets}")

    def refresh_signal(signal: Signal) -> DataFrame:
        source = ListedTable(spark, data_dir, signal.table)
        daily_df = signal.by_day(signal.rows(source.rows))
        table = BucketedTable(
            spark,
            table_path(store_dir, _get_table_name(signal, num_buckets)),
            daily_df.schema,
            num_buckets,
        )
        manifest_path = f"{table.path}/{_SOURCE_FILES}"
        new_rows_df = source.rows_since(manifest_path)
        if new_rows_df is None:
            table.replace_all(daily_df)
        elif earliest_date := date_span(drop_null_keys(new_rows_df))[0]:
            table.replace_months(
                daily_df.filter(f"date >= {literal(earliest_date.replace(day=1))}")
            )
        else:
            return table.read()
        write_in_place(source.files, manifest_path)
        mark_finished(spark, manifest_path)
        return table.read()

    signals = list(
        dict.fromkeys(
            measure.signal for measure in combine_feature_families().measures.values()
        )
    )
    return dict(zip(signals, map_concurrently(spark, refresh_signal, signals)))


def _get_table_name(signal: Signal, num_buckets: int) -> str:
    """Return a table name with a hash of the signal definition and bucket count, so incompatible data is never read."""
    definition = repr((signal.values, signal.daily, num_buckets))
    return f"{signal.table}_{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
