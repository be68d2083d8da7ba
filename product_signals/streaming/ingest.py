"""Streaming ingestion of the connector feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.functions.expressions import to_aliased_columns, to_utc_date
from product_signals.operators.frames import union_all
from product_signals.sources.change_log import ChangeLog
from product_signals.sources.feed import QUARANTINE, check_records, store_routed
from product_signals.sources.schemas import FEED, FEED_TARGETS
from product_signals.sources.sinks import write_in_place
from product_signals.sources.tables import read_or_empty, stream_table, table_path
from product_signals.sources.workspace import resolve_output_folder, scratch_folder
from product_signals.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    build_batch_date_filter,
)

_RECEIVED_DAY_EXPR = f"{to_utc_date('received_at')} AS day"


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route each record exactly once to its typed table or the quarantine, and return the stored record counts.

    A redelivered record is an exact copy with the original timestamp, so each batch is deduplicated only against stored
    IDs for the dates it covers. Each batch adds one ``batch_id`` partition to every table, which a replay overwrites.
    """
    output_path = resolve_output_folder(spark, data_dir, output_dir, "stream")
    state_schema = {"record_id": "bigint", "day": "date", "month": "date"}
    dedup_state = ChangeLog(
        spark, f"{output_path}/{FEED}", state_schema, partition_by="month"
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_df = dedup_state.read(batch_id).filter(
            build_batch_date_filter(batch_df.selectExpr(_RECEIVED_DAY_EXPR), "day")
        )
        new_records_df = batch_df.distinct().join(seen_ids_df, "record_id", "left_anti")
        with scratch_folder(spark) as scratch_path:
            checked_df = write_in_place(
                check_records(new_records_df), scratch_path, partition_by="route"
            )
            store_routed(checked_df, output_path, f"batch_id={batch_id}")
            dedup_state.add(
                batch_id,
                checked_df.selectExpr(
                    "record_id", _RECEIVED_DAY_EXPR, "trunc(day, 'month') AS month"
                ),
            )

    for_each_batch(
        stream_table(spark, data_dir, FEED, pace.max_files_per_batch),
        ingest_batch,
        dedup_state.path,
        pace,
    )
    return _count_stored_records(spark, output_path)


def _count_stored_records(spark: SparkSession, output_dir: str) -> DataFrame:
    def read_output_table(table: str, **schema: str) -> DataFrame:
        return read_or_empty(spark, table_path(output_dir, table), schema)

    valid_dfs = (
        read_output_table(table, record_id="bigint").selectExpr(
            f"'{table}' AS target", "'valid' AS status"
        )
        for table in FEED_TARGETS
    )
    quarantined_df = read_output_table(
        QUARANTINE, target_table="string", status="string"
    ).selectExpr(
        "IF(status = 'unknown_table', 'unknown', target_table) AS target", "status"
    )
    return (
        union_all([*valid_dfs, quarantined_df])
        .groupBy("target", "status")
        .agg(*to_aliased_columns(record_count="count(*)"))
    )
