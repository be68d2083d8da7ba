"""Streaming jobs for ad spend estimates and cost-per-click (CPC) alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.economics import ECONOMICS_INPUTS, compute_max_safe_bids
from product_signals.functions.expressions import TOLERANCE, literal
from product_signals.operators.frames import nullify_non_finite
from product_signals.operators.joins import (
    find_hot_keys,
    salted_join,
    key_slot_expr,
    task_count,
)
from product_signals.operators.timeseries import PRODUCT_KEYWORD_KEY, drop_null_keys
from product_signals.plans.inputs import load_tables_with_cutoff
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.change_log import ChangeLog
from product_signals.sources.schemas import PPC, SEARCH
from product_signals.sources.sinks import write_once
from product_signals.sources.tables import read_or_empty, stream_table, table_path
from product_signals.sources.workspace import resolve_output_folder
from product_signals.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    for_each_batch,
    build_batch_date_filter,
)

_KEYWORD_DAY_SCHEMA = {"product_id": "string", "keyword": "string", "date": "date"}
_MONTH_EXPR = "trunc(date, 'month') AS month"
_SPEND_SCHEMA = {
    **_KEYWORD_DAY_SCHEMA,
    "search_volume": "bigint",
    "cpc_p70": "double",
    "est_spend": "double",
}
_JOIN_INPUT_SCHEMA = {
    **_KEYWORD_DAY_SCHEMA,
    "search_volume": "bigint",
    "cpc_p70": "double",
    "click_share": "double",
    "is_search": "boolean",
    "batch_id": "bigint",
    "month": "date",
}


def stream_search_cpc_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join search volumes to CPC estimates on product, keyword and date, and write the estimated ad spend.

    Either side of the join may arrive arbitrarily late. Both sides are stored as state partitioned by month, and each
    micro-batch joins only its own rows against the state for the dates it covers.
    """
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "stream"), "ad_spend"
    )
    join_state = ChangeLog(
        spark, f"{path}.sides", _JOIN_INPUT_SCHEMA, partition_by="month"
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_state.add(
            batch_id, batch_df.selectExpr("*", f"{batch_id}L AS batch_id", _MONTH_EXPR)
        )
        state_df = join_state.read(batch_id + 1).filter(
            build_batch_date_filter(batch_df)
        )
        append_batch(_join_new_rows(state_df, batch_id), path, batch_id)

    search_df, ppc_df = (
        _stream_keyword_table(spark, data_dir, table, pace).selectExpr(
            "*", f"{table == SEARCH} AS is_search"
        )
        for table in (SEARCH, PPC)
    )
    for_each_batch(
        search_df.unionByName(ppc_df, allowMissingColumns=True), join_batch, path, pace
    )
    return read_or_empty(spark, path, _SPEND_SCHEMA).select(*_SPEND_SCHEMA)


def stream_cpc_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one alert per product, keyword and date whose CPC exceeds the product's maximum safe bid.

    The bids are written by the first run and reused by later runs, so a restart applies the same thresholds.
    """
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "stream"), "cpc_alerts"
    )
    tables, cutoff = load_tables_with_cutoff(
        spark, data_dir, ECONOMICS_INPUTS.tables, None
    )
    bids_df = write_once(
        compute_max_safe_bids(tables, cutoff, settings.advertising), f"{path}.bids"
    )
    hot_keys = find_hot_keys(tables[PPC], "product_id")
    alert_log = ChangeLog(
        spark,
        f"{path}.raised",
        {**_KEYWORD_DAY_SCHEMA, "month": "date"},
        partition_by="month",
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = (
            salted_join(batch_df, bids_df, ["product_id"], hot_keys, "keyword, date")
            .filter(f"cpc_p70 > 0 AND cpc_p70 - max_cpc > {literal(TOLERANCE)}")
            .select(*_KEYWORD_DAY_SCHEMA, "max_cpc")
            .distinct()
            .join(
                alert_log.read(batch_id).filter(build_batch_date_filter(batch_df)),
                list(_KEYWORD_DAY_SCHEMA),
                "left_anti",
            )
        )
        alert_log.add(
            batch_id,
            append_batch(alerts_df, path, batch_id).selectExpr("*", _MONTH_EXPR),
        )

    for_each_batch(
        _stream_keyword_table(spark, data_dir, PPC, pace), write_alerts, path, pace
    )
    return read_or_empty(
        spark, path, {**_KEYWORD_DAY_SCHEMA, "max_cpc": "double"}
    ).drop("batch_id")


def _stream_keyword_table(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerConfig
) -> DataFrame:
    return nullify_non_finite(
        drop_null_keys(
            stream_table(spark, data_dir, table, pace.max_files_per_batch),
            PRODUCT_KEYWORD_KEY,
        )
    )


def _join_new_rows(state_df: DataFrame, batch_id: int) -> DataFrame:
    """Join search and PPC rows where at least one side is from this batch, sizing tasks to sort without spilling.

    Search rows with a hot key are salted across tasks by their position in the stored files, which is stable across
    task retries.
    """
    row_count = state_df.count()
    slotted_df = state_df.selectExpr(
        "*",
        f"{key_slot_expr(_KEYWORD_DAY_SCHEMA, row_count)} AS slot",
        f"batch_id = {batch_id} AS new",
    )
    search_df = slotted_df.filter("is_search")
    ppc_df = slotted_df.filter("NOT is_search")
    hot_keys = find_hot_keys(search_df, "slot")
    num_tasks = task_count(state_df.sparkSession, row_count)
    join_keys = (
        ["slot", *_KEYWORD_DAY_SCHEMA] if hot_keys else list(_KEYWORD_DAY_SCHEMA)
    )

    def join_search_to_ppc(
        search_subset_df: DataFrame, ppc_subset_df: DataFrame
    ) -> DataFrame:
        volumes_df = search_subset_df.select(*join_keys, "search_volume")
        costs_df = ppc_subset_df.select(*join_keys, "cpc_p70", "click_share")
        return salted_join(
            volumes_df,
            costs_df,
            join_keys,
            hot_keys,
            "monotonically_increasing_id()",
            tasks=num_tasks,
        )

    joined_df = join_search_to_ppc(search_df.filter("new"), ppc_df)
    if batch_id:
        joined_df = joined_df.unionByName(
            join_search_to_ppc(search_df.filter("NOT new"), ppc_df.filter("new"))
        )
    return joined_df.selectExpr(
        "*", "search_volume * click_share * cpc_p70 AS est_spend"
    ).select(*_SPEND_SCHEMA)
