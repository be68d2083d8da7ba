"""Running totals of searches and mentions. Each micro-batch is aggregated, then merged into the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.demand import TRACKING_DAYS, TREND_MOMENTUM
from product_signals.features.social import SOCIAL_SIGNAL
from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.operators.timeseries import (
    drop_null_keys,
    latest_date,
    trailing_window,
)
from product_signals.operators.trailing import PRODUCT_DAY_KEY
from product_signals.sources.change_log import ChangeLog
from product_signals.sources.files import Folder
from product_signals.sources.schemas import SEARCH, SOCIAL
from product_signals.sources.sinks import write_snapshot
from product_signals.sources.tables import stream_table, table_path
from product_signals.sources.workspace import resolve_output_folder
from product_signals.streaming.running import (
    AVAILABLE_NOW,
    StreamingUpsertTable,
    TriggerConfig,
    for_each_batch,
)

SLIDING_WINDOW_DAYS = 7

_DAILY_SEARCH_SCHEMA = {
    "product_id": "string",
    "date": "date",
    "search_volume": "bigint",
    "row_count": "bigint",
}
_MEAN_ENGAGEMENT_EXPR = "try_divide(engagement, engagement_rows)"


def stream_daily_search_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate keyword rows into daily search volume per product and return the stored totals."""
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "stream"),
        "daily_search_volume",
    )
    searches = drop_null_keys(_stream_search_counts(spark, data_dir, pace)).selectExpr(
        "*", "trunc(date, 'month') AS month"
    )
    totals_table = StreamingUpsertTable(
        path,
        {**_DAILY_SEARCH_SCHEMA, "month": "date"},
        lambda df: _sum_by_day(df, "month"),
    )
    return totals_table.follow(searches, pace)


def stream_trend_momentum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a snapshot of search momentum as of the latest date seen, excluding inactive products.

    The cutoff only moves forward, so days outside the tracking window are pruned whenever daily totals are written.
    """

    def aggregate_recent_days(searches: DataFrame) -> DataFrame:
        # Keep rows with a null product_id, because they also advance the cutoff.
        return _sum_by_day(
            trailing_window(searches, latest_date(searches), TRACKING_DAYS)
        )

    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "stream"), "trend_momentum"
    )
    change_log = ChangeLog(
        spark, f"{path}.days", _DAILY_SEARCH_SCHEMA, aggregate_recent_days
    )

    def compute_momentum() -> DataFrame:
        searches = change_log.read().selectExpr("*", "string(NULL) AS keyword")
        cutoff = latest_date(searches)
        return TREND_MOMENTUM.at({SEARCH: searches}, cutoff).selectExpr(
            "product_id",
            f"date({literal(cutoff)}) AS date",
            "* EXCEPT (product_id, trend_accel_7to3)",
        )

    def refresh_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        change_log.add(batch_id, batch_df)
        write_snapshot(compute_momentum(), path)

    for_each_batch(
        _stream_search_counts(spark, data_dir, pace), refresh_snapshot, path, pace
    )
    return (
        spark.read.parquet(path)
        if Folder(spark, path).is_folder()
        else compute_momentum()
    )


def stream_sliding_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate mentions and mean engagement per product over seven-day sliding windows and return the stored table."""
    key_schema = {"product_id": "string", "window_end": "date", "month": "date"}
    metric_schema = {
        "mentions": "bigint",
        "engagement": "double",
        "engagement_rows": "bigint",
    }
    mentions_table = StreamingUpsertTable(
        table_path(
            resolve_output_folder(spark, data_dir, output_dir, "stream"),
            "sliding_mentions",
        ),
        key_schema | metric_schema,
        fold=lambda df: df.groupBy(*key_schema).agg(
            *to_aliased_columns(**SOCIAL_SIGNAL.daily)
        ),
        finish=lambda df: df.select(
            *key_schema,
            "mentions",
            *to_aliased_columns(engagement_avg=_MEAN_ENGAGEMENT_EXPR),
        ),
    )
    social = stream_table(spark, data_dir, SOCIAL, pace.max_files_per_batch)
    window_ends = ", ".join(
        f"date_add(date, {days})" for days in range(SLIDING_WINDOW_DAYS)
    )
    windowed_df = SOCIAL_SIGNAL.rows(social).selectExpr(
        "*", f"explode(array({window_ends})) AS window_end"
    )
    return mentions_table.follow(
        windowed_df.selectExpr("*", "trunc(window_end, 'month') AS month"), pace
    )


def _stream_search_counts(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    searches = stream_table(spark, data_dir, SEARCH, pace.max_files_per_batch)
    return searches.selectExpr(
        *PRODUCT_DAY_KEY,
        "coalesce(search_volume, 0) AS search_volume",
        "1L AS row_count",
    )


def _sum_by_day(searches: DataFrame, *extra_keys: str) -> DataFrame:
    agg_exprs = to_aliased_columns(
        search_volume="sum(search_volume)", row_count="sum(row_count)"
    )
    return searches.groupBy(*PRODUCT_DAY_KEY, *extra_keys).agg(*agg_exprs)
