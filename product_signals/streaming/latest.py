"""Streaming upserts that maintain each product's latest state, even when rows arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.reviews import REVIEW_SORT_COLUMNS
from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.frames import nullify_non_finite
from product_signals.operators.timeseries import (
    PRODUCT_KEY,
    drop_null_keys,
    top_n_per_key,
    latest_rows,
)
from product_signals.sources.schemas import COSTS, REVIEWS, column_types
from product_signals.sources.tables import stream_table, table_path
from product_signals.sources.workspace import resolve_output_folder
from product_signals.streaming.running import (
    AVAILABLE_NOW,
    StreamingUpsertTable,
    TriggerConfig,
)


def stream_latest_costs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each product's latest cost row and return the table. Late-arriving older rows never replace newer ones."""
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "stream"), "current_costs"
    )
    costs_df = nullify_non_finite(
        stream_table(spark, data_dir, COSTS, pace.max_files_per_batch)
    )
    return StreamingUpsertTable(path, column_types(COSTS), latest_rows).follow(
        costs_df, pace
    )


def stream_review_last_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each product's latest review count and its change from the previous record, and return the table.

    Incoming rows only need to be compared with a product's two latest records, so only those are kept as state.
    """

    def get_latest_two_records(df: DataFrame) -> DataFrame:
        return top_n_per_key(df, PRODUCT_KEY, REVIEW_SORT_COLUMNS, 2).drop("recency")

    def compute_last_delta(df: DataFrame) -> DataFrame:
        record_expr = f"struct({', '.join(REVIEW_SORT_COLUMNS)})"
        delta_expr = f"IF(count(*) = 2, double(max({record_expr}).total_reviews - min({record_expr}).total_reviews), NULL)"
        latest_df = df.groupBy(*PRODUCT_KEY).agg(
            *to_aliased_columns(last=f"max({record_expr})", rv_micro=delta_expr)
        )
        return latest_df.select(*PRODUCT_KEY, "last.*", "rv_micro")

    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, "stream"),
        "review_last_delta",
    )
    state_schema = {"product_id": "string", "date": "date", "total_reviews": "bigint"}
    reviews_df = drop_null_keys(
        stream_table(spark, data_dir, REVIEWS, pace.max_files_per_batch)
    )
    return StreamingUpsertTable(
        path, state_schema, get_latest_two_records, compute_last_delta
    ).follow(reviews_df, pace)
