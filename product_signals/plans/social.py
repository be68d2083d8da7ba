"""Social media metrics per product, and their relationship to search demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.family import Tables
from product_signals.features.social import (
    TOTAL_MENTIONS_SQL,
    SOCIAL_BURSTINESS,
    SOCIAL_ENGAGEMENT,
    SOCIAL_HALF_LIFE,
    SOCIAL_MOMENTUM,
    aggregate_daily_mentions,
)
from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.functions.statistics import MIN_CORRELATION_PAIRS, correlation
from product_signals.operators.timeseries import (
    DateLike,
    as_date,
    fill_date_gaps,
    drop_null_keys,
    date_window_clause,
    point_in_time,
    running_total,
)
from product_signals.plans.inputs import (
    compute_family_at_cutoff,
    load_tables_with_cutoff,
)
from product_signals.sources.schemas import SEARCH, SOCIAL
from product_signals.sources.tables import read_table, read_tables

MAX_LAG_DAYS = 7
DEFAULT_OPENING_DAY = dt.date(2024, 4, 1)


def social_momentum(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's mentions and mean engagement over 30, 7 and 3 days, and their growth rates."""
    return compute_family_at_cutoff(
        spark, data_dir, SOCIAL_MOMENTUM + SOCIAL_ENGAGEMENT, cutoff
    )


def social_burstiness(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's ratio of peak to median daily mentions over 90 days. A high ratio suggests a fad."""
    return compute_family_at_cutoff(spark, data_dir, SOCIAL_BURSTINESS, cutoff)


def social_half_life(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Find when each product reached half of its 90-day mentions, in days from its first day and before the cutoff."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, SOCIAL_HALF_LIFE.tables, cutoff
    )
    return SOCIAL_HALF_LIFE.at(tables, cutoff_date).selectExpr(
        "product_id",
        "social_half_life_90d",
        f"datediff({literal(cutoff_date)}, halfway_date) AS half_life_days_back",
    )


def daily_signal_sums(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Sum searches and mentions per product and date up to the cutoff. A sum is null where its source has no row."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, [SEARCH, SOCIAL], cutoff
    )
    return point_in_time(_aggregate_daily_signals(tables), cutoff_date)


def buzz_lead_lag(
    spark: SparkSession, data_dir: str, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each product's mentions with its search volume 0 to ``max_lag_days`` days later."""
    future_searches_sql = ", ".join(
        f"max(search_volume) {date_window_clause(frame=f'RANGE BETWEEN {lag} FOLLOWING AND {lag} FOLLOWING')}"
        for lag in range(max_lag_days + 1)
    )
    return (
        _aggregate_daily_signals(read_tables(spark, data_dir, [SEARCH, SOCIAL]))
        .selectExpr(
            "product_id", "mentions", f"array({future_searches_sql}) AS later_searches"
        )
        .filter("mentions IS NOT NULL")
        .selectExpr(
            "product_id",
            "mentions",
            "posexplode(later_searches) AS (lag_days, searches)",
        )
        .filter("searches IS NOT NULL")
        .groupBy("product_id", "lag_days")
        .agg(
            *to_aliased_columns(
                pairs="count(*)", correlation=correlation("mentions", "searches")
            )
        )
        .filter(f"pairs >= {MIN_CORRELATION_PAIRS}")
    )


def calendar_fill_own_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily mentions with date gaps filled between its first and last observed dates."""
    return fill_date_gaps(
        aggregate_daily_mentions(read_table(spark, data_dir, SOCIAL)), "mentions"
    )


def running_counter(
    spark: SparkSession, data_dir: str, start_date: DateLike = DEFAULT_OPENING_DAY
) -> DataFrame:
    """Compute each product's cumulative mentions from ``start_date``, with earlier mentions as the opening balance."""
    start_date_sql = literal(as_date(start_date))
    unbounded_window = date_window_clause(
        frame="ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    opening_balance_sql = (
        f"sum(IF(date < {start_date_sql}, mentions, 0)) {unbounded_window}"
    )
    increments_df = (
        aggregate_daily_mentions(read_table(spark, data_dir, SOCIAL))
        .selectExpr(
            "product_id",
            "date",
            f"{opening_balance_sql} AS opening",
            "mentions AS increment",
        )
        .filter(f"date >= {start_date_sql}")
    )
    return running_total(increments_df, "increment", "opening")


def _aggregate_daily_signals(tables: Tables) -> DataFrame:
    """Union and aggregate both sources, which gives the result of a full outer join with a single shuffle."""
    search_df = tables[SEARCH].selectExpr(
        "product_id", "date", "coalesce(search_volume, 0) AS search_volume"
    )
    mentions_df = tables[SOCIAL].selectExpr(
        "product_id", "date", f"{TOTAL_MENTIONS_SQL} AS mentions"
    )
    return (
        drop_null_keys(search_df.unionByName(mentions_df, allowMissingColumns=True))
        .groupBy("product_id", "date")
        .agg(
            *to_aliased_columns(
                search_volume="sum(search_volume)", mentions="sum(mentions)"
            )
        )
    )
