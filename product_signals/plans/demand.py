"""Search demand per product and per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.demand import (
    SEASON_DAYS,
    SEASONALITY,
    TREND_MOMENTUM,
    TREND_SLOPE,
    daily_searches,
)
from product_signals.functions.expressions import to_aliased_columns
from product_signals.models.season_index import compute_season_indexes
from product_signals.operators.catalog import with_catalog_attributes
from product_signals.operators.timeseries import (
    DateLike,
    fill_fixed_range,
    drop_null_keys,
    trailing_window,
)
from product_signals.plans.inputs import (
    compute_family_at_cutoff,
    load_tables_with_cutoff,
)
from product_signals.sources.schemas import PRODUCTS, SEARCH
from product_signals.sources.tables import read_tables

CALENDAR_DAYS = 120
SUBTOTAL_LABEL = "(all)"


def trend_momentum(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's 30-, 7- and 3-day search volume and the momentum of shorter versus longer windows."""
    return compute_family_at_cutoff(spark, data_dir, TREND_MOMENTUM, cutoff)


def rolling_trend_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time search momentum for every product and date with search data."""
    return TREND_MOMENTUM.on(read_tables(spark, data_dir, [SEARCH]))


def trend_slope(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute the least-squares slope of each product's daily search volume over 90 days, in searches per day."""
    return compute_family_at_cutoff(spark, data_dir, TREND_SLOPE, cutoff)


def rolling_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time 90-day trend and seasonality for every product and date with search data."""
    return (TREND_SLOPE + SEASONALITY).on(read_tables(spark, data_dir, [SEARCH]))


def seasonality_score(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's ratio of peak to median monthly search volume over the last year."""
    return compute_family_at_cutoff(spark, data_dir, SEASONALITY, cutoff)


def monthly_volume(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Aggregate the last year's search volume and observed days by product and month. Partial months are not scaled."""
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, [SEARCH], cutoff)
    # Count a month's distinct days with a bitmask to avoid the extra shuffle of COUNT(DISTINCT).
    observed_days = "bigint(bit_count(bit_or(shiftleft(1L, day(date)))))"
    return (
        trailing_window(drop_null_keys(tables[SEARCH]), cutoff_date, SEASON_DAYS)
        .groupBy("product_id", *to_aliased_columns(month_start="trunc(date, 'month')"))
        .agg(
            *to_aliased_columns(
                search_volume="sum(coalesce(search_volume, 0))",
                observed_days=observed_days,
            )
        )
    )


def calendar_fill_fixed_range(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Return daily search volume for every catalog product over a fixed date range, filling missing days with zero."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, [SEARCH, PRODUCTS], cutoff
    )
    product_ids = tables[PRODUCTS].selectExpr("product_id")
    return fill_fixed_range(
        daily_searches(tables[SEARCH]), "search_volume", product_ids, cutoff_date, days
    )


def category_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly search volume and product counts by category and brand, with category subtotals and a total."""
    tables = read_tables(spark, data_dir, [SEARCH, PRODUCTS])
    product_months = (
        drop_null_keys(tables[SEARCH])
        .groupBy("product_id", *to_aliased_columns(month_start="trunc(date, 'month')"))
        .agg(*to_aliased_columns(search_volume="sum(coalesce(search_volume, 0))"))
    )
    keys = ["month_start", "category", "brand"]
    level = "CASE WHEN grouping(category) = 1 THEN 'total' WHEN grouping(brand) = 1 THEN 'category' ELSE 'brand' END"
    return (
        with_catalog_attributes(product_months, tables[PRODUCTS], "category", "brand")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            *to_aliased_columns(
                level=level,
                search_volume="sum(search_volume)",
                product_count="count(*)",
            )
        )
        .fillna(SUBTOTAL_LABEL, ["category", "brand"])
        .selectExpr(
            "month_start",
            "level",
            "category",
            "brand",
            "search_volume",
            "product_count",
        )
    )


def category_season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index by month of year, controlling for changes in its product mix."""
    tables = read_tables(spark, data_dir, [SEARCH, PRODUCTS])
    return compute_season_indexes(daily_searches(tables[SEARCH]), tables[PRODUCTS])
