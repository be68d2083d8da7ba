"""Seasonal demand indexes per category, estimated by iterative proportional fitting.

A product's daily search volume is modelled as its own level times its category's index for that calendar month.
Raw monthly totals would confound a large product's launch with seasonality; fitting the levels jointly avoids this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.catalog import with_catalog_attributes
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.sources.workspace import materialize

ITERATIONS = 20
# The indexes for this many categories take about 20 MB. Above this, use a shuffle join instead of broadcasting.
MAX_BROADCAST_CATEGORIES = 100_000

_ITERATIONS_PER_PLAN = 4
_MONTHS = range(12)


def compute_season_indexes(daily_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute ``season_index`` per ``category`` and ``month_of_year`` from daily searches, with mean 1 per category."""
    monthly_df = (
        daily_df.filter("search_volume > 0")
        .selectExpr("product_id", "month(date) - 1 AS month", "search_volume")
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                volume="sum(search_volume)",
                days=_monthly_array_expr(lambda month: f"count_if(month = {month})"),
                volumes=_monthly_array_expr(
                    lambda month: f"sum(IF(month = {month}, search_volume, 0))"
                ),
            )
        )
    )
    profiles_df = materialize(
        with_catalog_attributes(monthly_df, products_df, "category")
    )
    fitted_df = _fit_indexes(profiles_df)
    mean_index = "aggregate(indexes, 0D, (total, index) -> total + index) / size(array_remove(month_days, 0L))"
    return (
        fitted_df.selectExpr(
            "category",
            "indexes",
            "month_days",
            "posexplode(month_days) AS (month, product_days)",
        )
        .filter("product_days > 0")
        .selectExpr(
            "category",
            "month + 1 AS month_of_year",
            "product_days",
            f"indexes[month] / ({mean_index}) AS season_index",
        )
    )


def _fit_indexes(profiles_df: DataFrame) -> DataFrame:
    """Fit each category's ``indexes``. Iterations aggregate the profiles map-side and exchange only the indexes."""
    level = f"volume / ({' + '.join(f'days[{month}] * indexes[{month}]' for month in _MONTHS)})"
    # A month's index is its search volume divided by the summed levels of its product-days, or 0 if it has none.
    aggregates = to_aliased_columns(
        indexes=_monthly_array_expr(
            lambda month: f"coalesce(try_divide(sum(volumes[{month}]), sum(days[{month}] * level)), 0)"
        ),
        month_days=_monthly_array_expr(lambda month: f"sum(days[{month}])"),
    )
    can_broadcast = (
        profiles_df.select("category").distinct().count() <= MAX_BROADCAST_CATEGORIES
    )
    hot_keys = {} if can_broadcast else find_hot_keys(profiles_df, "category")
    joined_df = profiles_df.selectExpr("*", "array_repeat(1D, 12) AS indexes")
    for iteration in range(1, ITERATIONS + 1):
        fitted_df = (
            joined_df.selectExpr("*", f"{level} AS level")
            .groupBy("category")
            .agg(*aggregates)
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            fitted_df = materialize(fitted_df)
        indexes_df = fitted_df.drop("month_days")
        lookup_df = indexes_df.hint("broadcast") if can_broadcast else indexes_df
        joined_df = salted_join(
            profiles_df, lookup_df, ["category"], hot_keys, "product_id"
        )
    return fitted_df


def _monthly_array_expr(month_expr: Callable[[int], str]) -> str:
    return f"array({', '.join(map(month_expr, _MONTHS))})"
