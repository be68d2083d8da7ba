"""Search demand features: momentum, trend and seasonality. Days and months with no rows are missing, not zero."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.features.family import WINDOWS, FeatureFamily
from product_signals.functions.expressions import rate_ratio
from product_signals.functions.statistics import sorted_median
from product_signals.operators.timeseries import daily_sum
from product_signals.operators.trailing import MonthlyTotals, Signal, Slope, Total
from product_signals.sources.schemas import SEARCH

# A product is tracked if it has a search row within this many days of the cutoff.
TRACKING_DAYS = 30
IS_TRACKED_SQL = "trend_sum_30d IS NOT NULL"

SLOPE_DAYS = 90
SEASON_DAYS = 365
MIN_SEASON_MONTHS = 3

SEARCH_VOLUME = Signal(
    SEARCH,
    values={"search_volume": "coalesce(search_volume, 0)"},
    daily={"search_volume": "sum(search_volume)"},
)

TREND_MOMENTUM = FeatureFamily(
    columns=(
        *(f"trend_sum_{days}d" for days in WINDOWS),
        "trend_pct_7_vs_30_norm",
        "trend_pct_3_vs_7_norm",
        "trend_accel_7to3",
    ),
    measures={
        f"trend_sum_{days}d": Total(SEARCH_VOLUME, "search_volume", days)
        for days in WINDOWS
    },
    formulas={
        "trend_pct_7_vs_30_norm": rate_ratio("trend_sum_7d", 7, "trend_sum_30d", 30),
        "trend_pct_3_vs_7_norm": rate_ratio("trend_sum_3d", 3, "trend_sum_7d", 7),
        "trend_accel_7to3": "try_divide(trend_pct_3_vs_7_norm, trend_pct_7_vs_30_norm)",
    },
)

TREND_SLOPE = FeatureFamily(
    columns=("observed_days", "trend_slope_90d"),
    measures={
        "observed_days": Total(
            SEARCH_VOLUME, "nvl2(search_volume, 1L, NULL)", SLOPE_DAYS
        ),
        "trend_slope_90d": Slope(SEARCH_VOLUME, "search_volume", SLOPE_DAYS),
    },
)

SEASONALITY = FeatureFamily(
    columns=("observed_months", "seasonality_score_12m"),
    measures={
        "month_totals": MonthlyTotals(SEARCH_VOLUME, "search_volume", SEASON_DAYS)
    },
    formulas={
        "months": "sort_array(month_totals)",
        "observed_months": "bigint(size(months))",
        "seasonality_score_12m": f"""IF(
            size(months) >= {MIN_SEASON_MONTHS}, try_divide(array_max(months), {sorted_median("months")}), NULL
        )""",
    },
)


def daily_searches(search_df: DataFrame) -> DataFrame:
    """Sum ``search_volume`` across all keywords per product and observed day."""
    return daily_sum(search_df, ["search_volume"], "search_volume")
