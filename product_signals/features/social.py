"""Social media features: mention momentum, engagement, and 90-day burstiness and half-life."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.features.family import WINDOWS, FeatureFamily
from product_signals.functions.expressions import finite_or_null, rate_ratio
from product_signals.functions.statistics import halfway_date, sorted_median
from product_signals.operators.timeseries import daily_sum
from product_signals.operators.trailing import (
    ObservedValues,
    Signal,
    Total,
    TrailingMeasure,
)
from product_signals.sources.schemas import SOCIAL

CHANNELS = ("tiktok_mentions", "ig_mentions", "yt_mentions", "reddit_mentions")
TOTAL_MENTIONS_SQL = " + ".join(f"coalesce({channel}, 0)" for channel in CHANNELS)
SOCIAL_LOOKBACK_DAYS = 90

SOCIAL_SIGNAL = Signal(
    SOCIAL,
    values={
        "mentions": TOTAL_MENTIONS_SQL,
        "engagement": finite_or_null("engagement_rate"),
        "engagement_rows": f"nvl2({finite_or_null('engagement_rate')}, 1L, 0L)",
    },
    daily={
        "mentions": "sum(mentions)",
        "engagement": "sum(engagement)",
        "engagement_rows": "sum(engagement_rows)",
    },
)

SOCIAL_MOMENTUM = FeatureFamily(
    columns=(*(f"social_sum_{days}d" for days in WINDOWS), "social_accel_7to3"),
    measures={
        f"social_sum_{days}d": Total(SOCIAL_SIGNAL, "mentions", days)
        for days in WINDOWS
    },
    formulas={"social_accel_7to3": rate_ratio("social_sum_3d", 3, "social_sum_7d", 7)},
)

_ENGAGEMENT = {
    **{
        f"social_engagement_avg_{days}d": f"try_divide(engagement_{days}d, rated_rows_{days}d)"
        for days in WINDOWS
    },
    "social_engagement_pct_7_vs_30": "try_divide(social_engagement_avg_7d, social_engagement_avg_30d)",
    "social_engagement_accel_7to3": "try_divide(social_engagement_avg_3d, social_engagement_avg_7d)",
}

SOCIAL_ENGAGEMENT = FeatureFamily(
    columns=tuple(_ENGAGEMENT),
    measures={
        **{
            f"engagement_{days}d": TrailingMeasure(
                SOCIAL_SIGNAL, "sum(engagement)", days
            )
            for days in WINDOWS
        },
        **{
            f"rated_rows_{days}d": Total(SOCIAL_SIGNAL, "engagement_rows", days)
            for days in WINDOWS
        },
    },
    formulas=_ENGAGEMENT,
)

# One element per observed day, so the array size is bounded by SOCIAL_LOOKBACK_DAYS.
_OBSERVED_DAYS = {
    "buzz_days": ObservedValues(SOCIAL_SIGNAL, "mentions", SOCIAL_LOOKBACK_DAYS)
}

SOCIAL_BURSTINESS = FeatureFamily(
    columns=("peak_mentions", "median_mentions", "social_burstiness_90d"),
    measures=_OBSERVED_DAYS,
    formulas={
        "sorted_mentions": "sort_array(buzz_days.value)",
        "peak_mentions": "array_max(sorted_mentions)",
        "median_mentions": sorted_median("sorted_mentions"),
        "social_burstiness_90d": "try_divide(peak_mentions, median_mentions)",
    },
)

# Half-life is measured forward from the first observed day, so it is larger when mentions are concentrated later.
SOCIAL_HALF_LIFE = FeatureFamily(
    columns=("social_half_life_90d", "halfway_date"),
    measures=_OBSERVED_DAYS,
    formulas={
        "buzz_total": "aggregate(buzz_days.value, 0L, (total, mentions) -> total + mentions)",
        "halfway_date": halfway_date("sort_array(buzz_days, false)", "buzz_total"),
        "social_half_life_90d": "double(datediff(halfway_date, array_min(buzz_days.date)))",
    },
)


def aggregate_daily_mentions(social_df: DataFrame) -> DataFrame:
    """Sum ``mentions`` across all channels per product and observed day."""
    return daily_sum(social_df, CHANNELS, "mentions")
