"""Forecast daily search volume as each product's recent level times a weekday factor shared by all products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from product_signals.functions.expressions import (
    array_literal,
    literal,
    to_aliased_columns,
)
from product_signals.operators.timeseries import trailing_window

HORIZON_DAYS = 14
TRAINING_DAYS = 28
# Half-life of the exponential weights used to estimate the level.
HALF_LIFE_DAYS = 3
# An increase counts as persistent once it appears on most days of this trailing window.
PERSISTENCE_DAYS = 7
# Pseudo-observations that shrink each weekday factor towards 1, which stabilises it on sparse data.
PRIOR_DAYS = 10


def forecast_searches(
    daily_df: DataFrame, origin: dt.date | None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily ``forecast`` after ``origin`` for each product observed in the four weeks up to that date.

    ``daily_df`` has ``search_volume`` per product and observed day. Rows dated after the origin are ignored.

    The persistent part of the level, sustained over most of the last week or across all four weeks, is carried forward.
    The remainder may be a transient spike, so it decays over the horizon with the same half-life as the weights.
    """
    recent_df = trailing_window(daily_df, origin, TRAINING_DAYS).selectExpr(
        "product_id", "date", "greatest(search_volume, 0) AS volume"
    )
    weekday_factor = (
        f"{array_literal(_compute_weekday_factors(recent_df))}[weekday(date)]"
    )
    age_days = f"datediff({literal(origin)}, date)"
    weight = f"pow(0.5, {age_days} / {HALF_LIFE_DAYS})"
    last_week_median = f"median(IF({age_days} < {PERSISTENCE_DAYS}, adjusted, NULL))"
    mean_excluding_max = "try_divide(sum(adjusted) - max(adjusted), count(*) - 1)"
    projected_level = f"least(level, lasting + (level - lasting) * pow(0.5, days_ahead / {HALF_LIFE_DAYS}))"
    return (
        recent_df.selectExpr(
            "*", f"volume / {weekday_factor} AS adjusted", f"{weight} AS weight"
        )
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                level="sum(weight * adjusted) / sum(weight)",
                lasting=f"greatest({last_week_median}, {mean_excluding_max})",
            )
        )
        .selectExpr("*", f"explode(sequence(1, {horizon_days})) AS days_ahead")
        .selectExpr("*", f"date_add({literal(origin)}, days_ahead) AS date")
        .selectExpr(
            "product_id", "date", f"{projected_level} * {weekday_factor} AS forecast"
        )
    )


def _compute_weekday_factors(recent_df: DataFrame) -> list[float]:
    """Return the smoothed mean ratio of daily volume to product mean for each weekday, Monday to Sunday."""
    factors = dict(
        recent_df.selectExpr(
            "date",
            "try_divide(volume, avg(volume) OVER (PARTITION BY product_id)) AS ratio",
        )
        .groupBy(*to_aliased_columns(weekday="weekday(date)"))
        .agg(
            *to_aliased_columns(
                factor=f"(coalesce(sum(ratio), 0) + {PRIOR_DAYS}) / (count(ratio) + {PRIOR_DAYS})"
            )
        )
        .collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]
