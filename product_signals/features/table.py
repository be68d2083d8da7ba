"""Build the feature table: 38 point-in-time features per tracked product, using only data up to each row's cutoff."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from product_signals.features.demand import (
    SEASONALITY,
    IS_TRACKED_SQL,
    TRACKING_DAYS,
    TREND_MOMENTUM,
    TREND_SLOPE,
)
from product_signals.features.economics import CPC_DELTAS, build_economics_family
from product_signals.features.family import FeatureFamily, Tables
from product_signals.features.listing import COMPETITION_SHARE, build_readiness_family
from product_signals.features.reviews import REVIEW_LAST_DELTA, REVIEW_VELOCITY
from product_signals.features.social import (
    SOCIAL_BURSTINESS,
    SOCIAL_ENGAGEMENT,
    SOCIAL_HALF_LIFE,
    SOCIAL_MOMENTUM,
)
from product_signals.functions.expressions import (
    date_array_literal,
    finite_or_null,
    literal,
    to_aliased_columns,
)
from product_signals.operators.timeseries import (
    DateLike,
    as_date,
    drop_null_keys,
    latest_date,
)
from product_signals.operators.trailing import PRODUCT_DAY_KEY, ProbeScope, Signal
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.schemas import HISTORIES, SEARCH
from product_signals.sources.tables import conform_tables

# Feature columns and their data types, in output order.
FEATURE_TYPES = {
    "trend_sum_30d": "bigint",
    "trend_sum_7d": "bigint",
    "trend_sum_3d": "bigint",
    "trend_pct_7_vs_30_norm": "double",
    "trend_pct_3_vs_7_norm": "double",
    "trend_accel_7to3": "double",
    "trend_slope_90d": "double",
    "seasonality_score_12m": "double",
    "rv_30d": "double",
    "rv_7d": "double",
    "rv_3d": "double",
    "rv_accel_7to3": "double",
    "rv_micro": "double",
    "social_sum_30d": "bigint",
    "social_sum_7d": "bigint",
    "social_sum_3d": "bigint",
    "social_accel_7to3": "double",
    "social_engagement_avg_30d": "double",
    "social_engagement_avg_7d": "double",
    "social_engagement_avg_3d": "double",
    "social_engagement_pct_7_vs_30": "double",
    "social_engagement_accel_7to3": "double",
    "social_burstiness_90d": "double",
    "social_half_life_90d": "double",
    "asp_7d": "double",
    "unit_margin_pre_ads": "double",
    "breakeven_cpc": "double",
    "cpc_p70": "double",
    "mos_cpc_ratio": "double",
    "cpc_delta_7d": "double",
    "cpc_delta_14d": "double",
    "readiness_images_ok": "boolean",
    "readiness_video_ok": "boolean",
    "readiness_coverage_ok": "boolean",
    "readiness_pass": "boolean",
    "readiness_cvr_uplift_pct": "double",
    "sov_top_competitors": "double",
    "p70_within_mos": "boolean",
}
FEATURE_SCHEMA = {"product_id": "string", **FEATURE_TYPES, "date": "date"}

# Features computed from floating-point inputs, which can overflow. The rest derive from counts and are always finite.
_OVERFLOW_PRONE_COLUMNS = (
    *SOCIAL_ENGAGEMENT.columns,
    *CPC_DELTAS.formulas,
    "asp_7d",
    "unit_margin_pre_ads",
    "breakeven_cpc",
    "mos_cpc_ratio",
)


def combine_feature_families(settings: Settings = DEFAULTS) -> FeatureFamily:
    """Combine all feature families. Search comes first because it determines which products get a row."""
    demand = TREND_MOMENTUM + TREND_SLOPE + SEASONALITY
    reviews = REVIEW_VELOCITY + REVIEW_LAST_DELTA
    social = SOCIAL_MOMENTUM + SOCIAL_ENGAGEMENT + SOCIAL_BURSTINESS + SOCIAL_HALF_LIFE
    economics = build_economics_family(settings.advertising) + CPC_DELTAS
    return (
        demand
        + reviews
        + social
        + economics
        + build_readiness_family(settings.readiness)
        + COMPETITION_SHARE
    )


def build_feature_table(
    tables: Tables, cutoff: DateLike | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per tracked product: ``product_id``, the features as of the cutoff, and the cutoff as ``date``.

    The cutoff defaults to the latest search date.
    """
    tables = conform_tables(tables, HISTORIES)
    cutoff_date = latest_date(tables[SEARCH]) if cutoff is None else as_date(cutoff)
    return _finalize_features(
        combine_feature_families(settings).at(tables, cutoff_date), cutoff_date
    )


def build_feature_table_from_daily(
    daily_signals: Mapping[Signal, DataFrame],
    cutoff: dt.date | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the feature table as of a cutoff from stored daily signals."""
    return _finalize_features(
        combine_feature_families(settings).from_days(daily_signals, cutoff), cutoff
    )


def compute_point_in_time_features(
    tables: Tables,
    probes: DataFrame,
    settings: Settings = DEFAULTS,
    scope: ProbeScope | None = None,
) -> DataFrame:
    """Return a feature row for each probe (``product_id``, ``date``) whose product is tracked on that date.

    Probes must be distinct and may have different dates. Their other columns are appended to the output.
    """
    passthrough_columns = [
        column for column in probes.columns if column not in PRODUCT_DAY_KEY
    ]
    features = (
        combine_feature_families(settings)
        .on(tables, probes, scope)
        .filter(IS_TRACKED_SQL)
    )
    return features.selectExpr(
        "product_id", *_build_output_exprs(), "date", *passthrough_columns
    )


def build_feature_history(
    tables: Tables,
    cutoffs: Sequence[dt.date],
    settings: Settings = DEFAULTS,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table for every cutoff in a single pass over the history tables.

    ``changes`` (``product_id``, ``changed_from``) restricts the result to those products, from those dates onward.
    """
    tables = conform_tables(tables, HISTORIES)
    scope = ProbeScope(min(cutoffs, default=None), max(cutoffs, default=None), changes)
    return compute_point_in_time_features(
        tables, _build_spine(tables[SEARCH], cutoffs, scope), settings, scope
    )


def get_weekly_cutoffs(
    first_date: dt.date | None, last_date: dt.date | None
) -> list[dt.date]:
    """Return ``last_date`` and every seventh day before it, back to ``first_date``, in ascending order."""
    if last_date is None:
        return []
    return sorted(
        last_date - dt.timedelta(days=offset)
        for offset in range(0, (last_date - first_date).days + 1, 7)
    )


def find_missing_cutoffs(
    stored_cutoffs: Sequence[dt.date],
    first_date: dt.date | None,
    last_date: dt.date | None,
    step_days: int,
) -> list[dt.date]:
    """Return the cutoffs to backfill, oldest first, for a search history from ``first_date`` to ``last_date``.

    Cutoffs are ``step_days`` apart, starting at the earliest stored cutoff. If none is stored, they are counted back
    from ``last_date``.
    """
    if step_days < 1:
        raise ValueError(f"cutoffs must be at least one day apart, got {step_days}")
    if last_date is None:
        return []
    start_date = min(
        stored_cutoffs,
        default=first_date
        + dt.timedelta(days=(last_date - first_date).days % step_days),
    )
    expected_cutoffs = {
        start_date + dt.timedelta(days=offset)
        for offset in range(0, (last_date - start_date).days + 1, step_days)
    }
    return sorted(expected_cutoffs.difference(stored_cutoffs))


def _build_spine(
    search_df: DataFrame, cutoffs: Sequence[dt.date], scope: ProbeScope
) -> DataFrame:
    """Return a row per product and cutoff, from the product's first search row or first change until tracking ends."""
    tracking_ranges = (
        drop_null_keys(search_df)
        .filter(
            f"date > date_sub({literal(scope.first)}, {TRACKING_DAYS}) AND date <= {literal(scope.last)}"
        )
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                since="min(date)", until=f"date_add(max(date), {TRACKING_DAYS - 1})"
            )
        )
    )
    if scope.products is not None:
        tracking_ranges = tracking_ranges.join(
            scope.products.hint("merge"), "product_id"
        ).selectExpr("product_id", "greatest(since, changed_from) AS since", "until")
    cutoffs_in_range = (
        f"filter({date_array_literal(cutoffs)}, day -> day >= since AND day <= until)"
    )
    return tracking_ranges.selectExpr(
        "product_id", f"explode({cutoffs_in_range}) AS date"
    )


def _finalize_features(features: DataFrame, cutoff: dt.date | None) -> DataFrame:
    return features.filter(IS_TRACKED_SQL).selectExpr(
        "product_id", *_build_output_exprs(), f"date({literal(cutoff)}) AS date"
    )


def _build_output_exprs() -> list[str]:
    """Return expressions that cast the feature columns, in output order. Overflowed values become null, not infinite."""
    return [
        f"try_cast({finite_or_null(name) if name in _OVERFLOW_PRONE_COLUMNS else name} AS {data_type}) AS {name}"
        for name, data_type in FEATURE_TYPES.items()
    ]
