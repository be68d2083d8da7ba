"""Unit margin and advertising headroom, based on the latest costs, fees and CPC and the 7-day average price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from product_signals.features.family import FeatureFamily, Tables, build_struct_signal
from product_signals.functions import economics
from product_signals.functions.expressions import finite_or_null, is_at_least
from product_signals.operators.frames import nullify_non_finite
from product_signals.operators.trailing import Latest, Signal, TrailingMeasure
from product_signals.settings import AdvertisingSettings
from product_signals.sources.schemas import COSTS, FEES, PPC, PRICING

PRICE_DAYS = 7
CPC_LAGS = (7, 14)
# Minimum margin-of-safety ratio at which the current CPC is considered affordable.
MIN_AFFORDABLE_RATIO = 1.0

COST_SIGNAL = build_struct_signal(COSTS, "cost", through="landed")
FEE_SIGNAL = build_struct_signal(FEES, "fee", through="referral_fee_pct")
PPC_SIGNAL = build_struct_signal(PPC, "click", through="cpc_p70")
PRICE_SIGNAL = Signal(
    PRICING,
    values={
        "price": finite_or_null("price"),
        "offers": f"nvl2({finite_or_null('price')}, 1L, 0L)",
    },
    daily={"price": "sum(price)", "offers": "sum(offers)"},
)

_LATEST_CPC = {"cpc_now": Latest(PPC_SIGNAL, "click.cpc_p70")}

# Unweighted mean across all marketplaces, including out-of-stock offers.
AVERAGE_PRICE = FeatureFamily(
    columns=("mean_price",),
    measures={
        "week_price_sum": TrailingMeasure(PRICE_SIGNAL, "sum(price)", PRICE_DAYS),
        "week_offers": TrailingMeasure(PRICE_SIGNAL, "sum(offers)", PRICE_DAYS),
    },
    formulas={"mean_price": "try_divide(week_price_sum, week_offers)"},
)

_COSTS_AND_FEES = {
    "cost_date": Latest(COST_SIGNAL, "cost.date"),
    **{
        name: Latest(COST_SIGNAL, f"cost.{name}")
        for name in ("cogs", "freight", "landed", "returns_cost", "promo_drag")
    },
    **{
        name: Latest(FEE_SIGNAL, f"fee.{name}")
        for name in ("fba_fee", "referral_fee_pct")
    },
}

# Unit economics require a cost record: price and CPC are also null for products without one.
ECONOMICS_INPUTS = FeatureFamily(
    columns=(*_COSTS_AND_FEES, "asp_7d", "cpc_p70"),
    measures={**_COSTS_AND_FEES, **AVERAGE_PRICE.measures, **_LATEST_CPC},
    formulas={
        **AVERAGE_PRICE.formulas,
        "asp_7d": "nvl2(cost_date, mean_price, NULL)",
        "cpc_p70": "nvl2(cost_date, cpc_now, NULL)",
    },
)

CPC_DELTAS = FeatureFamily(
    columns=("cpc_now", *(f"cpc_delta_{lag}d" for lag in CPC_LAGS)),
    measures={
        **_LATEST_CPC,
        **{
            f"cpc_{lag}d_ago": Latest(PPC_SIGNAL, "click.cpc_p70", lag=lag)
            for lag in CPC_LAGS
        },
    },
    formulas={f"cpc_delta_{lag}d": f"cpc_now - cpc_{lag}d_ago" for lag in CPC_LAGS},
)


def build_economics_family(advertising: AdvertisingSettings) -> FeatureFamily:
    """Build the unit margin, breakeven CPC and margin-of-safety features for the given advertising settings."""
    margin = economics.unit_margin_pre_ads(
        "asp_7d",
        "cogs",
        "landed",
        "fba_fee",
        "referral_fee_pct",
        "returns_cost",
        "promo_drag",
    )
    conversion_rate = advertising.conversion_rate
    safety_factor = advertising.safety_factor
    return FeatureFamily(
        columns=(
            "asp_7d",
            "unit_margin_pre_ads",
            "breakeven_cpc",
            "cpc_p70",
            "mos_cpc_ratio",
            "p70_within_mos",
        ),
        measures=ECONOMICS_INPUTS.measures,
        formulas={
            **ECONOMICS_INPUTS.formulas,
            "unit_margin_pre_ads": margin,
            "breakeven_cpc": economics.breakeven_cpc(margin, conversion_rate),
            "mos_cpc_ratio": economics.mos_cpc_ratio(
                margin, conversion_rate, "cpc_p70", safety_factor
            ),
            "p70_within_mos": is_at_least("mos_cpc_ratio", MIN_AFFORDABLE_RATIO),
        },
    )


def compute_max_safe_bids(
    tables: Tables, cutoff: dt.date | None, advertising: AdvertisingSettings
) -> DataFrame:
    """Return the highest safe bid, ``max_cpc``, for each product with cost data. It is negative if the margin is."""
    max_bid = economics.max_safe_cpc(
        "unit_margin_pre_ads", advertising.conversion_rate, advertising.safety_factor
    )
    return (
        build_economics_family(advertising)
        .at(tables, cutoff)
        .select("product_id", max_bid.alias("max_cpc"))
    )


def select_cpc_columns(ppc_df: DataFrame) -> DataFrame:
    """Select ``cpc_p70`` and the key and tie-breaker columns that precede it, replacing non-finite values with null."""
    return nullify_non_finite(
        ppc_df.selectExpr("product_id", "keyword", "date", "cpc_p50", "cpc_p70")
    )
