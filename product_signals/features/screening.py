"""Screen products against unit economics thresholds (the gate) and stress-test them under scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.functions import economics
from product_signals.functions.expressions import (
    literal,
    to_aliased_columns,
    is_at_least,
)
from product_signals.operators.frames import inline_table
from product_signals.operators.joins import cross_join_parameters
from product_signals.settings import AdvertisingSettings, Stress, GateThresholds
from product_signals.sources.schemas import SCENARIOS
from product_signals.sources.tables import conform_to_schema

# Each entry is (name, CPC multiplier, conversion rate multiplier, freight multiplier).
FIXED_SCENARIOS = (
    ("Base", 1.0, 1.0, 1.0),
    ("HighCPC", 1.3, 1.0, 1.0),
    ("LowCVR", 1.0, 0.8, 1.0),
)


def build_gate_checks(thresholds: GateThresholds) -> dict[str, str]:
    """Build the gate's SQL predicates on ``unit_margin_pre_ads`` and ``mos_cpc_ratio``. Null values fail."""
    margin_ok = is_at_least("unit_margin_pre_ads", thresholds.unit_margin_min)
    mos_ok = is_at_least("mos_cpc_ratio", thresholds.mos_cpc_ratio)
    return {
        "margin_ok": margin_ok,
        "mos_ok": mos_ok,
        "gate_pass": f"({margin_ok} AND {mos_ok})",
    }


def add_gate_flags(df: DataFrame, thresholds: GateThresholds) -> DataFrame:
    """Add the non-null boolean columns ``margin_ok``, ``mos_ok`` and ``gate_pass``."""
    return df.select("*", *to_aliased_columns(**build_gate_checks(thresholds)))


def compute_gate_limits(
    products_df: DataFrame, thresholds: GateThresholds, advertising: AdvertisingSettings
) -> DataFrame:
    """Compute the minimum price, maximum unit cost and maximum CPC that pass the gate, holding other inputs fixed.

    A limit is null if no value would pass. Each limit is independent of the current value of the input it bounds, so
    a product with no price still gets a ``min_price``.
    """
    # Maximum affordable CPC per unit of margin, given the margin of safety that the gate requires.
    adjusted_cvr = literal(advertising.safety_factor * advertising.conversion_rate)
    cpc_per_margin = f"IF({adjusted_cvr} > 0, try_divide({adjusted_cvr}, {literal(thresholds.mos_cpc_ratio)}), NULL)"
    required_margin = (
        f"greatest({literal(thresholds.unit_margin_min)}, cpc_p70 / cpc_per_margin)"
    )
    # What net revenue per unit must cover on top of unit cost: other charges plus the margin needed to pass both checks.
    charges_and_margin = f"IF(cpc_p70 > 0 AND cpc_per_margin > 0, fba_fee + returns_cost + promo_drag + {required_margin}, NULL)"
    max_unit_cost = "asp_7d * (1 - referral_fee_pct) - to_cover"
    return (
        add_gate_flags(products_df, thresholds)
        .selectExpr(
            "*",
            f"{cpc_per_margin} AS cpc_per_margin",
            "coalesce(landed, cogs) AS unit_cost",
        )
        .selectExpr("*", f"{charges_and_margin} AS to_cover")
        .selectExpr(
            "product_id",
            "gate_pass",
            "asp_7d",
            "IF(referral_fee_pct < 1, (unit_cost + to_cover) / (1 - referral_fee_pct), NULL) AS min_price",
            "unit_cost",
            f"IF({max_unit_cost} >= 0, {max_unit_cost}, NULL) AS max_unit_cost",
            "cpc_p70",
            "IF(margin_ok AND unit_margin_pre_ads > 0, unit_margin_pre_ads * cpc_per_margin, NULL) AS max_cpc_p70",
        )
    )


def build_standard_scenarios(spark: SparkSession, stress: Stress) -> DataFrame:
    """Return the fixed scenarios plus a ``Stress`` scenario that applies all configured multipliers at once."""
    columns = [
        "scenario_name",
        "cpc_multiplier",
        "cvr_multiplier",
        "freight_multiplier",
    ]
    stress_scenario = ("Stress", stress.cpc_up, stress.cvr_down, stress.freight_up)
    return inline_table(spark, columns, [*FIXED_SCENARIOS, stress_scenario])


def compute_scenario_economics(
    inputs_df: DataFrame, scenarios_df: DataFrame, advertising: AdvertisingSettings
) -> DataFrame:
    """Compute unit economics per product and scenario from ``ECONOMICS_INPUTS``. Missing multipliers default to 1.

    Unit cost already includes baseline freight, so only the freight delta is added and multipliers of 1 reproduce
    the baseline economics. If there are no scenarios, each product gets one row of nulls.
    """
    unit_cost = "(coalesce(landed, cogs) + coalesce(freight, 0) * (freight_multiplier - 1)) * fx_multiplier"
    margin = economics.unit_margin_pre_ads(
        "asp_7d * asp_multiplier",
        None,
        unit_cost,
        "fba_fee",
        "referral_fee_pct",
        "returns_cost",
        "promo_drag",
    )
    conversion_rate = f"{literal(advertising.conversion_rate)} * cvr_multiplier"
    cpc = "cpc_p70 * cpc_multiplier"
    return cross_join_parameters(
        inputs_df, conform_to_schema(scenarios_df, SCENARIOS), "product_id"
    ).select(
        "product_id",
        "scenario_name",
        *to_aliased_columns(
            unit_margin_pre_ads=margin,
            breakeven_cpc=economics.breakeven_cpc(margin, conversion_rate),
            stressed_cpc=cpc,
            mos_cpc_ratio=economics.mos_cpc_ratio(
                margin, conversion_rate, cpc, advertising.safety_factor
            ),
        ),
    )


def summarize_worst_cases(
    stressed_df: DataFrame, thresholds: GateThresholds
) -> DataFrame:
    """Return each product's total and passing scenario counts, and its lowest margin and margin of safety."""
    return stressed_df.groupBy("product_id").agg(
        *to_aliased_columns(
            scenario_count="count(scenario_name)",
            scenarios_passed=f"count_if({build_gate_checks(thresholds)['gate_pass']})",
            worst_margin="min(unit_margin_pre_ads)",
            worst_mos_ratio="min(mos_cpc_ratio)",
        )
    )
