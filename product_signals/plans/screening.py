"""Screen products for launch and stress test their unit economics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.demand import TREND_MOMENTUM
from product_signals.features.economics import ECONOMICS_INPUTS, build_economics_family
from product_signals.features.listing import build_readiness_family
from product_signals.features.screening import (
    compute_gate_limits,
    build_standard_scenarios,
    compute_scenario_economics,
    add_gate_flags,
    summarize_worst_cases,
)
from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.catalog import with_catalog_attributes
from product_signals.operators.timeseries import DateLike, date_window_clause
from product_signals.plans.economics import daily_unit_economics
from product_signals.plans.inputs import (
    compute_family_at_cutoff,
    load_tables_with_cutoff,
)
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.feed import latest_records
from product_signals.sources.schemas import FEED, PRODUCTS, SCENARIOS
from product_signals.sources.tables import read_table

SHORTLIST_SIZE = 10


def threshold_gate(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag whether each tracked product meets the minimum unit margin and minimum margin of safety."""
    features_df = compute_family_at_cutoff(
        spark,
        data_dir,
        TREND_MOMENTUM + build_economics_family(settings.advertising),
        cutoff,
    )
    return add_gate_flags(
        features_df.selectExpr("product_id", "unit_margin_pre_ads", "mos_cpc_ratio"),
        settings.thresholds,
    )


def launch_shortlist(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
    top_n: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return the ``top_n`` most searched products per category among those that pass the gate and readiness checks."""
    rank_sql = "row_number() OVER (PARTITION BY category ORDER BY trend_sum_30d DESC, product_id) AS shortlist_rank"
    return (
        _screen_products(spark, data_dir, cutoff, settings)
        .filter("gate_pass AND readiness_pass")
        .selectExpr(
            "category",
            rank_sql,
            "product_id",
            "trend_sum_30d",
            "unit_margin_pre_ads",
            "mos_cpc_ratio",
        )
        .filter(f"shortlist_rank <= {top_n}")
    )


def gate_funnel(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the tracked products per category that remain after each screening stage."""
    stage_counts = to_aliased_columns(
        tracked="count(*)",
        with_margin="count(unit_margin_pre_ads)",
        passed_margin="count_if(margin_ok)",
        passed_gate="count_if(gate_pass)",
        ready="count_if(gate_pass AND readiness_pass)",
    )
    return (
        _screen_products(spark, data_dir, cutoff, settings)
        .groupBy("category")
        .agg(*stage_counts)
    )


def gate_targets(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the minimum price, maximum unit cost and maximum CPC at which each product with costs passes the gate.

    Each target holds the other two values constant, which shows whether to reprice, renegotiate or bid lower.
    """
    inputs_df = compute_family_at_cutoff(
        spark,
        data_dir,
        ECONOMICS_INPUTS + build_economics_family(settings.advertising),
        cutoff,
    )
    return compute_gate_limits(inputs_df, settings.thresholds, settings.advertising)


def gate_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the dates on which a product started or stopped passing the gate."""
    window_clause = date_window_clause()
    return (
        add_gate_flags(
            daily_unit_economics(spark, data_dir, settings), settings.thresholds
        )
        .selectExpr(
            "*",
            f"lag(gate_pass) {window_clause} AS passed_before",
            f"lag(date) {window_clause} AS previous_date",
        )
        .filter("gate_pass != passed_before")
        .selectExpr("product_id", "date", "gate_pass", "previous_date")
    )


def stress_scenarios(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """Compute each product's economics under higher CPC, lower conversion and higher freight, or custom scenarios."""
    if scenarios is None:
        scenarios = build_standard_scenarios(spark, settings.stress)
    inputs_df = compute_family_at_cutoff(spark, data_dir, ECONOMICS_INPUTS, cutoff)
    return compute_scenario_economics(
        inputs_df, scenarios, settings.advertising
    ).filter("scenario_name IS NOT NULL")


def stress_worst_case(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each product's worst case across the scenarios configured in the feed, and how many it passes."""
    scenarios_df = latest_records(
        read_table(spark, data_dir, FEED), SCENARIOS, ["scenario_name"]
    )
    inputs_df = compute_family_at_cutoff(spark, data_dir, ECONOMICS_INPUTS, cutoff)
    return summarize_worst_cases(
        compute_scenario_economics(inputs_df, scenarios_df, settings.advertising),
        settings.thresholds,
    )


def _screen_products(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None, settings: Settings
) -> DataFrame:
    """Return the tracked products with their category, demand features, gate flags and listing readiness checks."""
    family = (
        TREND_MOMENTUM
        + build_economics_family(settings.advertising)
        + build_readiness_family(settings.readiness)
    )
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, [*family.tables, PRODUCTS], cutoff
    )
    return with_catalog_attributes(
        add_gate_flags(family.at(tables, cutoff_date), settings.thresholds),
        tables[PRODUCTS],
        "category",
    )
