"""Pricing, cost, cost-per-click (CPC) and margin metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.economics import (
    MIN_AFFORDABLE_RATIO,
    AVERAGE_PRICE,
    CPC_DELTAS,
    ECONOMICS_INPUTS,
    PRICE_DAYS,
    select_cpc_columns,
    build_economics_family,
    compute_max_safe_bids,
)
from product_signals.functions.expressions import (
    finite_or_null,
    to_aliased_columns,
    is_at_least,
)
from product_signals.operators.catalog import with_catalog_attributes
from product_signals.operators.frames import nullify_non_finite
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.operators.timeseries import (
    PRODUCT_KEYWORD_KEY,
    PRODUCT_MARKETPLACE_KEY,
    DateLike,
    asof_join,
    collapse_constant_runs,
    daily_sum,
    top_row_per_key,
    drop_null_keys,
    latest_rows,
    point_in_time,
    trailing_window,
)
from product_signals.operators.trailing import PRODUCT_DAY_KEY
from product_signals.plans.inputs import (
    compute_family_at_cutoff,
    load_tables_with_cutoff,
)
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.schemas import COSTS, PPC, PRICING, PRODUCTS, SEARCH
from product_signals.sources.tables import read_table, read_tables

CPC_QUANTILES = {"p50": 0.5, "p70": 0.7, "p90": 0.9}
# KLL sketch size, which keeps the rank error within about 0.3%.
SKETCH_SIZE = 1_000


def unit_economics(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the unit margin, breakeven CPC and margin of safety for each product with cost data."""
    return compute_family_at_cutoff(
        spark, data_dir, build_economics_family(settings.advertising), cutoff
    )


def daily_unit_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute unit margin and margin of safety for every date with an offer, using point-in-time costs and fees."""
    family = (
        AVERAGE_PRICE + ECONOMICS_INPUTS + build_economics_family(settings.advertising)
    )
    return (
        family.on(read_tables(spark, data_dir, family.tables))
        .filter("cost_date IS NOT NULL")
        .selectExpr(
            *PRODUCT_DAY_KEY,
            "asp_7d",
            "unit_margin_pre_ads",
            "cpc_p70",
            "mos_cpc_ratio",
        )
    )


def cpc_deltas(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's CPC and its change over one and two weeks."""
    return compute_family_at_cutoff(spark, data_dir, CPC_DELTAS, cutoff)


def keyword_ad_safety(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the latest CPC of each product-keyword pair with the product's maximum safe bid."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, ECONOMICS_INPUTS.tables, cutoff
    )
    cpc_history = point_in_time(select_cpc_columns(tables[PPC]), cutoff_date)
    bids = compute_max_safe_bids(tables, cutoff_date, settings.advertising)
    hot_keys = find_hot_keys(cpc_history, "product_id")
    return salted_join(
        latest_rows(cpc_history, PRODUCT_KEYWORD_KEY),
        bids,
        ["product_id"],
        hot_keys,
        "keyword",
        "left",
    ).selectExpr(
        *PRODUCT_KEYWORD_KEY,
        "date AS cpc_date",
        "cpc_p70",
        "max_cpc",
        "IF(cpc_p70 > 0, max_cpc / cpc_p70, NULL) AS mos_cpc_ratio",
        f"{is_at_least('mos_cpc_ratio', MIN_AFFORDABLE_RATIO)} AS within_mos",
    )


def demand_weighted_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly CPC weighted by search volume, using keyword CPCs as of the search date."""
    tables = read_tables(spark, data_dir, [SEARCH, PPC])
    searches = daily_sum(
        tables[SEARCH].filter("search_volume > 0"),
        ["search_volume"],
        "searches",
        PRODUCT_KEYWORD_KEY,
    )
    cpc_filter = "FILTER (WHERE match.cpc_p70 > 0)"
    return (
        asof_join(searches, select_cpc_columns(tables[PPC]), PRODUCT_KEYWORD_KEY)
        .groupBy("product_id", *to_aliased_columns(month_start="trunc(date, 'month')"))
        .agg(
            *to_aliased_columns(
                search_volume="sum(searches)",
                priced_volume=f"coalesce(sum(searches) {cpc_filter}, 0)",
                weighted_cpc=f"sum(searches * match.cpc_p70) {cpc_filter} / sum(searches) {cpc_filter}",
            )
        )
    )


def approx_cpc_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 70th and 90th percentiles of median CPC per category and month.

    Rows are pre-aggregated into KLL sketches per product and month, which are merged after the catalog join.
    """
    tables = read_tables(spark, data_dir, [PPC, PRODUCTS])
    product_months = (
        drop_null_keys(tables[PPC])
        .filter(f"{finite_or_null('cpc_p50')} > 0")
        .groupBy("product_id", *to_aliased_columns(month_start="trunc(date, 'month')"))
        .agg(
            *to_aliased_columns(
                value_count="count(*)",
                sketch=f"kll_sketch_agg_double(cpc_p50, {SKETCH_SIZE})",
            )
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {rank}D) AS {name}"
        for name, rank in CPC_QUANTILES.items()
    )
    return (
        with_catalog_attributes(product_months, tables[PRODUCTS], "category")
        .groupBy("category", "month_start")
        .agg(
            *to_aliased_columns(
                value_count="sum(value_count)",
                sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
            )
        )
        .selectExpr("category", "month_start", "value_count", *quantile_exprs)
    )


def cost_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 intervals of each product's unit cost. ``valid_to`` is exclusive, or null if open-ended."""
    costs = nullify_non_finite(drop_null_keys(read_table(spark, data_dir, COSTS)))
    daily_costs = top_row_per_key(
        costs,
        PRODUCT_DAY_KEY,
        [column for column in costs.columns if column not in PRODUCT_DAY_KEY],
    )
    return collapse_constant_runs(
        daily_costs.selectExpr(*PRODUCT_DAY_KEY, "coalesce(landed, cogs) AS unit_cost"),
        "unit_cost",
    ).selectExpr(
        "product_id",
        "first_date AS valid_from",
        "next_date AS valid_to",
        "unit_cost",
        "observed_days",
    )


def marketplace_price_spread(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's 7-day average price, lowest and highest marketplace average, and in-stock rate."""
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, [PRICING], cutoff)
    marketplace_price = "nvl2(marketplace, price_sum / offers, NULL)"
    return (
        trailing_window(drop_null_keys(tables[PRICING]), cutoff_date, PRICE_DAYS)
        .filter(f"{finite_or_null('price')} IS NOT NULL")
        .groupBy(*PRODUCT_MARKETPLACE_KEY)
        .agg(
            *to_aliased_columns(
                price_sum="sum(price)", offers="count(*)", in_stock="count_if(in_stock)"
            )
        )
        .groupBy("product_id")
        .agg(
            *to_aliased_columns(
                asp_7d="sum(price_sum) / sum(offers)",
                marketplace_count="count(marketplace)",
                low_price=f"min({marketplace_price})",
                high_price=f"max({marketplace_price})",
                in_stock_share="sum(in_stock) / sum(offers)",
            )
        )
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a product had no in-stock offer on a marketplace, with their restock dates."""
    daily_stock = (
        drop_null_keys(read_table(spark, data_dir, PRICING), PRODUCT_MARKETPLACE_KEY)
        .filter("in_stock IS NOT NULL")
        .groupBy(*PRODUCT_MARKETPLACE_KEY, "date")
        .agg(*to_aliased_columns(in_stock="bool_or(in_stock)"))
    )
    return (
        collapse_constant_runs(daily_stock, "in_stock", PRODUCT_MARKETPLACE_KEY)
        .filter("NOT in_stock")
        .selectExpr(
            *PRODUCT_MARKETPLACE_KEY,
            "first_date AS start_date",
            "last_date AS end_date",
            "observed_days",
            "next_date AS restocked_on",
        )
    )
