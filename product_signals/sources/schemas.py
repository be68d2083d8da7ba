"""Declared schemas for all tables. They are enforced by readers and validation, not by the storage layer."""

from __future__ import annotations

from dataclasses import dataclass

SEARCH = "search_trend_history"
REVIEWS = "review_history"
SOCIAL = "social_mention_history"
PRICING = "marketplace_pricing"
COSTS = "unit_costs"
FEES = "marketplace_fees"
PPC = "ppc_estimates"
READINESS = "retail_readiness_scores"
COMPETITION = "keyword_competition_stats"
PROFITS = "profit_labels"
PRODUCTS = "products"
KEYWORDS = "keywords"
SCENARIOS = "stress_test_configs"
MODEL_RUNS = "model_runs"
PREDICTIONS = "predictions"
FEED = "connector_feed"

HISTORIES = (SEARCH, REVIEWS, SOCIAL, PRICING, COSTS, FEES, PPC, READINESS, COMPETITION)
DATED_TABLES = (*HISTORIES, PROFITS)
RAW_TABLES = (*DATED_TABLES, PRODUCTS)
FEED_TARGETS = (*RAW_TABLES, KEYWORDS, SCENARIOS)


@dataclass(frozen=True)
class Field:
    """A column definition. ``nullable`` allows nulls; an ``optional`` column is filled with ``default`` if missing."""

    name: str
    data_type: str
    nullable: bool = False
    optional: bool = False
    default: float | None = None


def _required_fields(**types: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name, data_type in types.items())


def _nullable_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, data_type, nullable=True) for name, data_type in types.items()
    )


def _optional_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, data_type, nullable=True, optional=True)
        for name, data_type in types.items()
    )


def _multiplier_fields(*prefixes: str) -> tuple[Field, ...]:
    return tuple(
        Field(f"{prefix}_multiplier", "double", optional=True, default=1.0)
        for prefix in prefixes
    )


SCHEMAS: dict[str, tuple[Field, ...]] = {
    SEARCH: _required_fields(
        product_id="string", keyword="string", date="date", search_volume="bigint"
    ),
    REVIEWS: _required_fields(
        product_id="string", date="date", total_reviews="bigint", rating_avg="double"
    ),
    SOCIAL: _required_fields(
        product_id="string",
        date="date",
        tiktok_mentions="bigint",
        ig_mentions="bigint",
        yt_mentions="bigint",
        reddit_mentions="bigint",
        engagement_rate="double",
    ),
    PRICING: _required_fields(
        product_id="string",
        date="date",
        marketplace="string",
        price="double",
        in_stock="boolean",
    ),
    COSTS: (
        *_required_fields(product_id="string", date="date"),
        *_required_fields(
            cogs="double",
            freight="double",
            duties="double",
            returns_cost="double",
            promo_drag="double",
        ),
        *_optional_fields(landed="double"),
    ),
    FEES: _required_fields(
        product_id="string", date="date", fba_fee="double", referral_fee_pct="double"
    ),
    PPC: _required_fields(
        product_id="string",
        keyword="string",
        date="date",
        cpc_p50="double",
        cpc_p70="double",
        cpc_p90="double",
        click_share="double",
    ),
    READINESS: _required_fields(
        product_id="string",
        date="date",
        images_count="bigint",
        has_video="boolean",
        aplus_score="double",
        keyword_coverage_pct="double",
    ),
    COMPETITION: _required_fields(
        product_id="string",
        date="date",
        sov_top_competitors="double",
        top10_competitor_reviews_avg="double",
        ppc_intensity_score="double",
        parity_risk="boolean",
    ),
    PROFITS: (
        *_required_fields(product_id="string"),
        *_nullable_fields(date="date", net_profit_30d="double"),
    ),
    PRODUCTS: (
        *_required_fields(product_id="string"),
        *_optional_fields(
            asin="string",
            brand="string",
            title="string",
            category="string",
            first_instock_date="date",
        ),
    ),
    KEYWORDS: (
        *_required_fields(keyword="string"),
        *_optional_fields(locale="string", marketplace="string", intent="string"),
    ),
    SCENARIOS: (
        *_required_fields(scenario_name="string"),
        *_multiplier_fields("cpc", "cvr", "asp", "freight", "fx"),
    ),
    MODEL_RUNS: (
        *_required_fields(
            run_id="string",
            run_ts="timestamp",
            data_cutoff_date="date",
            model_version="string",
        ),
        *_optional_fields(notes="string"),
    ),
    PREDICTIONS: (
        *_required_fields(
            run_id="string", product_id="string", date="date", p_profit="double"
        ),
        *_optional_fields(
            net_profit_p50="double",
            net_profit_p90="double",
            shap_top5_json="string",
            decision="string",
        ),
    ),
    FEED: (
        *_required_fields(record_id="bigint", received_at="timestamp"),
        *_nullable_fields(target_table="string", payload="string"),
    ),
}


class SchemaError(ValueError):
    """Raised when a table is missing or does not match its expected schema."""


def column_names(table: str) -> list[str]:
    """Return the table's declared column names, in schema order."""
    return [field.name for field in SCHEMAS[table]]


def column_types(table: str) -> dict[str, str]:
    """Return the table's declared column types by name, in schema order."""
    return {field.name: field.data_type for field in SCHEMAS[table]}
