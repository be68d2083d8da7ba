"""Test preparation, demand and data quality jobs on small inputs against hand-calculated results."""

from __future__ import annotations

import datetime as dt

import pytest

from product_signals import plans
from product_signals.sources.schemas import (
    COSTS,
    DATED_TABLES,
    FEED,
    HISTORIES,
    KEYWORDS,
    PPC,
    PRICING,
    PRODUCTS,
    PROFITS,
    REVIEWS,
    SEARCH,
    SOCIAL,
)
from tests.support import (
    CUTOFF,
    INF,
    NAN,
    ago,
    assert_rows_equal,
    make_feed_record,
    write_tables,
)

FEBRUARY = dt.date(2024, 2, 1)
MARCH = dt.date(2024, 3, 1)
CUTOFF_ANCHOR_ROWS = [(None, "a", CUTOFF, 1)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables: job(spark, write_tables(tmp_path, tables))


def test_landed_cost_fills_missing_values_without_overwriting_quotes(run):
    cases = [("quoted", 1.0, 9.5), ("filled", 1.0, NAN), (None, None, None)]
    costs = [
        (product, CUTOFF, 5.0, 2.0, duties, 0.0, 0.0, landed_cost)
        for product, duties, landed_cost in cases
    ]
    expected = [
        ("quoted", CUTOFF, 8.0, 9.5, False),
        ("filled", CUTOFF, 8.0, 8.0, True),
        (None, CUTOFF, None, None, False),
    ]
    assert_rows_equal(run(plans.landed_cost, {COSTS: costs}), expected)


def test_cpc_bands_depend_only_on_median(run):
    ppc_rows = [
        ("p", keyword, CUTOFF, median, 7.0, 7.0, 0.1)
        for keyword, median in [("a", 2.0), ("b", -1.0), ("c", INF)]
    ]
    expected = [("a", 2.0, 2.2, 2.5), ("b", -1.0, -1.1, -1.25), ("c", None, None, None)]
    assert_rows_equal(
        run(plans.cpc_bands, {PPC: ppc_rows}).drop("product_id", "date"), expected
    )


def test_profit_label_is_null_for_missing_profit(run):
    profits = [
        ("a", CUTOFF, 0.01),
        ("b", None, 0.0),
        ("c", CUTOFF, NAN),
        (None, CUTOFF, -3.0),
    ]
    expected = [
        ("a", CUTOFF, 0.01, True),
        ("b", None, 0.0, False),
        ("c", CUTOFF, None, None),
        (None, CUTOFF, -3.0, False),
    ]
    assert_rows_equal(run(plans.profit_label, {PROFITS: profits}), expected)


def test_demand_weighted_cpc_uses_cpc_as_of_search_date(run):
    volumes = [("a", 40, 5), ("a", 9, 10), ("a", 2, 30), ("b", 2, 7), ("a", 0, -1)]
    costs = [("a", 35, 1.0), ("a", 2, 3.0), ("b", 5, 0.0)]
    searches = [("p", keyword, ago(age), volume) for keyword, age, volume in volumes]
    ppc_rows = [
        ("p", keyword, ago(age), 0.1, cpc, 9.0, 0.1) for keyword, age, cpc in costs
    ]
    result_df = run(plans.demand_weighted_cpc, {SEARCH: searches, PPC: ppc_rows})
    assert_rows_equal(
        result_df, [("p", FEBRUARY, 5, 0, None), ("p", MARCH, 47, 40, 2.5)]
    )


def test_price_spread_compares_per_marketplace_means(run):
    offers = [
        (6, "a", 10, True),
        (0, "a", 20, None),
        (1, "b", 30, False),
        (1, None, 0, True),
        (7, "c", 99, True),
    ]
    prices = [("p", ago(age), *offer) for age, *offer in offers]
    result_df = run(
        plans.marketplace_price_spread, {SEARCH: CUTOFF_ANCHOR_ROWS, PRICING: prices}
    )
    assert_rows_equal(result_df, [("p", 15.0, 2, 15.0, 30.0, 0.5)])


def test_monthly_volume_covers_365_days(run):
    searches = [
        ("p", "a", ago(age), volume)
        for age, volume in [(0, 5), (0, -1), (30, None), (364, 2), (365, 100)]
    ]
    assert_rows_equal(
        run(plans.monthly_volume, {SEARCH: searches}),
        [("p", MARCH, 4, 2), ("p", dt.date(2023, 4, 1), 2, 1)],
    )


def test_daily_sums_are_null_only_when_source_has_no_rows(run):
    searches = [("p", "a", CUTOFF, 2), ("p", None, CUTOFF, 3), ("p", "a", ago(1), None)]
    mentions = [("p", ago(age), 1, 2, None, 4, 0.1) for age in (-1, 0, 2)]
    expected = [("p", CUTOFF, 5, 7), ("p", ago(1), 0, None), ("p", ago(2), None, 7)]
    assert_rows_equal(
        run(plans.daily_signal_sums, {SEARCH: searches, SOCIAL: mentions}), expected
    )


def test_rollup_aggregates_at_every_level(run):
    searches = [
        ("a", "k", CUTOFF, 1),
        ("a", "k", ago(1), 2),
        ("b", "k", CUTOFF, 10),
        ("unlisted", "k", CUTOFF, 100),
    ]
    products = [
        ("a", None, "Acme", None, "Home", None),
        ("b", None, None, None, "Home", None),
    ]
    expected = [
        ("brand", "Home", "Acme", 3, 1),
        ("brand", "Home", "unknown", 10, 1),
        ("brand", "unknown", "unknown", 100, 1),
        ("category", "Home", "(all)", 13, 2),
        ("category", "unknown", "(all)", 100, 1),
        ("total", "(all)", "(all)", 113, 3),
    ]
    result_df = run(
        plans.category_demand_rollup, {SEARCH: searches, PRODUCTS: products}
    )
    assert_rows_equal(result_df, [(MARCH, *row) for row in expected])


def test_demand_uses_latest_intent_for_exact_keyword_match(run):
    searches = [
        ("p", "lamp", CUTOFF, 1),
        ("q", "lamp", CUTOFF, 2),
        ("p", "Lamp", CUTOFF, 10),
        ("p", None, CUTOFF, 20),
    ]
    feed = [
        make_feed_record(2, 0, KEYWORDS, keyword="lamp", locale="de", intent="learn"),
        make_feed_record(1, 5, KEYWORDS, keyword="lamp", intent="buy"),
    ]
    result_df = run(plans.demand_by_keyword_intent, {SEARCH: searches, FEED: feed})
    assert_rows_equal(
        result_df,
        [(MARCH, "unknown", "buy", 3, 1), (MARCH, "unknown", "unknown", 30, 1)],
    )


def test_top_keywords_meet_minimum_search_share(run):
    volumes = [
        ("head", 9971),
        ("just", 10),
        ("just", 10),
        ("tail", 9),
        ("head", -1),
        (None, 500),
    ]
    result_df = run(
        plans.approx_top_keywords,
        {SEARCH: [(None, keyword, None, volume) for keyword, volume in volumes]},
    )
    assert_rows_equal(result_df, [("head", 9971, 10_000), ("just", 20, 10_000)])


def test_buzz_lead_lag_correlates_mentions_with_searches_per_lag(run):
    mentions = [
        ("p", ago(age), count, 0, 0, 0, 0.1)
        for age, count in [(40, 1), (30, 2), (20, 6)]
    ]
    volumes = [
        (40, 5),
        (30, 5),
        (20, 5),
        (38, 10),
        (28, 20),
        (18, 60),
        (37, 6),
        (27, 5),
        (17, 1),
        (36, 1),
        (26, 2),
    ]
    searches = [("p", "a", ago(age), volume) for age, volume in volumes]
    result_df = run(plans.buzz_lead_lag, {SOCIAL: mentions, SEARCH: searches})
    assert_rows_equal(
        result_df, [("p", 0, 3, None), ("p", 2, 3, 1.0), ("p", 3, 3, -1.0)]
    )


def test_freshness_reports_tables_ahead_of_or_behind_cutoff(run):
    reviews = [("p", ago(-2), 1, 4.0), ("P", ago(9), 1, 4.0), ("p", None, 1, 4.0)]
    tables = {
        SEARCH: CUTOFF_ANCHOR_ROWS,
        REVIEWS: reviews,
        PROFITS: [("p", ago(3), 1.0)],
    }
    expected = [
        (SEARCH, 1, 0, CUTOFF, CUTOFF, 0, 0),
        (REVIEWS, 3, 2, ago(9), ago(-2), 2, 1),
        (PROFITS, 1, 1, ago(3), ago(3), -3, 0),
        *(
            (table, 0, 0, None, None, None, 0)
            for table in DATED_TABLES
            if table not in tables
        ),
    ]
    assert_rows_equal(run(plans.history_freshness, tables), expected)


def test_coverage_lists_missing_sources_per_product(run):
    tables = {
        SEARCH: [("p", None, None, None)] * 2,
        REVIEWS: [("p", CUTOFF, 1, 4.0)],
        PRODUCTS: [("P", *[None] * 5)],
    }
    missing_sources = (
        "keyword_competition_stats,marketplace_fees,marketplace_pricing,ppc_estimates,retail_readiness_scores,"
        "social_mention_history,unit_costs"
    )
    expected = [
        ("p", False, 2, missing_sources),
        ("P", True, 0, ",".join(sorted(HISTORIES))),
    ]
    assert_rows_equal(run(plans.source_coverage, tables), expected)


def test_review_count_drops_flag_recovery(run):
    counts = [(9, 50), (8, 0), (7, 50), (7, 3), (6, None), (5, 40), (4, 45), (0, 44)]
    result_df = run(
        plans.review_count_drops,
        {REVIEWS: [("p", ago(age), count, 4.0) for age, count in counts]},
    )
    expected = [
        ("p", ago(8), ago(9), 50, 0, True),
        ("p", ago(5), ago(7), 50, 40, False),
        ("p", CUTOFF, ago(4), 45, 44, None),
    ]
    assert_rows_equal(result_df, expected)
