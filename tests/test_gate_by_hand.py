"""Tests for the economics gate and its downstream jobs against a small, hand-calculated product catalog.

Every product has a 10% referral fee and 4 in other charges, so its margin is ``0.9 * price - cost - 4``. Its margin
of safety (MoS) is ``0.8 * 0.05 * margin / cpc``.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

import pytest

from product_signals import plans
from product_signals.settings import Settings, GateThresholds
from product_signals.sources.schemas import (
    COSTS,
    FEED,
    FEES,
    PPC,
    PRICING,
    PRODUCTS,
    PROFITS,
    READINESS,
    SCENARIOS,
    SEARCH,
)
from tests.support import (
    CUTOFF,
    NAN,
    ago,
    assert_rows_equal,
    make_feed_record,
    write_tables,
)

FEBRUARY = dt.date(2024, 2, 1)
MARCH = dt.date(2024, 3, 1)


class Product(NamedTuple):
    price: float | None
    cost: float
    cpc: float
    searches: int = 1
    images: int = 9
    category: str | None = "Home"


SHOP = {
    "star": Product(40, 12, 0.5, searches=100),  # Margin 20, MoS 1.6.
    "edge": Product(
        20, 6 + 5e-10, 0.25, searches=300
    ),  # Margin within 1e-9 of 8, MoS 1.28.
    "short": Product(20, 6 + 1e-6, 0.25),  # Margin just under 8.
    "dear": Product(40, 12, 1.0),  # Margin 20, MoS 0.8.
    "unready": Product(40, 12, 0.5, searches=900, images=2, category=None),
    "unpriced": Product(None, 12, 0.5),
}


def make_product_tables(products):
    """Build input tables with searches and prices at the cutoff, and costs, fees, CPCs and audits 20 days earlier."""
    items = products.items()
    return {
        SEARCH: [(name, "a", CUTOFF, product.searches) for name, product in items],
        PRICING: [
            (name, CUTOFF, "m", product.price, True)
            for name, product in items
            if product.price
        ],
        COSTS: [
            (name, ago(20), 1.0, 2.0, 0.0, 0.5, 0.5, product.cost)
            for name, product in items
        ],
        FEES: [(name, ago(20), 3.0, 0.1) for name in products],
        PPC: [
            (name, "a", ago(20), 0.1, product.cpc, 9.0, 0.1) for name, product in items
        ],
        READINESS: [
            (name, ago(20), product.images, True, 1.0, 0.95) for name, product in items
        ],
        PRODUCTS: [
            (name, None, None, None, product.category, None) for name, product in items
        ],
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    profits = [
        ("star", CUTOFF, 50.0),
        ("star", CUTOFF, 90.0),
        ("edge", CUTOFF, 0.0),
        ("dear", CUTOFF, 30.0),
        ("short", CUTOFF, NAN),
        ("unpriced", CUTOFF, -10.0),
        ("star", ago(40), 7.0),
    ]
    scenarios = [
        make_feed_record(1, 0, SCENARIOS, scenario_name="clicks", cpc_multiplier=9),
        make_feed_record(2, 1, SCENARIOS, scenario_name="clicks", cpc_multiplier=2),
        make_feed_record(
            3, 0, SCENARIOS, scenario_name="freight", freight_multiplier=2
        ),
        make_feed_record(4, 0, SCENARIOS, scenario_name="broken", fx_multiplier=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        {**make_product_tables(SHOP), PROFITS: profits, FEED: scenarios},
    )


def test_gate_tolerates_rounding_error_and_rejects_null_metrics(spark, shop):
    expected = [
        ("star", 20, 1.6, True, True, True),
        ("edge", 8, 1.28, True, True, True),
        ("short", 7.999999, 1.27999984, False, True, False),
        ("dear", 20, 0.8, True, False, False),
        ("unready", 20, 1.6, True, True, True),
        ("unpriced", None, None, False, False, False),
    ]
    assert_rows_equal(plans.threshold_gate(spark, shop), expected)


@pytest.mark.parametrize(
    ("ratio", "margin", "passing"),
    [
        (0.8, 20.0, ["star", "dear", "unready"]),
        (1.2, 7.0, ["star", "edge", "short", "unready"]),
        (1.61, 0.0, []),
    ],
)
def test_gate_uses_configured_thresholds(spark, shop, ratio, margin, passing):
    settings = Settings(
        thresholds=GateThresholds(mos_cpc_ratio=ratio, unit_margin_min=margin)
    )
    gate_df = plans.threshold_gate(spark, shop, settings=settings)
    assert_rows_equal(gate_df.filter("gate_pass").select("product_id"), zip(passing))


def test_gate_targets_include_min_price_for_unpriced_product(spark, shop):
    # A CPC of 0.5 requires a margin of 0.5 * 1.15 / 0.04 = 14.375, so the price net of referral fee must be 30.375.
    targets_df = plans.gate_targets(spark, shop).filter(
        "product_id IN ('star', 'unpriced')"
    )
    expected = [
        ("star", True, 40, 33.75, 12, 17.625, 0.5, 0.8 / 1.15),
        ("unpriced", False, None, 33.75, 12, None, 0.5, None),
    ]
    assert_rows_equal(targets_df, expected)


def test_gate_passes_at_each_target_and_fails_just_beyond_it(spark, shop, tmp_path):
    cases = {}
    for row in plans.gate_targets(spark, shop).collect():
        limits = (
            ("price", row.min_price, -1),
            ("cost", row.max_unit_cost, 1),
            ("cpc", row.max_cpc_p70, 1),
        )
        for field, limit, fail_direction in limits:
            for step in (0, 1) if limit is not None else ():
                product = SHOP[row.product_id]._replace(
                    **{field: limit + step * fail_direction * 1e-5}
                )
                cases[f"{'beyond' if step else 'at'} {field} of {row.product_id}"] = (
                    product
                )
    gate_df = plans.threshold_gate(
        spark, write_tables(tmp_path, make_product_tables(cases))
    )
    assert len(cases) == 30
    assert_rows_equal(
        gate_df.select("product_id", "gate_pass"),
        [(name, name.startswith("at")) for name in cases],
    )


def test_funnel_counts_products_remaining_after_each_stage(spark, shop):
    assert_rows_equal(
        plans.gate_funnel(spark, shop),
        [("Home", 5, 4, 3, 2, 2), ("unknown", 1, 1, 1, 1, 0)],
    )


def test_shortlist_ranks_ready_products_that_pass_gate(spark, shop):
    expected = [("Home", 1, "edge", 300, 8, 1.28), ("Home", 2, "star", 100, 20, 1.6)]
    assert_rows_equal(plans.launch_shortlist(spark, shop), expected)


def test_shortlist_keeps_top_ten_and_breaks_ties_by_id(spark, tmp_path):
    tied_products = dict.fromkeys("abcdefghijkZ", SHOP["star"])
    shortlist_df = plans.launch_shortlist(
        spark, write_tables(tmp_path, make_product_tables(tied_products))
    )
    assert_rows_equal(
        shortlist_df.select("shortlist_rank", "product_id"), enumerate("Zabcdefghi", 1)
    )


def test_worst_margin_and_worst_mos_can_come_from_different_scenarios(spark, shop):
    # Doubling CPC halves the MoS, and doubling freight reduces the margin by 2.
    worst_case_df = plans.stress_worst_case(spark, shop).filter(
        "product_id IN ('star', 'edge', 'unpriced')"
    )
    assert_rows_equal(
        worst_case_df,
        [
            ("star", 2, 1, 18, 0.8),
            ("edge", 2, 0, 6, 0.64),
            ("unpriced", 2, 0, None, None),
        ],
    )


def test_daily_economics_and_gate_transitions_reflect_price_and_cost_changes(
    spark, tmp_path
):
    tables = make_product_tables({"p": SHOP["star"]})
    prices = [(21, 50), (15, 30), (14, 50), (7, 20), (0, 50)]
    tables[PRICING] = [
        ("p", ago(days_ago), "m", price, True) for days_ago, price in prices
    ]
    tables[COSTS].append(("p", ago(1), 11.0, 2.0, 0.0, 0.5, 0.5, None))
    data_dir = write_tables(tmp_path, tables)
    expected = [
        (15, 40, 20, 1.6),
        (14, 40, 20, 1.6),
        (7, 20, 2, 0.16),
        (0, 50, 30, 2.4),
    ]
    assert_rows_equal(
        plans.daily_unit_economics(spark, data_dir),
        [
            ("p", ago(days_ago), price, margin, 0.5, mos_ratio)
            for days_ago, price, margin, mos_ratio in expected
        ],
    )
    assert_rows_equal(
        plans.gate_transitions(spark, data_dir),
        [("p", ago(7), False, ago(14)), ("p", CUTOFF, True, ago(7))],
    )


def test_keyword_cpc_is_compared_with_product_safe_bid(spark, tmp_path):
    keyword_cpcs = [
        ("a", 9, 9.0),
        ("a", 2, 0.8),
        ("a", -1, 9.0),
        ("b", 300, 1.6),
        ("free", 0, 0.0),
        (None, 0, 1.0),
    ]
    tables = make_product_tables({"p": SHOP["star"]})
    tables[PPC] = [
        ("p", keyword, ago(days_ago), 0.1, cpc, 9.0, 0.1)
        for keyword, days_ago, cpc in keyword_cpcs
    ]
    expected = [
        ("p", "a", ago(2), 0.8, 0.8, 1.0, True),
        ("p", "b", ago(300), 1.6, 0.8, 0.5, False),
        ("p", "free", CUTOFF, 0.0, 0.8, None, False),
    ]
    assert_rows_equal(
        plans.keyword_ad_safety(spark, write_tables(tmp_path, tables)), expected
    )
