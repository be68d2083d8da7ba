"""Tests for hand-calculated feature values and feature table invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from product_signals.features.demand import TREND_MOMENTUM, TREND_SLOPE
from product_signals.features.economics import build_economics_family
from product_signals.features.listing import build_readiness_family
from product_signals.features.social import SOCIAL_ENGAGEMENT
from product_signals.features.table import (
    FEATURE_SCHEMA,
    build_feature_history,
    build_feature_table,
)
from product_signals.settings import AdvertisingSettings, ReadinessRules, Settings
from product_signals.sources.schemas import (
    COSTS,
    FEES,
    HISTORIES,
    PPC,
    PRICING,
    READINESS,
    REVIEWS,
    SEARCH,
    SOCIAL,
)
from product_signals.sources.tables import read_tables
from tests.support import CUTOFF, NAN, ago, assert_rows_equal, frame, write_tables

# Each product is one test case. Cases unrelated to search get one search row so they appear in the feature table.
EXPECTED = {
    "edges": {
        "trend_sum_30d": 210,
        "trend_sum_7d": 180,
        "trend_sum_3d": 110,
        "trend_pct_7_vs_30_norm": 3.673469,
        "trend_pct_3_vs_7_norm": 1.425926,
        "trend_accel_7to3": 0.388169,
    },
    "quiet week": {
        "trend_sum_30d": 5,
        "trend_sum_7d": None,
        "trend_accel_7to3": None,
        "trend_slope_90d": None,
    },
    "null volume": {
        "trend_sum_30d": 0,
        "trend_sum_3d": 0,
        "trend_pct_7_vs_30_norm": None,
    },
    "flat": {
        "trend_accel_7to3": 1.0,
        "trend_slope_90d": 0.0,
        "social_half_life_90d": 45.0,
        "social_accel_7to3": 1.0,
    },
    "gappy slope": {"trend_slope_90d": 2.0, "seasonality_score_12m": None},
    "old giant": {"trend_slope_90d": 1.0, "trend_sum_30d": 3},
    "seasonal": {"seasonality_score_12m": 3.0},
    "sparse reviews": {
        "rv_30d": 6.0,
        "rv_7d": 6.0,
        "rv_3d": 0.0,
        "rv_accel_7to3": 0.0,
        "rv_micro": 9.0,
    },
    "restated reviews": {"rv_30d": None, "rv_micro": 2.0},
    "old reviews": {"rv_30d": None, "rv_micro": -4.0},
    "null channel": {
        "social_sum_3d": 5,
        "social_engagement_avg_30d": 0.5,
        "social_engagement_avg_3d": None,
    },
    "even median": {"social_burstiness_90d": 3.0},
    "zero median": {"social_burstiness_90d": None},
    "late buzz": {"social_half_life_90d": 8.0},
    "keyword tie": {
        "asp_7d": 25.0,
        "unit_margin_pre_ads": 8.75,
        "cpc_p70": 0.35,
        "p70_within_mos": True,
    },
    "no costs": {
        "asp_7d": None,
        "cpc_p70": None,
        "cpc_delta_7d": 0.75,
        "cpc_delta_14d": 1.0,
        "p70_within_mos": False,
    },
    "overflow": {"asp_7d": None, "unit_margin_pre_ads": None},
    "just ready": {"readiness_pass": True, "readiness_cvr_uplift_pct": 0.05},
    "unknown coverage": {
        "readiness_images_ok": False,
        "readiness_coverage_ok": None,
        "readiness_pass": None,
    },
    "blank audit": {
        "readiness_video_ok": False,
        "readiness_pass": False,
        "readiness_cvr_uplift_pct": 0.0,
    },
    "future audit": {
        "readiness_images_ok": None,
        "readiness_pass": None,
        "readiness_cvr_uplift_pct": None,
    },
}

SEARCHES = {
    "edges": {30: 1000, 29: 10, 7: 20, 6: 30, 3: 40, 2: 50, 0: 60, -1: 999},
    "quiet week": {21: 5},
    "null volume": {0: None},
    "lapsed": {30: 1},
    "flat": dict.fromkeys(range(90), 4),
    "gappy slope": {30: 10, 29: 12, 20: 30},
    "old giant": {200: 4 * 10**18, 1: 1, 0: 2},
    "seasonal": {365: 9000, 70: 100, 40: 200, 5: 600},
}
MENTIONS = {
    "flat": dict.fromkeys(range(90), 1),
    "even median": {90: 500, 9: 1, 5: 2, 3: 4, 0: 9},
    "zero median": {2: 0, 1: 0, 0: 5},
    "late buzz": {9: 1, 6: 1, 1: 8},
}
TABLES = {
    SEARCH: [
        (product, "lamp", ago(days_ago), volume)
        for product in {**EXPECTED, **SEARCHES}
        for days_ago, volume in SEARCHES.get(product, {0: 1}).items()
    ],
    SOCIAL: [
        *(
            (product, ago(days_ago), n, 0, 0, 0, 0.1)
            for product, counts in MENTIONS.items()
            for days_ago, n in counts.items()
        ),
        ("null channel", ago(0), 3, None, 1, 1, NAN),
        ("null channel", ago(9), 0, 0, 0, 0, 0.5),
    ],
    REVIEWS: [
        *(
            ("sparse reviews", ago(days_ago), count, 4.0)
            for days_ago, count in {6: 10, 3: 13, 0: 22}.items()
        ),
        *(("restated reviews", ago(0), count, 4.0) for count in (7, None, 9, 1)),
        *(
            ("old reviews", ago(days_ago), count, 4.0)
            for days_ago, count in {900: 10, 400: 6}.items()
        ),
    ],
    PRICING: [
        ("keyword tie", ago(7), "north", 99.0, True),
        ("keyword tie", ago(6), "north", 20.0, False),
        ("keyword tie", ago(0), "south", 30.0, True),
        ("no costs", ago(0), "north", 30.0, True),
        *[("overflow", ago(0), "north", 1.5e308, True)] * 2,
    ],
    COSTS: [
        (product, ago(700), 10.0, 1.0, 1.0, 0.2, 0.3, 8.0)
        for product in ("keyword tie", "overflow")
    ],
    FEES: [
        (product, ago(50), 4.0, 0.15)
        for product in ("keyword tie", "no costs", "overflow")
    ],
    PPC: [
        ("keyword tie", "a", ago(0), 9.0, 2.0, 9.0, 0.1),
        ("keyword tie", "b", ago(0), 0.1, 0.35, 0.5, 0.1),
        *(
            ("no costs", "a", ago(days_ago), 1.0, cpc, 3.0, 0.1)
            for days_ago, cpc in {21: 1.0, 11: 1.25, 1: 2.0}.items()
        ),
    ],
    READINESS: [
        ("just ready", ago(3), 7, True, 0.5, 0.9),
        ("unknown coverage", ago(9), 9, True, 0.5, 0.95),
        ("unknown coverage", ago(3), 3, True, 0.5, NAN),
        ("blank audit", ago(3), None, None, 0.5, 0.95),
        ("future audit", ago(-1), 9, True, 0.5, 0.95),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return read_tables(
        spark, write_tables(tmp_path_factory.mktemp("cases"), TABLES), HISTORIES
    )


@pytest.fixture(scope="module", params=["daily build", "backfill"])
def features(request, tables):
    df = (
        build_feature_table(tables, CUTOFF)
        if request.param == "daily build"
        else build_feature_history(tables, [CUTOFF])
    )
    assert df.dtypes == list(FEATURE_SCHEMA.items())
    return {row.product_id: row.asDict() for row in df.collect()}


@pytest.mark.parametrize("product", EXPECTED)
def test_features_match_expected_values(features, product):
    actual = {name: features[product][name] for name in EXPECTED[product]}
    assert actual == pytest.approx(EXPECTED[product], abs=1e-6)


def test_includes_only_products_searched_in_last_30_days(features):
    assert set(features) == set(EXPECTED)
    assert {row["date"] for row in features.values()} == {CUTOFF}


def test_backfill_matches_point_in_time_builds(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, HISTORIES)
    cutoffs = [dt.date(2024, 2, 29), dt.date(2024, 12, 7)]
    expected = []
    for cutoff in cutoffs:
        as_of_tables = {
            name: df.filter(f"date <= '{cutoff}'").repartition(3)
            for name, df in tables.items()
        }
        expected += build_feature_table(as_of_tables, cutoff).collect()
    assert {row.date for row in expected} == set(cutoffs)
    assert_rows_equal(build_feature_history(tables, cutoffs), expected)


def test_missing_engagement_and_rules_null_only_dependent_columns(tables):
    partial_tables = {**tables, SOCIAL: tables[SOCIAL].drop("engagement_rate")}
    check_columns = (
        "readiness_images_ok",
        "readiness_video_ok",
        "readiness_coverage_ok",
        "readiness_pass",
    )
    null_overrides = dict.fromkeys([*SOCIAL_ENGAGEMENT.columns, *check_columns])
    expected = [
        {**row.asDict(), **null_overrides}.values()
        for row in build_feature_table(tables, CUTOFF).collect()
    ]
    result_df = build_feature_table(partial_tables, CUTOFF, Settings.from_mapping({}))
    assert result_df.dtypes == list(FEATURE_SCHEMA.items())
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("rules", "checks"),
    [
        (ReadinessRules(3, False, 0.5), (True, True, True, True)),
        (ReadinessRules(4, True, 0.6), (False, False, False, False)),
        (ReadinessRules(4, None, 0.5), (False, None, True, None)),
    ],
)
def test_readiness_applies_configured_rules(spark, rules, checks):
    audits = {READINESS: frame(spark, READINESS, [("p", CUTOFF, 3, False, 0.5, 0.5)])}
    assert_rows_equal(
        build_readiness_family(rules).at(audits, CUTOFF), [("p", *checks, 0.0)]
    )


@pytest.mark.parametrize(
    ("advertising", "expected"),
    [
        (AdvertisingSettings(0.1, 0.5), (0.875, 1.25, True)),
        (AdvertisingSettings(0.0), (None, None, False)),
    ],
)
def test_economics_features_use_advertising_settings(tables, advertising, expected):
    economics_df = (
        build_economics_family(advertising)
        .at(tables, CUTOFF)
        .filter("product_id = 'keyword tie'")
    )
    assert_rows_equal(
        economics_df.select("breakeven_cpc", "mos_cpc_ratio", "p70_within_mos"),
        [expected],
    )


def test_combined_families_support_arbitrary_probes(spark, tables):
    probe_rows = [("gappy slope", ago(29), "x"), ("never seen", CUTOFF, "y")]
    probes_df = frame(spark, "product_id string, date date, note string", probe_rows)
    demand_df = (TREND_MOMENTUM + TREND_SLOPE).on(tables, probes_df)
    assert_rows_equal(
        demand_df.select("note", "trend_sum_3d", "trend_slope_90d"),
        [("x", 22, 2.0), ("y", None, None)],
    )


def test_histories_are_cast_to_declared_schema(tables):
    uncast_df = tables[SEARCH].selectExpr(
        "timestamp(date) AS date", "string(search_volume)", "keyword", "product_id"
    )
    assert_rows_equal(
        build_feature_table({**tables, SEARCH: uncast_df}), build_feature_table(tables)
    )
