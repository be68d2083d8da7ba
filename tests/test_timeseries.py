"""Test the time-series operators with custom key and date column names."""

from __future__ import annotations

import random

import pytest

from product_signals.operators import timeseries
from tests.support import CUTOFF, ago, assert_rows_equal, frame

COLUMN_KWARGS = {"keys": ["shop"], "date": "day"}
SALES_SCHEMA = "shop string, day date, sold bigint"


def test_window_bounds_are_inclusive(spark):
    sales_df = frame(
        spark, SALES_SCHEMA, [("a", day, 1) for day in (None, *map(ago, (3, 2, 0, -1)))]
    )
    assert_rows_equal(
        timeseries.trailing_window(sales_df, CUTOFF, 3, "day"),
        [("a", ago(2), 1), ("a", ago(0), 1)],
    )
    assert timeseries.point_in_time(sales_df, CUTOFF, "day").count() == 3
    assert timeseries.date_span(sales_df, "day") == (ago(3), ago(-1))
    with pytest.raises(ValueError, match="at least one day"):
        timeseries.trailing_window(sales_df, CUTOFF, 0, "day")


def test_latest_rows_returns_whole_row_per_key(spark):
    rows = [("a", ago(1), 9, 9), ("a", ago(0), None, 8), ("a", ago(0), 2, None)]
    rows += [("a", None, 9, 9), (None, ago(0), 1, 1)]
    history_df = frame(spark, f"{SALES_SCHEMA}, returned bigint", rows)
    assert_rows_equal(
        timeseries.latest_rows(history_df, **COLUMN_KWARGS), [("a", ago(0), 2, None)]
    )


def test_asof_join_ignores_future_rows(spark):
    history_df = frame(
        spark,
        SALES_SCHEMA,
        [("a", ago(9), 1), ("a", ago(9), 4), ("a", ago(5), None), ("b", ago(0), 7)],
    )
    left_df = frame(
        spark,
        "shop string, day date",
        [("a", ago(10)), ("a", ago(9)), ("a", ago(0)), ("c", ago(0))],
    )
    joined_df = timeseries.asof_join(left_df, history_df, **COLUMN_KWARGS)
    expected = [
        ("a", ago(10), None, None),
        ("a", ago(9), ago(9), 4),
        ("a", ago(0), ago(5), None),
        ("c", ago(0), None, None),
    ]
    assert_rows_equal(
        joined_df.selectExpr("shop", "day", "match.day AS seen", "match.sold"), expected
    )


def test_collapse_constant_runs_treats_nulls_as_equal_and_ignores_gaps(spark):
    sold_by_age = {9: None, 8: None, 6: 1, 2: 1, 1: None}
    daily_df = frame(
        spark,
        SALES_SCHEMA,
        [("a", ago(age), sold) for age, sold in sold_by_age.items()],
    )
    expected = [
        ("a", None, ago(9), ago(8), 2, ago(6)),
        ("a", 1, ago(6), ago(2), 2, ago(1)),
        ("a", None, ago(1), ago(1), 1, None),
    ]
    assert_rows_equal(
        timeseries.collapse_constant_runs(daily_df, "sold", **COLUMN_KWARGS), expected
    )


@pytest.mark.parametrize("min_days", [1, 3, 7])
def test_gaps_are_detected_in_random_dates(spark, min_days):
    days = sorted(map(ago, random.Random(min_days).sample(range(19_600, 20_000), 90)))
    intervals = [
        (earlier, later, (later - earlier).days - 1)
        for earlier, later in zip(days, days[1:])
    ]
    gaps_df = timeseries.gaps(
        frame(spark, SALES_SCHEMA, [("a", day, 1) for day in days * 2]),
        min_days,
        **COLUMN_KWARGS,
    )
    expected = [gap for gap in intervals if gap[2] >= min_days]
    assert_rows_equal(
        gaps_df.selectExpr("gap_start - 1", "gap_end + 1", "missing_days"), expected
    )


def test_missing_dates_are_filled_with_zero(spark):
    daily_df = frame(
        spark, SALES_SCHEMA, [("a", ago(3), 5), ("a", ago(1), 0), ("b", ago(0), 2)]
    )
    expected_per_key_range = [
        ("a", ago(3), 5, False),
        ("a", ago(2), 0, True),
        ("a", ago(1), 0, False),
        ("b", ago(0), 2, False),
    ]
    assert_rows_equal(
        timeseries.fill_date_gaps(daily_df, "sold", **COLUMN_KWARGS),
        expected_per_key_range,
    )
    shops_df = frame(spark, "shop string", [("a",), ("c",)])
    expected_fixed_range = [
        ("a", ago(1), 0, False),
        ("a", ago(0), 0, True),
        ("c", ago(1), 0, True),
        ("c", ago(0), 0, True),
    ]
    assert_rows_equal(
        timeseries.fill_fixed_range(daily_df, "sold", shops_df, CUTOFF, 2, "day"),
        expected_fixed_range,
    )


def test_running_total_starts_from_opening_balance(spark):
    daily_df = frame(spark, SALES_SCHEMA, [("a", ago(2), 5), ("a", ago(0), -1)])
    expected = [("a", ago(2), 5, 15), ("a", ago(0), -1, 14)]
    assert_rows_equal(
        timeseries.running_total(daily_df, "sold", "10", **COLUMN_KWARGS), expected
    )


def test_floored_cumsum_matches_iterative_calculation(spark):
    rng = random.Random(3)
    series = {6.0: [-2.0, 1.0, -3.0, 4.0]}
    series |= {
        opening: [rng.uniform(-2, 2) for _ in range(60)] for opening in (1.0, 9.0)
    }
    expected = []
    for opening, changes in series.items():
        level = opening
        for step, change in enumerate(changes):
            level = max(5.0, level + change)
            expected.append((f"from {opening}", ago(-step), opening, change, level))
    assert [row[-1] for row in expected[:4]] == [5, 6, 5, 9]
    daily_df = frame(
        spark,
        "shop string, day date, opening double, change double",
        [row[:-1] for row in expected],
    )
    assert_rows_equal(
        timeseries.with_floored_cumsum(
            daily_df, "change", "opening", "5", **COLUMN_KWARGS
        ),
        expected,
    )
