"""Test cutoff and rolling trailing measures against a brute-force reference across window lengths and lags."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from statistics import linear_regression

import pytest

from product_signals.operators.trailing import (
    Latest,
    MonthlyTotals,
    ProbeScope,
    Signal,
    Slope,
    Total,
    TrailingMeasure,
    compute_measures_at_cutoff,
    compute_rolling_measures,
)
from tests.support import ago, assert_rows_equal, frame, to_tuples

WINDOWS = [(1, 0), (5, 0), (12, 4), (None, 0), (None, 9)]
UNITS_SOLD_SIGNAL = Signal(
    "sales", {"sold": "coalesce(sold, 0)"}, {"sold": "sum(sold)"}
)
LATEST_SALE_SIGNAL = Signal(
    "sales", {"sale": "struct(date, sold)"}, {"sale": "max(sale)"}
)
FEATURE_CASES = [
    (Total, UNITS_SOLD_SIGNAL, "sold"),
    (TrailingMeasure, UNITS_SOLD_SIGNAL, "max(sold)"),
    (Slope, UNITS_SOLD_SIGNAL, "sold"),
    (Latest, LATEST_SALE_SIGNAL, "sale.sold"),
]

RNG = random.Random(2)
ROWS = [
    (RNG.choice("aaab"), ago(RNG.randrange(60)), RNG.choice([None, -3, 0, 5, 70]))
    for _ in range(80)
]


def measures(windows: list[tuple]) -> dict[str, TrailingMeasure]:
    all_measures = (
        measure_cls(signal, expression, *window)
        for window in windows
        for measure_cls, signal, expression in FEATURE_CASES
    )
    return {f"measure_{i}": measure for i, measure in enumerate(all_measures)}


def reference_window_features(
    product: str, cutoff: dt.date, windows: list[tuple]
) -> list:
    values = []
    for days, lag in windows:
        rows = [
            row
            for row in ROWS
            if row[0] == product
            and 0 <= (cutoff - row[1]).days - lag < (days or 10_000)
        ]
        daily_totals = Counter()
        for _, day, sold in rows:
            daily_totals[day.toordinal()] += sold or 0
        slope = (
            linear_regression(list(daily_totals), list(daily_totals.values())).slope
            if len(daily_totals) > 1
            else None
        )
        latest = max(
            rows,
            key=lambda row: (row[1], row[2] is not None, row[2] or 0),
            default=[None],
        )[-1]
        values += [
            daily_totals.total() if daily_totals else None,
            max(daily_totals.values(), default=None),
            slope,
            latest,
        ]
    return values


@pytest.fixture(scope="module")
def tables(spark):
    null_key_rows = [(None, ago(3), 1), ("a", None, 1)]
    return {
        "sales": frame(
            spark, "product_id string, date date, sold bigint", ROWS + null_key_rows
        )
    }


def test_measures_at_cutoff_match_reference(tables):
    expected = [
        (product, *reference_window_features(product, ago(10), WINDOWS))
        for product in "ab"
    ]
    assert_rows_equal(
        compute_measures_at_cutoff(tables, measures(WINDOWS), ago(10)), expected
    )


@pytest.mark.parametrize(
    ("windows", "ages"),
    [
        (WINDOWS, range(-20, 65)),
        (WINDOWS[:3], range(20, 25)),
        (WINDOWS[3:], range(20, 25)),
    ],
)
def test_rolling_measures_match_reference_for_each_date_in_scope(
    spark, tables, windows, ages
):
    probes = [(product, ago(age)) for product in "abc" for age in ages]
    scope = ProbeScope(ago(ages[-1]), ago(ages[0]))
    result_df = compute_rolling_measures(
        tables,
        measures(windows),
        frame(spark, "product_id string, date date", probes),
        scope,
    )
    assert_rows_equal(
        result_df,
        [(*probe, *reference_window_features(*probe, windows)) for probe in probes],
    )


def test_rolling_totals_without_probes_use_source_dates(spark, tables):
    totals = {
        name: measure
        for name, measure in measures(WINDOWS).items()
        if isinstance(measure, Total)
    }
    product_dates = {row[:2] for row in ROWS}
    assert_rows_equal(
        compute_rolling_measures(tables, totals),
        [
            (*key, *reference_window_features(*key, WINDOWS)[:: len(FEATURE_CASES)])
            for key in product_dates
        ],
    )


def test_monthly_totals_respect_window_bounds_and_skip_months_without_values(spark):
    rng = random.Random(3)
    windows = [(1, 0), (30, 0), (61, 5), (365, 0)]
    ages = {
        "dense": range(430),
        "sparse": rng.sample(range(430), 12),
        "single": [31],
        "absent": [],
    }
    rows = [
        (product, ago(age), rng.choice([None, -3, 0, 0, 70]))
        for product in ages
        for age in ages[product]
    ]
    tables = {"sales": frame(spark, "product_id string, date date, sold bigint", rows)}
    nullable_signal = Signal("sales", {"sold": "sold"}, {"sold": "sum(sold)"})
    monthly_measures = {
        f"months_{days}": MonthlyTotals(nullable_signal, "sold", days, lag)
        for days, lag in windows
    }

    def compute_monthly_totals(
        product: str, cutoff: dt.date, days: int, lag: int
    ) -> list[int]:
        totals = Counter()
        for _, day, sold in (
            row for row in rows if row[0] == product and row[2] is not None
        ):
            if 0 <= (cutoff - day).days - lag < days:
                totals[day.replace(day=1)] += sold
        return [totals[month] for month in sorted(totals)]

    probes = [(product, ago(age)) for product in ages for age in range(-35, 70)]
    expected = {
        probe: [compute_monthly_totals(*probe, *window) for window in windows]
        for probe in probes
    }
    result_df = compute_rolling_measures(
        tables, monthly_measures, frame(spark, "product_id string, date date", probes)
    )
    assert_rows_equal(
        result_df, [(*probe, *totals) for probe, totals in expected.items()]
    )
    for cutoff in (ago(0), ago(30)):
        expected_at_cutoff = [
            (product, *expected[product, cutoff]) for product in ages if ages[product]
        ]
        assert_rows_equal(
            compute_measures_at_cutoff(tables, monthly_measures, cutoff),
            expected_at_cutoff,
        )


def test_cutoff_and_rolling_slopes_are_exact_with_large_historical_values(spark):
    recent_sales = {0: 10**16 + 7, 1: 10**16, 3: 10**16 + 1}
    rows = [
        ("p", ago(age), sold)
        for age, sold in {**recent_sales, 6: 4 * 10**18, 7: 3 * 10**18}.items()
    ]
    tables = {"sales": frame(spark, "product_id string, date date, sold bigint", rows)}
    slope_measures = {"slope": Slope(UNITS_SOLD_SIGNAL, "sold", 5)}
    centred = {Fraction(4, 3) - age: sold for age, sold in recent_sales.items()}
    expected_slope = float(
        sum(x * y for x, y in centred.items()) / sum(x * x for x in centred)
    )
    assert to_tuples(compute_measures_at_cutoff(tables, slope_measures, ago(0))) == [
        ("p", expected_slope)
    ]
    assert ("p", ago(0), expected_slope) in to_tuples(
        compute_rolling_measures(tables, slope_measures)
    )
