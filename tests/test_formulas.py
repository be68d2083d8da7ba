"""Tests for the unit economics formulas against hand-calculated examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from product_signals.functions.economics import (
    breakeven_cpc,
    mos_cpc_ratio,
    unit_margin_pre_ads,
)
from product_signals.functions.expressions import (
    clamp,
    finite_or_null,
    literal,
    is_at_least,
)
from tests.support import INF, NAN, assert_rows_equal, frame


def test_unit_margin_prefers_landed_cost_over_cogs(spark):
    input_columns = ["asp", "cogs", "landed", "fba", "referral", "returns", "promo"]
    cases = [
        (25.0, 10.0, 8.0, 4.0, 0.15, 0.2, 0.3, 8.75),
        (20.0, 7.0, None, 3.0, 0.10, 0.1, 0.2, 7.7),
        (21.0, None, 7.0, 3.0, 0.10, 0.1, 0.2, 8.6),
        (22.0, None, None, 3.0, 0.10, 0.1, 0.2, None),
        (23.0, 7.0, 7.0, None, 0.10, 0.1, 0.2, None),
        (None, 7.0, 7.0, 3.0, 0.10, 0.1, 0.2, None),
    ]
    df = frame(
        spark,
        ", ".join(f"{name} double" for name in input_columns),
        [case[:-1] for case in cases],
    )
    assert_rows_equal(df.select("*", unit_margin_pre_ads(*input_columns)), cases)


def test_breakeven_cpc_requires_positive_conversion_rate(spark):
    cases = [
        (8.0, 0.05, 0.4),
        (-2.0, 0.05, -0.1),
        (None, 0.05, None),
        (8.0, None, None),
        (8.0, 0.0, None),
    ]
    df = frame(spark, "margin double, rate double", [case[:-1] for case in cases])
    assert_rows_equal(df.select("*", breakeven_cpc(F.col("margin"), "rate")), cases)


def test_margin_of_safety_requires_positive_cpc(spark):
    cases = [
        (8.0, 0.3, 0.32 / 0.3),
        (None, 0.3, None),
        (8.0, 0.0, None),
        (8.0, -1.0, None),
        (8.0, None, None),
    ]
    df = frame(spark, "margin double, cpc double", [case[:-1] for case in cases])
    assert_rows_equal(df.select("*", mos_cpc_ratio("margin", 0.05, "cpc")), cases)


def test_null_and_non_finite_values_yield_null_and_fail_threshold(spark):
    cases = [
        (NAN, None, False),
        (INF, None, False),
        (None, None, False),
        (-3.0, 0.0, False),
        (0.99, 0.99, False),
        (1 - 1e-12, 1.0, True),
        (7.0, 1.0, True),
    ]
    df = frame(spark, "x double", [case[:1] for case in cases])
    actual = df.selectExpr(
        "string(x)",
        clamp(finite_or_null("x"), 0, 1),
        is_at_least(finite_or_null("x"), 1.0),
    ).collect()
    assert_rows_equal([row[1:] for row in actual], [case[1:] for case in cases])


def test_literal_round_trips_special_characters(spark):
    strings = [
        "it's",
        "back\\slash",
        "\\'",
        "${spark.app.name}",
        "line\nbreak",
        "100%_",
        "😀",
        "--",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings
