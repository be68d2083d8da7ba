"""Test model accuracy on holdout data and behaviour on sparse or edge-case inputs."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest

from product_signals import plans
from product_signals.cli import main
from product_signals.models.decisions import with_decision
from product_signals.models.linear import fit_least_squares
from product_signals.settings import DecisionThresholds
from product_signals.sources.schemas import MODEL_RUNS, PREDICTIONS, PROFITS, SEARCH
from product_signals.sources.tables import read_table
from product_signals.specs import load_spec_sql
from tests.awkward_data import LAST_SEARCH_DAY, generate_edge_case_tables
from tests.support import (
    ago,
    assert_rows_equal,
    frame,
    run_sql,
    to_tuples,
    write_tables,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def pinball_loss(
    actual: pd.Series, predicted: pd.Series | float, quantile: float
) -> float:
    return np.maximum(
        quantile * (actual - predicted), (quantile - 1) * (actual - predicted)
    ).mean()


def days_before(day: dt.date, days: int) -> dt.date:
    return day - dt.timedelta(days=days)


@pytest.fixture(scope="module")
def cutoff(medium_dir):
    return to_tuples(run_sql(load_spec_sql("cutoff"), medium_dir))[0][0]


def test_future_data_does_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    def write_perturbed_tables(table: str, last_n_days: int, factor: int) -> str:
        tables = generate_edge_case_tables()
        split_date = days_before(LAST_SEARCH_DAY, last_n_days)
        tables[table] = [
            (
                (*row[:-1], factor * row[-1])
                if row[-1] and row[-2] and row[-2] > split_date
                else row
            )
            for row in tables[table]
        ]
        return write_tables(tmp_path / table, tables)

    probabilities = [
        plans.profit_probability_holdout(spark, data_dir)
        for data_dir in (awkward_dir, write_perturbed_tables(PROFITS, 120, -1))
    ]
    assert_rows_equal(*(df.drop("profit_positive_30d") for df in probabilities))
    forecasts = [
        plans.demand_forecast(spark, data_dir)
        for data_dir in (awkward_dir, write_perturbed_tables(SEARCH, 14, 9))
    ]
    assert_rows_equal(*(df.drop("actual") for df in forecasts))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, 3), (2, 5, 4)],
        [(x, 0.1, x * x) for x in range(9)],
        [(x / 7, 3 * x / 7 + 1, x * x) for x in range(9)],
    ],
    ids=["no rows", "too few rows", "constant input", "dependent inputs"],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, rows):
    fit = fit_least_squares(
        frame(spark, "a double, b double, y double", rows), ["a", "b"], "y"
    )
    assert fit == ({"a": None, "b": None, "intercept": None}, len(rows))


def test_each_decision_rule(spark):
    schema = "unit_margin_pre_ads double, mos_cpc_ratio double, gate_pass boolean, p_profit double"
    schema += ", net_profit_p50 double, readiness_pass boolean, survives_stress boolean"
    cases = [
        (9.0, 2.0, True, 0.9, 50.0, True, True, "Go", "passes every check"),
        (
            9.0,
            1.2,
            True,
            0.9,
            50.0,
            True,
            False,
            "Monitor",
            "advertising is unaffordable under stress",
        ),
        (9.0, 2.0, True, 0.9, 50.0, None, True, "Monitor", "listing is not ready"),
        (9.0, 2.0, True, 0.1, -5.0, True, True, "Monitor", "profit is uncertain"),
        (5.0, 2.0, False, 0.9, 50.0, True, True, "Monitor", "fails the economics gate"),
        (
            None,
            None,
            False,
            0.1,
            -5.0,
            True,
            False,
            "Monitor",
            "economics are incomplete",
        ),
        (
            5.0,
            0.5,
            False,
            0.1,
            -5.0,
            True,
            False,
            "Discard",
            "fails the economics gate and profit is unlikely",
        ),
        (
            -1.0,
            None,
            False,
            0.9,
            50.0,
            True,
            False,
            "Discard",
            "loses money before advertising",
        ),
    ]
    assert_rows_equal(
        with_decision(
            frame(spark, schema, [case[:-2] for case in cases]), DecisionThresholds()
        ),
        cases,
    )


@pytest.mark.parametrize(
    "profits",
    [[], [5.0], [5.0, 8.0], [5.0, -8.0]],
    ids=["none", "one", "one class", "two"],
)
def test_scores_are_finite_with_minimal_training_data(spark, tmp_path, profits):
    searches = [(f"p{i}", "a", ago(age), 10**i) for i in range(3) for age in (0, 45)]
    profit_rows = [(f"p{i}", ago(40), profit) for i, profit in enumerate(profits)]
    scores = plans.score_products(
        spark, write_tables(tmp_path, {SEARCH: searches, PROFITS: profit_rows})
    ).toPandas()
    assert len(scores) == 3
    assert scores.p_profit.between(0, 1).all()
    assert np.isfinite(scores[["net_profit_p50", "net_profit_p90"]].values).all()


def test_month_without_training_data_is_not_scored(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {SEARCH: [("p", "a", ago(5), 1)], PROFITS: [("p", ago(0), 3.0)]}
    )
    assert_rows_equal(
        plans.walk_forward_profit_scores(spark, data_dir),
        [("p", ago(0), 0, True, None)],
    )


def test_forecast_outperforms_recent_mean_baseline(spark, medium_dir, cutoff):
    result = plans.demand_forecast(spark, medium_dir).toPandas()
    daily = run_sql(load_spec_sql("daily_searches"), medium_dir).to_pandas()
    recent = daily[daily.date.between(days_before(cutoff, 41), days_before(cutoff, 14))]
    means = recent.groupby("product_id").search_volume.mean()
    product_days = [
        (product, days_before(cutoff, days))
        for product in means.index
        for days in range(14)
    ]
    assert_rows_equal(result[["product_id", "date"]].values, product_days)
    observed = result.merge(daily, how="left")
    assert observed.actual.equals(observed.search_volume)
    assert (result.forecast >= 0).all()
    baseline_error = (result.actual - result.product_id.map(means)).abs().sum()
    assert (result.actual - result.forecast).abs().sum() < 0.95 * baseline_error


def test_outlook_extrapolates_constant_demand(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {SEARCH: [("p", "a", ago(age), 40) for age in range(0, 60, 2)]}
    )
    assert_rows_equal(
        plans.demand_outlook(spark, data_dir, days=3),
        [("p", ago(-days_ahead), 40.0) for days_ahead in (1, 2, 3)],
    )


def test_outlook_handles_level_shifts_intermittent_demand_and_spikes(spark, tmp_path):
    series = {
        "launched": lambda age: 500 * (age < 13),
        "rising": lambda age: 1000 if age < 13 else 10,
        "intermittent": lambda age: 100 * (age % 3 == 2),
        "spike": lambda age: 1000 if age == 0 else 10,
        **{f"steady {i}": lambda age: 20 for i in range(200)},
    }
    searches = [
        (product, "a", ago(age), volume_fn(age))
        for product, volume_fn in series.items()
        for age in range(28)
    ]
    outlook = plans.demand_outlook(
        spark, write_tables(tmp_path, {SEARCH: searches})
    ).toPandas()
    forecast = outlook.pivot(index="date", columns="product_id", values="forecast")
    assert (
        forecast.launched.between(440, 520).all()
        and forecast.rising.between(880, 1040).all()
    )
    assert forecast.intermittent.between(20, 40).all()
    assert (forecast.spike.diff().dropna() < 0).all() and forecast.spike.iloc[-1] < 20


def test_scores_reasons_and_decisions_share_one_stored_run(spark, small_dir, tmp_path):
    def read_output(subdir, table):
        return read_table(spark, f"{tmp_path}/{subdir}", table)

    jobs = plans.prediction_reasons, plans.score_products, plans.product_decisions
    first_result, *other_results = (
        to_tuples(job(spark, small_dir, str(tmp_path)).select("product_id", "p_profit"))
        for job in jobs
    )
    for result in (
        *other_results,
        read_output("history", PREDICTIONS).select("product_id", "p_profit"),
    ):
        assert_rows_equal(result, first_result)
    assert read_output("", MODEL_RUNS).count() == 1

    assert (
        main(
            [
                "score_products",
                "--data",
                small_dir,
                "--output",
                str(tmp_path),
                "--prefix",
                "retry",
            ]
        )
        == 0
    )
    assert sorted(run.run_id[:6] for run in read_output("", MODEL_RUNS).collect()) == [
        "retry_",
        "synth_",
    ]
    assert read_output("history", PREDICTIONS).count() == 2 * len(first_result)
