"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from product_signals import plans, streaming
from product_signals.features.table import build_feature_history
from product_signals.sources.schemas import (
    HISTORIES,
    PPC,
    PRICING,
    REVIEWS,
    SEARCH,
    SOCIAL,
)
from product_signals.sources.tables import read_tables
from product_signals.specs import list_spec_names
from tests.support import (
    CUTOFF,
    ago,
    frame,
    session_settings,
    get_shuffle_row_counts,
    write_tables,
)

READ_ONLY_JOBS = [
    name
    for name in plans.__all__
    if name in list_spec_names()
    and "output_dir" not in inspect.signature(getattr(plans, name)).parameters
]


def capture_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, small_dir, capsys, job):
    plan = capture_explain_output(getattr(plans, job)(spark, small_dir), capsys)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_date_partitions_outside_window_are_pruned(spark, tmp_path, capsys):
    searches_df = frame(spark, SEARCH, [("p", "a", ago(age), 1) for age in (0, 29, 30)])
    searches_df.write.parquet(f"{tmp_path}/{SEARCH}.parquet", partitionBy="date")
    momentum_df = plans.trend_momentum(spark, str(tmp_path))
    assert re.search(
        f"PartitionFilters: .* > {ago(30)}", capture_explain_output(momentum_df, capsys)
    )
    assert momentum_df.first().trend_sum_30d == 2
    assert (
        streaming.stream_trend_momentum(spark, str(tmp_path)).first().trend_sum_30d == 2
    )


def test_backfill_plan_scans_search_once_and_avoids_wide_range_joins(
    spark, small_dir, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        history_df = build_feature_history(
            read_tables(spark, small_dir, HISTORIES),
            [ago(7 * week) for week in range(10)],
        )
        plan = capture_explain_output(history_df, capsys)
    assert len(re.findall(f"Location: .*{SEARCH}", plan)) == 1
    assert sorted(
        map(int, re.findall(r"Join condition: .*date_sub\(cutoff#\d+, (\d+)\)", plan))
    ) == [7, 30, 30]
    assert len(re.findall(r"last\([^)]*\) windowspecdefinition", plan)) == 8
    # A window frame that does not start at UNBOUNDED PRECEDING would be re-aggregated for every day.
    assert plan.count("RangeFrame") == plan.count("RangeFrame, unboundedpreceding")


def test_backfill_does_not_broadcast_even_with_small_files(spark, tmp_path, capsys):
    searches = [(f"p{product}", "a", ago(7), 1) for product in range(60_000)]
    histories = read_tables(
        spark, write_tables(tmp_path, {SEARCH: searches}), HISTORIES
    )
    assert "BroadcastExchange" not in capture_explain_output(
        build_feature_history(histories, [ago(7), CUTOFF]), capsys
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_refresh_filters_out_unchanged_products_before_window_functions(
    spark, small_dir, capsys, broadcast_bytes
):
    changes_df = frame(spark, "product_id string, changed_from date", [("p", CUTOFF)])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        plan = capture_explain_output(
            build_feature_history(
                read_tables(spark, small_dir, HISTORIES), [CUTOFF], changes=changes_df
            ),
            capsys,
        )
    assert plan.index("Window") < plan.index("LeftSemi")


def test_single_product_refresh_does_not_shuffle_other_products(spark, tmp_path):
    product_days = [
        (f"p{product}", ago(age)) for product in range(200) for age in range(10)
    ]
    tables = {
        SEARCH: [(product, "a", day, 1) for product, day in product_days],
        REVIEWS: [(*product_day, 1, 4.0) for product_day in product_days],
        SOCIAL: [(*product_day, 1, 0, 0, 0, 0.1) for product_day in product_days],
        PRICING: [(*product_day, "north", 9.0, True) for product_day in product_days],
        PPC: [(product, "a", day, 1.0, 1.0, 1.0, 0.1) for product, day in product_days],
    }
    histories = read_tables(spark, write_tables(tmp_path, tables), HISTORIES)
    changes_df = frame(spark, "product_id string, changed_from date", [("p7", CUTOFF)])
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        refreshed_df = build_feature_history(histories, [CUTOFF], changes=changes_df)
        assert [row.trend_sum_30d for row in refreshed_df.collect()] == [10]
        assert (
            max(
                get_shuffle_row_counts(
                    refreshed_df._jdf.queryExecution().executedPlan()
                )
            )
            <= 25
        )
