"""Tests that builds from an opening state, bucketed daily data or the active tables match full-history builds."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from product_signals import plans
from product_signals.features.opening_state import load_histories_from_state
from product_signals.features.retention import RetentionPolicy
from product_signals.settings import Settings
from product_signals.sources.schemas import COSTS, PPC, REVIEWS, SEARCH, column_types
from product_signals.sources.tables import read_table
from product_signals.specs import expand_spec_references
from tests.support import (
    CUTOFF,
    append_file,
    ago,
    make_arrow_table,
    assert_rows_equal,
    count_scanned_rows,
    session_settings,
    write_tables,
)

TWO_BUCKET_SETTINGS = Settings(product_buckets=2)


def build_features_sql(cutoff: dt.date) -> str:
    probes_sql = f"SELECT DISTINCT product_id, DATE '{cutoff}' AS cutoff FROM search_trend_history"
    return f"WITH probes AS ({probes_sql}) " + expand_spec_references(
        "SELECT * FROM {{features_on_probes}}"
    )


def make_review_rows(*ages_in_days: int) -> list[tuple]:
    return [("p", ago(days_ago), 1000 - days_ago, 4.0) for days_ago in ages_in_days]


def read_reviews_from_state(spark, base_dir: Path, cutoff: dt.date):
    return load_histories_from_state(
        spark, f"{base_dir}/in", f"{base_dir}/state", cutoff
    )[REVIEWS]


def test_incremental_build_does_not_rescan_rows_covered_by_state(
    spark, tmp_path, monkeypatch
):
    write_tables(tmp_path / "in", {REVIEWS: make_review_rows(*range(100, 600))})
    read_reviews_from_state(spark, tmp_path, ago(5))
    append_file(tmp_path / "in", REVIEWS, make_review_rows(99))
    append_file(tmp_path / "in", REVIEWS, make_review_rows(31))
    append_file(tmp_path / "in", REVIEWS, make_review_rows(0))
    original_opening_rows = RetentionPolicy.opening_rows
    state_scan_counts = []

    def spy_opening_rows(policy, history_df, cutoff):
        state_scan_counts.append(
            count_scanned_rows(
                original_opening_rows(policy, history_df, cutoff), f"{tmp_path}/in"
            )
        )
        return original_opening_rows(policy, history_df, cutoff)

    monkeypatch.setattr(RetentionPolicy, "opening_rows", spy_opening_rows)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        history_df = read_reviews_from_state(spark, tmp_path, CUTOFF)
        assert (
            sum(state_scan_counts),
            count_scanned_rows(history_df, f"{tmp_path}/in"),
        ) == (2, 1)
    assert_rows_equal(history_df, make_review_rows(99, 31, 0))


def test_state_is_rebuilt_after_source_rewrite_and_bypassed_for_earlier_cutoff(
    spark, tmp_path
):
    write_tables(tmp_path / "in", {REVIEWS: make_review_rows(40, 50, 60, 70)})
    assert_rows_equal(
        read_reviews_from_state(spark, tmp_path, CUTOFF), make_review_rows(40, 50)
    )
    state_paths = set((tmp_path / "state").rglob("*"))
    assert_rows_equal(
        read_reviews_from_state(spark, tmp_path, ago(55)),
        make_review_rows(40, 50, 60, 70),
    )
    assert set((tmp_path / "state").rglob("*")) == state_paths
    corrected_table = make_arrow_table(
        column_types(REVIEWS), make_review_rows(50, 60, 70)
    )
    pq.write_table(
        corrected_table, tmp_path / "in" / f"{REVIEWS}.parquet" / "part-1.parquet"
    )
    assert_rows_equal(
        read_reviews_from_state(spark, tmp_path, CUTOFF), make_review_rows(50, 60)
    )


def test_late_row_is_counted_once_after_failure_between_state_and_manifest_writes(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    write_tables(tmp_path / "in", {REVIEWS: make_review_rows(50, 60)})
    read_reviews_from_state(spark, tmp_path, CUTOFF)
    pq.write_table(
        make_arrow_table(column_types(REVIEWS), make_review_rows(40)),
        tmp_path / "in" / f"{REVIEWS}.parquet" / "[1] 50%",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("product_signals.features.opening_state.write_once", fail_write)
        read_reviews_from_state(spark, tmp_path, CUTOFF)
    assert_rows_equal(
        read_reviews_from_state(spark, tmp_path, CUTOFF), make_review_rows(40, 50)
    )


def test_retention_split_preserves_all_rows_for_skewed_product(spark, tmp_path):
    ppc_rows = [
        ("hot", f"term {i}", ago(14 + i % 5), 1.0, 1.0, 1.0, 0.1) for i in range(30_000)
    ]
    history_df = read_table(spark, write_tables(tmp_path, {PPC: ppc_rows}), PPC)
    assert [df.count() for df in RetentionPolicy.of(PPC).split(history_df, CUTOFF)] == [
        6_000,
        24_000,
    ]


def test_failed_archive_run_preserves_previous_output(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "in",
        {SEARCH: [("p", "a", CUTOFF, 1)], REVIEWS: make_review_rows(40, 50, 60)},
    )
    plans.archive_histories(spark, data_dir, f"{tmp_path}/out")
    output_paths = set((tmp_path / "out" / "histories").rglob("*"))
    original_split = RetentionPolicy.split

    def fail_on_costs(policy, history_df, cutoff):
        if history_df.columns == list(column_types(COSTS)):
            raise InterruptedError
        return original_split(policy, history_df, cutoff)

    append_file(data_dir, REVIEWS, make_review_rows(35))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RetentionPolicy, "split", fail_on_costs)
        plans.archive_histories(spark, data_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="holds this job's input"):
        plans.archive_histories(
            spark, f"{tmp_path}/out/histories/active", f"{tmp_path}/out"
        )
    assert set((tmp_path / "out" / "histories").rglob("*")) == output_paths
    summary_df = plans.archive_histories(spark, data_dir, f"{tmp_path}/out").filter(
        f"table_name = '{REVIEWS}'"
    )
    assert_rows_equal(
        summary_df.select("store", "row_count", "first_date"),
        [("active", 2, ago(40)), ("archive", 2, ago(60))],
    )
