"""Test that streaming results are unaffected by batch boundaries, arrival order, restarts and replays."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from product_signals import streaming
from product_signals.operators import joins
from product_signals.sources.change_log import ChangeLog
from product_signals.sources.schemas import (
    COSTS,
    FEED,
    PPC,
    REVIEWS,
    SEARCH,
    SOCIAL,
    SchemaError,
)
from product_signals.streaming import advertising
from product_signals.streaming.running import TriggerConfig
from tests.support import (
    CUTOFF,
    append_file,
    ago,
    assert_rows_equal,
    frame,
    session_settings,
    get_shuffle_row_counts,
    write_tables,
)

STREAMED_TABLES = {
    "stream_cpc_alerts": [PPC],
    "stream_daily_search_volume": [SEARCH],
    "stream_ingest_feed": [FEED],
    "stream_latest_costs": [COSTS],
    "stream_review_last_delta": [REVIEWS],
    "stream_search_cpc_join": [SEARCH, PPC],
    "stream_sliding_mentions": [SOCIAL],
    "stream_trend_momentum": [SEARCH],
}
UPSERT_TABLES = {
    "stream_daily_search_volume": "daily_search_volume",
    "stream_latest_costs": "current_costs",
    "stream_review_last_delta": "review_last_delta",
    "stream_sliding_mentions": "sliding_mentions",
    "stream_trend_momentum": "trend_momentum",
}


def assert_stored_matches_result(result_df, output_dir: Path, job_name: str) -> None:
    """Assert that plain PyArrow and Spark reads of the output table match the streaming job's result."""
    path = str(output_dir / f"{UPSERT_TABLES[job_name]}.parquet")
    assert_rows_equal(result_df, pq.read_table(path, columns=result_df.columns))
    assert_rows_equal(
        result_df, result_df.sparkSession.read.parquet(path).drop("month")
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("*.checkpoint/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_momentum_snapshot_drops_expired_products_as_cutoff_advances(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        {SEARCH: [("lapsing", "a", ago(30), 1), ("staying", "a", ago(29), 2)]},
    )
    assert (
        streaming.stream_trend_momentum(spark, data_dir, f"{tmp_path}/out").count() == 2
    )
    append_file(data_dir, SEARCH, [(None, "a", CUTOFF, 1)])
    snapshot_df = streaming.stream_trend_momentum(spark, data_dir, f"{tmp_path}/out")
    assert_rows_equal(snapshot_df, [("staying", CUTOFF, 2, None, None, None, None)])


def test_stream_rejects_existing_table_without_checkpoint(spark, empty_dir, tmp_path):
    (tmp_path / "daily_search_volume.parquet").mkdir()
    with pytest.raises(ValueError, match="exists without"):
        streaming.stream_daily_search_volume(spark, empty_dir, str(tmp_path))


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {SEARCH: [("p", "a", CUTOFF, 1)]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_daily_search_volume,
            spark,
            data_dir,
            pace=TriggerConfig(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            append_file(data_dir, SEARCH, [("p", "b", CUTOFF, 2)])
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(future.result(), [("p", CUTOFF, 3, 2)])


def click(age: int) -> tuple:
    return "p", "a", ago(age), 1.0, 2.0, 3.0, 0.5


def test_row_400_days_late_is_joined_exactly_once_without_state_store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        {SEARCH: [("p", "a", ago(age), 4) for age in (5, 400)], PPC: [click(0)]},
    )
    streaming.stream_search_cpc_join(spark, data_dir, f"{tmp_path}/out")
    append_file(data_dir, PPC, [click(5), click(400)])
    streaming.stream_search_cpc_join(spark, data_dir, f"{tmp_path}/out")
    delete_last_commit(tmp_path / "out")
    spend_df = streaming.stream_search_cpc_join(spark, data_dir, f"{tmp_path}/out")
    assert_rows_equal(
        spend_df.select("date", "est_spend"), [(ago(5), 4.0), (ago(400), 4.0)]
    )
    assert not list((tmp_path / "out").glob("*.checkpoint/state"))


def test_join_matches_all_duplicates_of_hot_key(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {SEARCH: [("p", "a", CUTOFF, 4)] * 25_000, PPC: [click(0)] * 3}
    )
    assert streaming.stream_search_cpc_join(spark, data_dir).count() == 75_000


@pytest.mark.parametrize(("repeats", "slices"), [(1, 1), (12_000, 2)])
def test_large_batch_join_shuffles_each_row_once(
    spark, tmp_path, monkeypatch, repeats, slices
):
    searches = [("p", "a", ago(age), 4) for age in [*range(1, 20), *[0] * repeats]]
    data_dir = write_tables(
        tmp_path, {SEARCH: searches, PPC: [click(age) for age in range(20)]}
    )
    original_append = advertising.append_batch
    shuffle_row_counts = []

    def record_shuffles_and_append(batch_df, *args):
        batch_df.collect()
        shuffle_row_counts.extend(
            get_shuffle_row_counts(batch_df._jdf.queryExecution().executedPlan())
        )
        return original_append(batch_df, *args)

    monkeypatch.setattr(advertising, "append_batch", record_shuffles_and_append)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", len(searches) // 2)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        spend_df = streaming.stream_search_cpc_join(spark, data_dir)
    ppc_row_count, search_row_count = sorted(shuffle_row_counts)
    assert (
        search_row_count == len(searches)
        and 19 + slices <= ppc_row_count <= 20 * slices
    )
    assert_rows_equal(
        spend_df.select("date", "est_spend"), [(day, 4.0) for _, _, day, _ in searches]
    )


def test_small_batch_logs_only_new_rows_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    searches = [
        (f"p{product}", "a", ago(age), 1) for product in range(50) for age in range(40)
    ]
    data_dir = write_tables(tmp_path / "in", {SEARCH: searches})

    def list_part_files(suffix: str) -> set[Path]:
        return set(
            (tmp_path / "out" / f"daily_search_volume.parquet{suffix}").rglob(
                "part-*.parquet"
            )
        )

    streaming.stream_daily_search_volume(spark, data_dir, f"{tmp_path}/out")
    log_files_before = list_part_files(".changes")
    february_files = list_part_files("/month=2024-02-01")
    append_file(data_dir, SEARCH, searches[:3])
    totals_df = streaming.stream_daily_search_volume(spark, data_dir, f"{tmp_path}/out")
    log_files_after = list_part_files(".changes")
    assert (
        log_files_before < log_files_after
        and sum(
            pq.read_metadata(file).num_rows
            for file in log_files_after - log_files_before
        )
        == 3
    )
    assert february_files and list_part_files("/month=2024-02-01") == february_files
    assert_rows_equal(totals_df.groupBy("search_volume").count(), [(1, 1997), (2, 3)])


def test_change_log_rejects_batch_when_earlier_batches_are_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the batches before number 3"):
        ChangeLog(spark, str(tmp_path), {"n": "bigint"}).add(
            3, frame(spark, "n bigint", [(1,)])
        )


def test_change_log_compacts_old_batches_and_tolerates_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("product_signals.sources.change_log.PARTS_PER_FOLD", 3)
    log = ChangeLog(
        spark, str(tmp_path), {"n": "bigint"}, lambda df: df.selectExpr("sum(n) AS n")
    )
    for batch_id in [0, 0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10, 11, 12]:
        log.add(batch_id, frame(spark, "n bigint", [(2**batch_id,)]))
        assert_rows_equal(log.read(), [(2 ** (batch_id + 1) - 1,)])
    assert_rows_equal(log.read(12), [(2**12 - 1,)])
    assert len(log.read().inputFiles()) == 3 and len(list(tmp_path.iterdir())) == 5


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    searches_df = frame(spark, SEARCH, [("p", "a", CUTOFF, 1)])
    searches_df.drop("search_volume").write.parquet(f"{tmp_path}/{SEARCH}.parquet")
    with pytest.raises(SchemaError, match="lacks the columns: search_volume"):
        streaming.stream_daily_search_volume(spark, str(tmp_path))


@pytest.mark.parametrize("name", sorted(set(streaming.__all__) - {"stream_cpc_alerts"}))
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    for table in STREAMED_TABLES[name]:
        (tmp_path / f"{table}.parquet").mkdir()
    assert getattr(streaming, name)(spark, str(tmp_path)).isEmpty()
