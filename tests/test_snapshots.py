"""Test that snapshots are replaced atomically and the previous version is available for comparison and rollback."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from product_signals.settings import Settings
from product_signals.sources.files import Folder
from product_signals.sources.sinks import (
    SnapshotRejectedError,
    read_previous_snapshot,
    publish,
    restore_snapshot,
    write_snapshot,
)
from product_signals.sources.tables import read_raw_table
from tests.support import assert_rows_equal, frame


def numbers(spark, *values):
    return frame(spark, "n bigint", zip(values))


def test_task_failure_during_write_leaves_snapshot_unchanged(spark, tmp_path):
    path = f"{tmp_path}/new folder/numbers.parquet"
    write_snapshot(numbers(spark, 1, 2), path)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('made to fail'), id) AS n"
    )
    with pytest.raises(PySparkException, match="made to fail"):
        write_snapshot(failing_df, path)
    assert_rows_equal(spark.read.parquet(path), [(1,), (2,)])
    assert read_previous_snapshot(spark, path) is None
    assert_rows_equal(write_snapshot(numbers(spark, 3), path), [(3,)])


@pytest.mark.parametrize(("renames", "readable"), [(0, 1), (1, 1), (2, 2)])
def test_crash_during_swap_leaves_complete_version_readable(
    spark, tmp_path, monkeypatch, renames, readable
):
    path = f"{tmp_path}/numbers.parquet"
    original_move = Folder.move_to
    allowed_renames = iter(range(renames))
    write_snapshot(numbers(spark, 1), path)

    def move_or_interrupt(folder, target):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_move(folder, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        write_snapshot(numbers(spark, 2), path)
    assert_rows_equal(read_raw_table(spark, str(tmp_path), "numbers"), [(readable,)])
    assert_rows_equal(write_snapshot(numbers(spark, 3), path), [(3,)])
    assert_rows_equal(read_previous_snapshot(spark, path), [(readable,)])


def test_failed_rename_rolls_back_immediately(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/numbers.parquet"
    original_move = Folder.move_to
    write_snapshot(numbers(spark, 1), path)

    def fail_staging_move(folder, target):
        if "/spare/" in folder.path:
            raise PermissionError
        original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_staging_move)
    with pytest.raises(PermissionError):
        write_snapshot(numbers(spark, 2), path)
    assert_rows_equal(pq.read_table(path), [(1,)])


def test_two_versions_are_retained_and_only_latest_is_visible(spark, tmp_path):
    for value in range(4):
        write_snapshot(
            numbers(spark, value).coalesce(1), f"{tmp_path}/numbers.parquet/"
        )
    assert sorted(
        pq.read_table(file)["n"][0].as_py() for file in tmp_path.rglob("part-*")
    ) == [2, 3]
    assert_rows_equal(pq.read_table(tmp_path), [(3,)])


def test_restore_is_reversible_and_requires_previous_snapshot(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    write_snapshot(numbers(spark, 1), path)
    with pytest.raises(ValueError, match="no earlier snapshot"):
        restore_snapshot(spark, path)
    write_snapshot(numbers(spark), path)
    assert_rows_equal(restore_snapshot(spark, path), [(1,)])
    assert_rows_equal(restore_snapshot(spark, path), [])


def test_failed_row_count_check_leaves_snapshot_versions_and_history_unchanged(
    spark, tmp_path
):
    settings = Settings(min_snapshot_share=0.5)
    published = publish(numbers(spark, 1, 2, 3, 4), str(tmp_path), "numbers", settings)
    with pytest.raises(
        SnapshotRejectedError, match="1 new rows are under 50% of its 4"
    ):
        publish(numbers(spark, 5), str(tmp_path), "numbers", settings)
    assert (
        published.snapshot.count() == 4
        and read_previous_snapshot(spark, published.snapshot_path) is None
    )
    assert_rows_equal(
        publish(numbers(spark, 6, 7), str(tmp_path), "numbers", settings).history,
        zip([1, 2, 3, 4, 6, 7]),
    )
