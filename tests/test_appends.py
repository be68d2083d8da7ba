"""Tests that history appends are all-or-nothing, regardless of where the job fails."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from product_signals import plans
from product_signals.sources.files import Folder
from product_signals.sources.sinks import HistoryAppendError, append_history
from tests.support import make_arrow_table, assert_rows_equal, session_settings


def numbers(spark, start, stop):
    """Return a range with one row per partition, so each row is written by its own task to its own file."""
    return spark.range(start, stop, 1, stop - start).selectExpr(
        "id AS n", "int(id % 2) AS parity"
    )


def fail_moves_after(patch, allowed_moves):
    original_move = Folder.move_to
    remaining_moves = iter(range(allowed_moves))

    def move_or_fail(folder, target):
        if "/_appending/" in folder.path and next(remaining_moves, None) is None:
            raise PermissionError("made to fail")
        original_move(folder, target)

    patch.setattr(Folder, "move_to", move_or_fail)


def test_append_ignores_orphaned_task_output_from_killed_writer(spark, tmp_path):
    table_dir = tmp_path / "numbers.parquet"
    append_history(numbers(spark, 0, 1), str(table_dir))
    # Simulate the output that Hadoop's committer leaves behind when a job is killed after its first task.
    orphan_dir = table_dir / "_temporary" / "0" / "task_202403310000_0001_m_000000"
    orphan_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table({"n": "bigint"}, [(99,)]), orphan_dir / "part-left.parquet"
    )
    assert_rows_equal(
        append_history(numbers(spark, 1, 2), str(table_dir)).select("n"), zip([0, 1])
    )


def test_failed_append_adds_no_rows_with_v2_committer(spark, tmp_path):
    path = f"{tmp_path}/new folder/numbers.parquet"
    append_history(numbers(spark, 0, 1), path)
    failing_df = numbers(spark, 1, 65).selectExpr(
        "IF(n = 64, raise_error('made to fail'), n) AS n", "parity"
    )
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    ):
        with pytest.raises(PySparkException, match="made to fail"):
            append_history(failing_df, path)
    assert_rows_equal(
        append_history(numbers(spark, 1, 2), path).select("n"), zip([0, 1])
    )


@pytest.mark.parametrize("partition_by", [None, "parity"])
@pytest.mark.parametrize("allowed_moves", [0, 2])
def test_append_interrupted_during_renames_is_recovered_exactly_once(
    spark, tmp_path, monkeypatch, partition_by, allowed_moves
):
    path = f"{tmp_path}/numbers.parquet"
    append_history(numbers(spark, 0, 1), path, partition_by)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="the next write"):
        fail_moves_after(patch, allowed_moves)
        append_history(numbers(spark, 1, 5), path, partition_by)
    append_history(numbers(spark, 5, 6), path, partition_by)
    assert_rows_equal(
        append_history(numbers(spark, 6, 7), path, partition_by), numbers(spark, 0, 7)
    )
    assert_rows_equal(pq.read_table(path, columns=["n"]), zip(range(7)))


def test_new_partition_commits_in_one_rename_and_leaves_no_staged_files(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/numbers.parquet"
    append_history(numbers(spark, 0, 6).filter("parity = 0"), path, "parity")
    fail_moves_after(monkeypatch, 1)
    assert_rows_equal(
        append_history(numbers(spark, 0, 6).filter("parity = 1"), path, "parity"),
        numbers(spark, 0, 6),
    )
    assert not list((tmp_path / "numbers.parquet" / "_appending").iterdir())


@pytest.mark.parametrize(
    "allowed_moves", [0, 2], ids=["in its history", "in the register"]
)
def test_model_run_retried_after_failed_append_is_stored_once(
    spark, small_dir, tmp_path, monkeypatch, allowed_moves
):
    with monkeypatch.context() as patch, pytest.raises(
        OSError if allowed_moves else HistoryAppendError
    ):
        fail_moves_after(patch, allowed_moves)
        plans.score_products(spark, small_dir, str(tmp_path))
    scored_ids = (
        plans.score_products(spark, small_dir, str(tmp_path))
        .select("product_id")
        .distinct()
        .collect()
    )
    assert (
        scored_ids and spark.read.parquet(f"{tmp_path}/model_runs.parquet").count() == 1
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/history/predictions.parquet").select(
            "product_id"
        ),
        scored_ids,
    )
