"""Test stored output after repeated, out-of-order and interrupted runs."""

from __future__ import annotations

import datetime as dt
import logging
import shutil
from types import SimpleNamespace

import pytest

from product_signals import plans
from product_signals.settings import Settings
from product_signals.sources.runs import ModelRun, store_run
from product_signals.sources.schemas import (
    FEED,
    PRICING,
    PRODUCTS,
    RAW_TABLES,
    SEARCH,
    SchemaError,
)
from product_signals.sources.sinks import HistoryAppendError, append_history, publish
from product_signals.sources.workspace import shared_root
from tests.support import (
    CUTOFF,
    append_file,
    ago,
    assert_rows_equal,
    frame,
    make_feed_record,
    write_tables,
)

STOCK_SCHEMA = "item string, date date, units bigint"


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, tmp_path):
    path = f"{tmp_path}/new/folder/table"
    append_history(frame(spark, "a string, b string", [("a1", "b1")]), path)
    history_df = append_history(
        frame(spark, "b string, a string", [("b2", "a2")]), path
    )
    assert_rows_equal(history_df.select("a", "b"), [("a1", "b1"), ("a2", "b2")])
    with pytest.raises(SchemaError, match="these columns differ: b, c"):
        append_history(frame(spark, "a string, b bigint, c string", []), path)


def test_publish_overwrites_snapshot_and_appends_to_history(spark, tmp_path):
    first_batch = [("a", ago(1), 1)]
    second_batch = [("b", ago(0), None)]
    for rows in (first_batch, second_batch, second_batch):
        published = publish(
            frame(spark, STOCK_SCHEMA, rows),
            str(tmp_path),
            "stock",
            history_partition="date",
        )
    assert_rows_equal(published.snapshot, second_batch)
    assert_rows_equal(published.history, first_batch + second_batch + second_batch)


def test_history_registered_in_catalog_includes_existing_rows(spark, tmp_path):
    daily_batches = [[("a", ago(age), age)] for age in range(3)]
    spark.sql(f"CREATE DATABASE listed LOCATION '{tmp_path}/database'")
    for rows, database in zip(daily_batches, [None, "listed", "listed"]):
        publish(
            frame(spark, STOCK_SCHEMA, rows),
            str(tmp_path),
            "stock",
            Settings(history_database=database),
            "date",
        )
    assert_rows_equal(
        spark.sql("SELECT item, date, units FROM listed.stock"),
        [row for (row,) in daily_batches],
    )


def test_failed_append_raises_and_keeps_snapshot(spark, tmp_path):
    (tmp_path / "history").write_text("a file where the folder should be")
    with pytest.raises(HistoryAppendError, match="could not append"):
        publish(frame(spark, STOCK_SCHEMA, [("a", CUTOFF, 1)]), str(tmp_path), "stock")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/snapshot/stock.parquet"), [("a", CUTOFF, 1)]
    )


def test_load_failure_is_reported_without_blocking_other_tables(
    spark, empty_dir, tmp_path, caplog
):
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / f"{SEARCH}.parquet").write_text(
        "a file where the folder should be"
    )
    with pytest.raises(HistoryAppendError):
        plans.load_raw_tables(spark, empty_dir, str(tmp_path))
    assert f"Could not load {SEARCH}" in caplog.text
    assert {
        path.stem for path in (tmp_path / "history").iterdir() if path.is_dir()
    } == set(RAW_TABLES) - {SEARCH}


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_export_fully_overwrites_previous_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {SEARCH: [("p", "a", ago(40), 1), (None, None, CUTOFF, None)]}
    )
    assert (
        plans.trailing_window_extract(
            spark, data_dir, f"{tmp_path}/out", days=90
        ).count()
        == 2
    )
    assert_rows_equal(
        plans.trailing_window_extract(spark, data_dir, f"{tmp_path}/out"),
        [(None, None, CUTOFF, None)],
    )


def test_job_rejects_input_dir_as_output_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be the data folder"):
        plans.compact_search_history(spark, str(tmp_path), f"file:{tmp_path}/")


@pytest.mark.parametrize(
    ("job", "part"),
    [
        (plans.validate_histories, "valid"),
        (plans.validate_histories, "quarantine"),
        (plans.validate_model_runs, "valid"),
        (plans.load_raw_tables, "snapshot"),
    ],
)
def test_overlapping_output_path_raises_and_leaves_input_intact(
    spark, tmp_path, job, part
):
    data_dir = tmp_path / "out put" / part
    write_tables(data_dir, {SEARCH: [("p", "a", CUTOFF, 1)]})
    (tmp_path / "link").symlink_to(data_dir)
    files_before = set(data_dir.rglob("*"))
    with pytest.raises(ValueError, match="output folder"):
        job(spark, f"{tmp_path}/link", f"{tmp_path}/out put")
    assert set(data_dir.rglob("*")) == files_before


def test_store_run_adds_metadata_and_registers_run(spark, tmp_path):
    items_df = frame(spark, "item string", [("a",)])
    for hour, notes in enumerate(["first try", None]):
        run = ModelRun(
            "daily", CUTOFF, "1.0", dt.datetime(2024, 4, 1, hour, tzinfo=dt.UTC), notes
        )
        stored_df = store_run(items_df, run, str(tmp_path), "items")
    assert_rows_equal(
        stored_df,
        [("daily_20240331", "a", dt.datetime(2024, 4, 1, 1), CUTOFF, "1.0", None)],
    )
    assert spark.read.parquet(f"{tmp_path}/model_runs.parquet").count() == 2


def write_late_search_feed(data_dir, *volumes):
    """Write one search row and a feed with one late-arriving record per volume, using the volume as its record ID."""
    key = {"product_id": "p", "keyword": "a", "date": ago(3)}
    late_records = [
        make_feed_record(volume, 0, SEARCH, **key, search_volume=volume)
        for volume in volumes
    ]
    return write_tables(data_dir, {SEARCH: [("p", "a", CUTOFF, 1)], FEED: late_records})


def test_stale_price_update_does_not_overwrite_newer_price(spark, tmp_path):
    def make_price_update(record_id, second, product, price):
        key = {"product_id": product, "date": CUTOFF, "marketplace": "m"}
        return make_feed_record(
            record_id, second, PRICING, **key, price=price, in_stock=1
        )

    existing_prices = [
        (product, CUTOFF, "m", 1.0, False) for product in ("old", "still")
    ]
    data_dir = write_tables(
        tmp_path / "in",
        {
            PRICING: existing_prices,
            FEED: [
                make_price_update(1, 5, "old", 2),
                make_price_update(2, 5, "new", 3),
            ],
        },
    )
    plans.merge_price_updates(spark, data_dir, f"{tmp_path}/out")
    next_batch_dir = write_tables(
        tmp_path / "next",
        {FEED: [make_price_update(3, 4, "old", 99), make_price_update(4, 5, "new", 4)]},
    )
    expected = [
        ("old", 2.0, True, "updated"),
        ("new", 4.0, True, "inserted"),
        ("still", 1.0, False, "kept"),
    ]
    for batch_dir in (next_batch_dir, data_dir):
        assert_rows_equal(
            plans.merge_price_updates(spark, batch_dir, f"{tmp_path}/out").drop(
                "marketplace", "date"
            ),
            expected,
        )


def test_catalog_upsert_replaces_whole_rows_and_is_idempotent(spark, tmp_path):
    products = [
        (product, None, "Brand", None, None, None) for product in ("same", "changed")
    ]
    feed = [
        make_feed_record(1, 0, PRODUCTS, product_id="same", brand="Brand"),
        make_feed_record(2, 0, PRODUCTS, product_id="changed"),
    ]
    data_dir = write_tables(tmp_path / "in", {PRODUCTS: products, FEED: feed})
    plans.upsert_product_catalog(spark, data_dir, f"{tmp_path}/out")
    append_file(
        data_dir,
        FEED,
        [make_feed_record(3, 0, PRODUCTS, product_id="new", brand='Café "X"')],
    )
    catalog_df = plans.upsert_product_catalog(spark, data_dir, f"{tmp_path}/out")
    expected = [
        ("same", "Brand", "unchanged"),
        ("changed", None, "updated"),
        ("new", 'Café "X"', "inserted"),
    ]
    assert_rows_equal(catalog_df.select("product_id", "brand", "action"), expected)
