"""Test validation and cleaning of typed tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from product_signals import plans
from product_signals.operators import joins
from product_signals.operators.validation import validate_table
from product_signals.plans import preparation
from product_signals.sources.quarantine import validate_and_store
from product_signals.sources.schemas import (
    COSTS,
    PREDICTIONS,
    PRODUCTS,
    PROFITS,
    REVIEWS,
    SCENARIOS,
    SEARCH,
    SchemaError,
)
from product_signals.sources.tables import read_table
from tests.support import (
    CUTOFF,
    INF,
    NAN,
    assert_rows_equal,
    frame,
    session_settings,
    get_shuffle_row_counts,
    write_tables,
)


def test_mistyped_columns_are_cast_only_when_lossless(spark):
    rows = [
        ("p", "2024-03-31", 12.0, "4.5"),
        ("q", "2024-02-30", 3.7, "4,5"),
        ("", "2024-03-31", -1.0, "87"),
    ]
    mistyped_df = frame(
        spark,
        "product_id string, date string, total_reviews double, rating_avg string",
        rows,
    )
    valid_df, rejected_df = validate_table(mistyped_df, REVIEWS)
    assert_rows_equal(valid_df, [("p", CUTOFF, 12, 4.5), ("", CUTOFF, -1, 87.0)])
    assert_rows_equal(rejected_df, [(*rows[1], "date,total_reviews,rating_avg")])


def test_missing_optional_columns_use_defaults(spark):
    valid_df, _ = validate_table(
        frame(spark, "scenario_name string, cvr_multiplier double", [("a", 0.5)]),
        SCENARIOS,
    )
    assert_rows_equal(valid_df, [("a", 1.0, 0.5, 1.0, 1.0, 1.0)])
    predictions_df = frame(
        spark,
        "run_id string, product_id string, date date, p_profit double",
        [("r", "p", CUTOFF, 0.5)],
    )
    assert_rows_equal(
        validate_table(predictions_df, PREDICTIONS)[0],
        [("r", "p", CUTOFF, 0.5, None, None, None, None)],
    )


def test_optional_column_accepts_nulls_and_rejects_unparseable_values(spark):
    products_df = frame(
        spark,
        "product_id string, first_instock_date string",
        [("p", None), ("q", "soon")],
    )
    valid_df, rejected_df = validate_table(products_df, PRODUCTS)
    assert_rows_equal(valid_df.select("product_id"), [("p",)])
    assert_rows_equal(rejected_df, [("q", "soon", "first_instock_date")])


def test_missing_nullable_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="lacks the columns: date, net_profit_30d"):
        validate_table(frame(spark, "product_id string", []), PROFITS)


def test_valid_and_rejected_rows_are_written_separately(spark, tmp_path):
    valid_row = ("p", CUTOFF, 1, 9.0)
    invalid_row = (None, CUTOFF, 1, INF)
    plans.validate_histories(
        spark,
        write_tables(tmp_path / "in", {REVIEWS: [valid_row, valid_row, invalid_row]}),
        f"{tmp_path}/out",
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out/valid", REVIEWS), [valid_row, valid_row]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine/{REVIEWS}.parquet"),
        [(*invalid_row, "product_id,rating_avg")],
    )


def test_clipping_preserves_all_rows_and_is_idempotent(spark, tmp_path):
    ratings = [
        ("p", 0.0, 2.5),
        ("p", 2.5, 2.5),
        ("p", 5.5, 5.0),
        ("p", NAN, None),
        (None, 7.0, 5.0),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        {REVIEWS: [(product, None, 3, raw) for product, raw, _ in ratings]},
    )
    assert_rows_equal(
        plans.clip_scores(spark, data_dir, f"{tmp_path}/out"),
        [("rating_avg", "p", 1, 1, 1, 10 / 3)],
    )
    expected_rows = [(product, None, 3, value) for product, _, value in ratings]
    assert_rows_equal(read_table(spark, f"{tmp_path}/out", REVIEWS), expected_rows)
    assert_rows_equal(
        plans.clip_scores(spark, f"{tmp_path}/out"),
        [("rating_avg", "p", 1, 0, 0, 10 / 3)],
    )


def test_compaction_counts_duplicates_and_quarantines_null_keys(spark, tmp_path):
    null_key_row = ("p", None, CUTOFF, 4)
    data_dir = write_tables(
        tmp_path / "in",
        {SEARCH: [*(("p", "a", CUTOFF, v) for v in (2, 9, 9, None)), null_key_row]},
    )
    assert_rows_equal(
        plans.compact_search_history(spark, data_dir, f"{tmp_path}/out"),
        [("p", "a", CUTOFF, 9, 4)],
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out/quarantine", SEARCH), [null_key_row]
    )
    assert_rows_equal(
        plans.compact_search_history(spark, f"{tmp_path}/out"),
        [("p", "a", CUTOFF, 9, 1)],
    )


@pytest.mark.parametrize("repeats", [2, 12_000])
def test_large_compaction_sizes_partitions_by_row_count_and_preaggregates_hot_keys(
    spark, tmp_path, monkeypatch, repeats
):
    unique_rows = [("p", f"term {i}", CUTOFF, i) for i in range(5_000)]
    data_dir = write_tables(
        tmp_path,
        {
            SEARCH: unique_rows
            + [("p", "a", CUTOFF, volume) for volume in range(repeats)]
        },
    )
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(preparation, "write_snapshot", lambda df, path: df)
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"},
    ):
        compacted_df = plans.compact_search_history(spark, data_dir)
        assert_rows_equal(
            compacted_df.collect(),
            [
                *((*row, 1) for row in unique_rows),
                ("p", "a", CUTOFF, repeats - 1, repeats),
            ],
        )
        assert compacted_df.select(F.spark_partition_id()).distinct().count() > 12
        assert (
            sum(
                get_shuffle_row_counts(
                    compacted_df._jdf.queryExecution().executedPlan()
                )
            )
            <= 5_002
        )


def test_validate_and_store_reads_each_row_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    reviews_df = frame(
        spark,
        REVIEWS,
        [("p", CUTOFF, 1, 4.0), ("p", CUTOFF, 2, 4.0), ("p", None, 1, NAN)],
    )
    valid_count, quarantine_df = validate_and_store(
        reviews_df.filter(count_rows_udf()),
        REVIEWS,
        f"{tmp_path}/good",
        f"{tmp_path}/bad",
    )
    assert_rows_equal(quarantine_df, [("p", None, 1, NAN, "date,rating_avg")])
    assert (valid_count, rows_read.value) == (2, 3)


def test_stored_outputs_match_validate_table_across_source_variants(spark, tmp_path):
    other_values = 1.0, 1.0, 1.0, 1.0, NAN
    costs_df = frame(
        spark,
        COSTS,
        [("p", CUTOFF, 1.0, *other_values), ("q", CUTOFF, INF, *other_values)],
    )
    source_dfs = [
        costs_df,
        costs_df.select(*reversed(costs_df.drop("landed").columns)),
        costs_df.filter("product_id = 'q'"),
        costs_df.selectExpr(
            "* EXCEPT (cogs)", "string(cogs) AS cogs", "'own column' AS verdict"
        ),
    ]
    paths = f"{tmp_path}/valid", f"{tmp_path}/quarantine"
    for source_df in source_dfs:
        valid_count, _ = validate_and_store(source_df, COSTS, *paths)
        for stored_table, expected_df in zip(
            map(pq.read_table, paths), validate_table(source_df, COSTS)
        ):
            assert stored_table.column_names == expected_df.columns
            assert_rows_equal(stored_table, expected_df)
        assert valid_count == len(pq.read_table(paths[0]))
