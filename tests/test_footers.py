"""Tests that the default cutoff is read from Parquet footer statistics, falling back to a scan only when needed."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from product_signals.plans.inputs import load_tables_with_cutoff
from product_signals.sources.footers import DateSpan, build_span_query, read_date_span
from product_signals.sources.schemas import SEARCH, column_types
from product_signals.sources.tables import read_raw_table, table_path
from tests.support import (
    CUTOFF,
    append_file,
    ago,
    make_arrow_table,
    frame,
    session_settings,
)

SEARCHES = [("p", "a", ago(9), 1), (None, "a", CUTOFF, 1), ("p", "a", None, 1)]
EXPECTED_SPAN = DateSpan(ago(9), CUTOFF, 3, 2)


def read_span(spark, data_dir) -> DateSpan:
    return read_date_span(
        read_raw_table(spark, str(data_dir), SEARCH), str(data_dir), SEARCH
    )


def test_cutoff_is_resolved_without_reading_data_pages(spark, tmp_path):
    path = tmp_path / f"{SEARCH}.parquet"
    pq.write_table(make_arrow_table(column_types(SEARCH), SEARCHES), path)
    content = path.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    # Corrupt every page so that any scan would fail.
    path.write_bytes(content[:4].ljust(len(content) - len(footer), b"\xff") + footer)
    assert load_tables_with_cutoff(spark, str(tmp_path), [], None)[1] == CUTOFF
    assert read_span(spark, tmp_path) == EXPECTED_SPAN


def test_footer_query_inherits_session_conf_without_modifying_it(
    spark, small_dir, capsys
):
    with session_settings(spark, {"fs.made.up.option": "kept"}):
        original_conf = spark.conf.getAll
        query = build_span_query(
            read_raw_table(spark, small_dir, SEARCH), table_path(small_dir, SEARCH)
        )
        assert (
            spark.conf.getAll == original_conf
            and query.sparkSession.conf.get("fs.made.up.option") == "kept"
        )
    query.explain("formatted")
    assert (
        "PushedAggregation: [MIN(date), MAX(date), COUNT(*), COUNT(date)]"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "options", [{"write_statistics": False}, {"row_group_size": 1}]
)
def test_falls_back_to_scan_when_row_groups_lack_date_statistics(
    spark, tmp_path, caplog, options
):
    pq.write_table(
        make_arrow_table(column_types(SEARCH), SEARCHES),
        tmp_path / f"{SEARCH}.parquet",
        **options,
    )
    assert (
        read_span(spark, tmp_path) == EXPECTED_SPAN
        and "so they are scanned" in caplog.text
    )


def test_date_span_handles_multiple_files_date_partitions_and_string_dates(
    spark, tmp_path
):
    append_file(tmp_path / "files", SEARCH, SEARCHES[:1])
    append_file(tmp_path / "files", SEARCH, SEARCHES[1:])
    searches_df = frame(spark, SEARCH, SEARCHES)
    searches_df.write.parquet(
        table_path(f"{tmp_path}/folders", SEARCH), partitionBy="date"
    )
    searches_df.selectExpr("string(date) AS date").write.parquet(
        table_path(f"{tmp_path}/text", SEARCH)
    )
    assert [
        read_span(spark, tmp_path / layout) for layout in ("files", "folders", "text")
    ] == [EXPECTED_SPAN] * 3
