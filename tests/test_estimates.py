"""Tests for approximate aggregations and iterative fits against exact reference values computed outside Spark."""

from __future__ import annotations

from collections import Counter

import pytest

from product_signals import plans
from product_signals.features.demand import daily_searches
from product_signals.models.season_index import ITERATIONS, compute_season_indexes
from product_signals.sources.schemas import PRODUCTS, SEARCH
from product_signals.sources.tables import read_table
from product_signals.specs import expand_spec_references
from tests.support import CUTOFF, assert_rows_equal, run_sql, to_tuples, write_tables

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_keyword_reach_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT category, month_start, count(*), count(DISTINCT keyword), count(DISTINCT product_id)
             FROM {{catalogued_searches}} GROUP BY ALL"""
    exact = to_tuples(run_sql(expand_spec_references(sql), data_dir))
    estimated = to_tuples(plans.approx_keyword_reach(spark, data_dir))
    for (*group, keyword_count, product_count), row in zip(
        sorted(exact), sorted(estimated), strict=True
    ):
        assert row == (*group, pytest.approx(keyword_count, rel=0.05), product_count)


def test_keyword_reach_is_accurate_at_high_cardinality(spark, tmp_path):
    searches = [(f"p{i % 2}", f"term {i % 60_001}", CUTOFF, 1) for i in range(100_000)]
    (row,) = plans.approx_keyword_reach(
        spark, write_tables(tmp_path, {SEARCH: searches})
    ).collect()
    assert row.keyword_estimate == pytest.approx(60_001, rel=0.05)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_cpc_percentile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT coalesce(category, 'unknown'), date_trunc('month', date)::DATE, list(cpc_p50)
             FROM {{known_clicks}} LEFT JOIN products USING (product_id) WHERE cpc_p50 > 0 GROUP BY ALL"""
    exact = to_tuples(run_sql(expand_spec_references(sql), data_dir))
    estimated = to_tuples(plans.approx_cpc_percentiles(spark, data_dir))
    for (*group, values), row in zip(sorted(exact), sorted(estimated), strict=True):
        assert row[:3] == (*group, len(values))
        for quantile, estimate in zip((0.5, 0.7, 0.9), row[3:], strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= quantile - 0.01
            )


def reference_daily_fit(data_dir: str) -> list[tuple]:
    sql = """SELECT product_id, coalesce(category, 'unknown'), month(date), search_volume
             FROM {{daily_searches}} LEFT JOIN products USING (product_id) WHERE search_volume > 0"""
    daily_rows = [
        (product, tuple(group), volume)
        for product, *group, volume in to_tuples(
            run_sql(expand_spec_references(sql), data_dir)
        )
    ]
    volumes = Counter()
    counts = Counter(group for _, group, _ in daily_rows)
    for product, group, volume in daily_rows:
        volumes.update({product: volume, group: volume})
    indexes = dict.fromkeys(counts, 1.0)
    for _ in range(ITERATIONS):
        index_sums, level_sums = Counter(), Counter()
        for product, group, _ in daily_rows:
            index_sums[product] += indexes[group]
        for product, group, _ in daily_rows:
            level_sums[group] += volumes[product] / index_sums[product]
        indexes = {group: volumes[group] / level_sums[group] for group in counts}
    category_indexes = {
        group: [index for other, index in indexes.items() if other[0] == group[0]]
        for group in counts
    }
    return [
        (
            *group,
            counts[group],
            indexes[group]
            * len(category_indexes[group])
            / sum(category_indexes[group]),
        )
        for group in counts
    ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_season_indexes_match_reference_daily_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        plans.category_season_index(spark, data_dir), reference_daily_fit(data_dir)
    )


def test_season_indexes_match_reference_above_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        "product_signals.models.season_index.MAX_BROADCAST_CATEGORIES", 1
    )
    daily_df = daily_searches(read_table(spark, awkward_dir, SEARCH))
    products_df = read_table(spark, awkward_dir, PRODUCTS)
    assert_rows_equal(
        compute_season_indexes(daily_df, products_df), reference_daily_fit(awkward_dir)
    )
