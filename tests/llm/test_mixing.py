"""Tests for source mixing, checked against worked examples and a full sort of each source by sampling key."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from product_signals.llm import jobs
from product_signals.llm.mixing import (
    Recipe,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, session_settings, to_tuples


def make_weights_df(spark, *pairs):
    return frame(spark, "source string, weight double", pairs)


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["b", None, "B", "é", "😀", "￿", "", "a10", "a2", "b"]
    docs = make_corpus_df(
        spark, [(doc_id, "x", "en", source) for doc_id, source in enumerate(sources)]
    )
    sorted_sources = ["", "B", "a10", "a2", "b", "é", "￿", "😀", None]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            assign_cyclic_weights(docs, (3, 1, 2)),
            zip(sorted_sources, [3.0, 1.0, 2.0] * 3),
        )


def test_shortfall_of_capped_source_is_redistributed(spark):
    # 1,500 words split 3:1:2 is 750, 250 and 500. Capping a at 200 pushes c over its cap of 600, so b gets the rest.
    doc_counts = {"a": 10, "b": 60, "c": 30}
    docs = make_corpus_df(
        spark,
        [
            (n, "w " * 10, "en", source)
            for source, count in doc_counts.items()
            for n in range(count)
        ],
    )
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2))).selectExpr(
        "*", "size * copies AS taken"
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").sum("taken")
    assert_rows_equal(
        totals_df,
        [("a", 100, 200.0, 200), ("b", 600, 700.0, 700), ("c", 300, 600.0, 600)],
    )


def test_threshold_samples_match_full_sort_and_are_nested_across_budgets(spark):
    docs = make_corpus_df(
        spark,
        [
            (n, "w " * (n % 9), "en", "hot" if n % 5 else f"s{n % 3}")
            for n in range(15_000)
        ],
    )
    config = Recipe(budgets=(0.1, 0.35, 1.5))
    sampling_keys = dict(docs.selectExpr("doc_id", config.ticket).collect())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_by_source = group_by_source(
            plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), config)
        )
    for rows in plan_by_source.values():
        previous_copies = Counter()
        for budget in config.budgets:
            sorted_rows = sorted(
                (row for row in rows if row.budget == budget),
                key=lambda row: sampling_keys[row.doc_id],
            )
            full_epochs, remaining = divmod(
                sorted_rows[0].target, sorted_rows[0].source_size
            )
            for row in sorted_rows:
                assert not row.size or row.copies == full_epochs + (
                    2 * remaining >= row.size
                )
                assert row.copies >= previous_copies[row.doc_id]
                previous_copies[row.doc_id] = row.copies
                remaining -= row.size


def test_job_is_within_half_a_document_of_each_target(spark, medium_dir):
    plan_by_source = group_by_source(jobs.plan_source_mix(spark, medium_dir))
    total_words = sum(row.size for rows in plan_by_source.values() for row in rows)
    assert sum(rows[0].target for rows in plan_by_source.values()) == pytest.approx(
        1.5 * total_words
    )
    for rows in plan_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_edge_case_plan_is_order_independent_and_matches_mixed_output(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    weights_df = assign_cyclic_weights(docs, (3, 1, 2))
    plan_rows = plan_mix(docs, weights_df).collect()
    expected_sizes = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert_rows_equal([(row.doc_id, row.size) for row in plan_rows], expected_sizes)
    assert_rows_equal(
        plan_mix(make_corpus_df(spark, rows[::-1]).coalesce(1), weights_df), plan_rows
    )
    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.dtypes == docs.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id", "source"),
        [(row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)],
    )


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs = make_corpus_df(
        spark, [(doc_id, "w w", "en", source) for doc_id, source in enumerate("abcde")]
    )
    weights_df = make_weights_df(
        spark,
        ("a", 1.0),
        ("a", 1.0),
        ("b", 0.0),
        ("c", None),
        ("d", float("nan")),
        ("z", 9.0),
    )
    assert dict(to_tuples(plan_mix(docs, weights_df).select("source", "copies"))) == {
        "a": 2,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).count() == 0
