"""Tests for exact deduplication, checked against an in-memory grouping by full text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from product_signals.llm import jobs
from product_signals.llm.exact_dedup import (
    HASH_BASE,
    EXACT_DUPLICATES_SQL,
    PRIMES,
    drop_exact_duplicates,
    exact_duplicates,
    compute_polynomial_fingerprints,
)
from tests.llm.corpora import (
    make_corpus_df,
    nulls_first,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    session_settings,
    get_shuffle_row_counts,
    to_tuples,
)

WHITESPACE_VARIANTS = [
    (20, "a b"),
    (21, "a \t\r\n b"),
    (22, " a b"),
    (23, "\na\x0bb"),
    (24, "a b"),
    (25, "A b"),
    (26, "ab"),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=nulls_first)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    actual_df = jobs.find_exact_copies(spark, medium_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected)


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *WHITESPACE_VARIANTS,
        (30, generate_text(6, 40_000).replace(" ", "\n ")),
        (31, generate_text(9)),
    ]
    assert_rows_equal(
        exact_duplicates(with_conflicting_columns(make_corpus_df(spark, rows))),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunk_hashes_combine_into_full_text_hash(spark, chunk_bytes):
    rows = [(1, ""), (2, "é😀" * 9), (3, generate_text(3))]
    high, low = (
        [
            sum(
                byte * HASH_BASE**position
                for position, byte in enumerate(text.encode())
            )
            % prime
            for _, text in rows
        ]
        for prime in PRIMES
    )
    actual_df = compute_polynomial_fingerprints(
        make_corpus_df(spark, rows), chunk_bytes
    ).select("row.doc_id", "fingerprint")
    assert_rows_equal(
        actual_df, [(row[0], a << 31 | b) for row, a, b in zip(rows, high, low)]
    )


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    # Moduli 2 and 3 allow only six fingerprints for twelve texts, which differ only in their last chunk.
    rows = [(doc_id, f"same start {doc_id % 12:02}") for doc_id in range(30)]
    assert_rows_equal(
        exact_duplicates(make_corpus_df(spark, rows), chunk_bytes=5, primes=(2, 3)),
        reference_exact_dedup(rows),
    )


def test_skewed_group_and_repeated_rows_are_not_split(spark):
    rows = [
        (doc_id, "copied" if doc_id % 3 else str(doc_id)) for doc_id in range(18_000)
    ] + [(-1, "again")] * 5_000
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            exact_duplicates(make_corpus_df(spark, rows)), reference_exact_dedup(rows)
        )


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    rows = [*make_edge_case_rows(100), *WHITESPACE_VARIANTS[1:]]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = to_tuples(deduped_df)
    assert_rows_equal(
        [row[:1] for row in actual],
        [row[:1] for row in reference_exact_dedup(rows) if row[3]],
    )
    assert all(row in to_tuples(docs) for row in actual)


def test_dedup_shuffles_text_column_once(spark, small_dir, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_exact_duplicates(jobs.read_documents(spark, small_dir)).explain(
            "formatted"
        )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_dedup_does_not_shuffle_unique_rows(spark, tmp_path):
    make_corpus_df(
        spark, [(doc_id, f"text {max(doc_id, 20)}") for doc_id in range(3_000)]
    ).write.parquet(f"{tmp_path}/docs")
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        deduped_df = drop_exact_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
        assert len(deduped_df.collect()) == 2_980
        assert (
            max(get_shuffle_row_counts(deduped_df._jdf.queryExecution().executedPlan()))
            < 100
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_duplicates(make_corpus_df(spark, [])).count()
        == drop_exact_duplicates(make_corpus_df(spark, [])).count()
        == 0
    )
