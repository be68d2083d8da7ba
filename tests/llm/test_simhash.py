"""Tests for SimHash and the Gray-order index, checked against an all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from product_signals.llm import jobs
from product_signals.llm.gray_index import Nodes, gray_rank, find_hamming_edges
from product_signals.llm.simhash import drop_near_duplicates, find_simhash_groups
from tests.llm.corpora import (
    find_connected_components,
    make_corpus_df,
    nulls_first,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, to_tuples


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_bits):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_bits)
    ).tolist()


def reference_simhash_dedup(rows):
    rows = sorted(rows, key=lambda row: nulls_first(row[0]))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = find_connected_components(len(rows), find_close_pairs(fingerprints, 2))
    return [
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def test_job_matches_brute_force(spark, small_dir):
    assert_rows_equal(
        jobs.find_near_copies(spark, small_dir),
        reference_simhash_dedup(read_sample_rows(small_dir)),
    )


def test_edge_cases_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "Two WORDS"),
        (21, "two\nwords"),
        (22, generate_text(6, 40_000) + " more"),
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    expected = reference_simhash_dedup(rows)
    actual_df = find_simhash_groups(docs).selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert_rows_equal(actual_df, expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, None, None, -(2**63), 4, 5, 6, 7, 8, 8, 20)],
    )


@pytest.mark.parametrize(("max_bits", "page_nodes"), [(2, 24), (3, 300), (1, 5000)])
def test_index_yields_same_connected_components_as_brute_force(
    spark, max_bits, page_nodes
):
    rng = random.Random(max_bits)
    values = [
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(300)),
        *range(1 << 40, (1 << 40) + 200),
    ]
    while len(values) < 2_000:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = sorted(set(values))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    edges = to_tuples(
        find_hamming_edges(
            frame(spark, "fingerprint bigint", zip(signed_values)), max_bits, page_nodes
        )
    )
    index_by_value = {value: index for index, value in enumerate(signed_values)}
    actual = find_connected_components(
        len(values), [(index_by_value[src], index_by_value[dst]) for src, dst in edges]
    )
    assert actual == find_connected_components(
        len(values), find_close_pairs(values, max_bits)
    )


def test_gray_rank_inverts_gray_code(spark):
    codes_df = spark.range(-500, 500).selectExpr(
        "id", "id ^ shiftrightunsigned(id, 1) AS code"
    )
    assert codes_df.filter(f"{gray_rank('code')} != id").isEmpty()


def test_parent_node_stores_bits_common_to_its_children():
    patterns = np.array([0b1000, 0b1001, 0b1011, 0b1010, 0b1110], np.uint64)
    parents = Nodes(np.arange(5), np.full(5, 0b1111, np.uint64), patterns).parents()
    assert (parents.masks.tolist(), parents.patterns.tolist()) == (
        [0b1100, 0b1111],
        [0b1000, 0b1110],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(make_corpus_df(spark, [])).count() == 0
