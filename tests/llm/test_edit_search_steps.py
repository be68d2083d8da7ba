"""Tests for the shuffle-reducing steps of the edit-distance search, checked against naive implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from product_signals.llm import pair_blocks
from product_signals.llm.anchored_walks import compute_anchored_bands
from product_signals.llm.edit_distance import within_limits
from product_signals.llm.edit_search import SEARCH_EMBEDDING
from product_signals.llm.gram_sketches import may_be_within_limits, sketch
from product_signals.llm.pair_blocks import (
    PAGE_CHARACTERS,
    assign_block_members,
    filter_near_duplicate_pairs,
)
from product_signals.llm.shared_bands import find_shared_bands
from tests.llm.corpora import generate_text
from tests.llm.test_edit_embedding import levenshtein, add_typos
from tests.support import assert_rows_equal, frame, session_settings, to_tuples

END = "struct<node: bigint, size: int>"


def make_nodes_df(spark, texts):
    return frame(spark, "node bigint, text string", list(enumerate(texts)))


def make_pairs_df(spark, texts, pairs):
    rows = [tuple((node, len(texts[node])) for node in pair) for pair in pairs]
    return spark.createDataFrame(rows, f"one {END}, other {END}")


def get_band_buckets(memberships):
    """Return the set of nodes for each band that has more than one node."""
    nodes_by_band = defaultdict(set)
    for band, node in memberships:
        nodes_by_band[band].add(node)
    return [frozenset(nodes) for nodes in nodes_by_band.values() if len(nodes) > 1]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.text("abcdef\0😀", min_size=13, max_size=60),
    st.integers(0, 12),
    st.integers(0, 99),
)
def test_ngram_filter_never_rejects_pair_at_distance_limit(text, num_typos, seed):
    texts = [text, add_typos(text, num_typos, seed) + "#"]
    distance = levenshtein(*texts)
    actual = within_limits(
        texts,
        [0, 1, 0, 1],
        [1, 0, 1, 0],
        [distance, distance, distance - 1, distance - 1],
    )
    assert actual.tolist() == [True, True, False, False]


def test_within_limits_handles_texts_shorter_than_ngram_and_empty_input():
    assert within_limits(
        ["", "a", "abcd"], [0, 0, 1, 2], [1, 2, 2, 0], [1, 3, 3, 4]
    ).tolist() == [1, 0, 1, 1]
    assert within_limits([], [], [], []).tolist() == []


@pytest.mark.parametrize("texts_per_bucket", [5, 1000])
def test_packed_bands_match_naive_index(spark, texts_per_bucket):
    # The first batch creates hot bands that have only a few members in later batches.
    near_duplicates = [add_typos(generate_text(0, 60), 2, seed) for seed in range(44)]
    paired_texts = [
        generate_text(seed, 40) + suffix
        for seed in range(1, 25)
        for suffix in ("", "!")
    ]
    texts = [*near_duplicates[:41], *paired_texts, "", *near_duplicates[41:]]
    fingerprints = SEARCH_EMBEDDING.fingerprints(pa.array(texts)).reshape(
        len(texts), -1, SEARCH_EMBEDDING.band_samples
    )
    naive_index = [
        (band, node)
        for node, bands in enumerate(fingerprints)
        for band in enumerate(map(bytes, bands))
    ]
    naive_index += [
        (band, node)
        for node, bands in enumerate(
            compute_anchored_bands(pa.array(texts)).to_pylist()
        )
        for band in bands
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        nodes_df = make_nodes_df(spark, texts).repartitionByRange(2, "node")
        buckets = get_band_buckets(
            to_tuples(find_shared_bands(nodes_df, SEARCH_EMBEDDING, texts_per_bucket))
        )
    assert set(buckets) == set(get_band_buckets(naive_index))
    assert buckets.count({41, 42}) == 1


@pytest.mark.parametrize("page_characters", [1, 3_000, PAGE_CHARACTERS])
def test_verified_pairs_match_levenshtein_for_any_block_size(spark, page_characters):
    texts = [
        "",
        *(
            add_typos(generate_text(family, 10), variant, variant)
            for family in range(4)
            for variant in range(7)
        ),
    ]
    pairs = random.Random(0).sample(list(combinations(range(len(texts)), 2)), 300)
    expected = [
        (b, a)
        for a, b in pairs
        if levenshtein(texts[a], texts[b]) <= 0.1 * max(len(texts[a]), len(texts[b]))
    ]
    candidates_df = make_pairs_df(
        spark, texts, pairs + [pair[::-1] for pair in pairs[::3]]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows_equal(
            filter_near_duplicate_pairs(
                candidates_df, make_nodes_df(spark, texts), 0.1, page_characters
            ),
            expected,
        )
    assert len(expected) > 20


def test_each_text_is_shuffled_once_per_block(spark):
    texts = [generate_text(seed, 30) for seed in range(50)]
    pairs = list(combinations(range(len(texts)), 2))
    members_df = assign_block_members(
        make_pairs_df(spark, texts, pairs), PAGE_CHARACTERS
    )
    assert members_df.count() == len(texts)
    assert_rows_equal(members_df.selectExpr("node", "explode(partners)"), pairs)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.text("abcdef\0😀", max_size=110),
    st.lists(st.tuples(st.integers(0, 110), st.text("ax", max_size=9))),
)
def test_sketch_filter_never_rejects_pair_at_distance_limit(text, edits):
    edited = text
    for position, replacement in edits[:4]:
        edited = edited[:position] + replacement + edited[position + 1 :]
    assert may_be_within_limits(
        [sketch(text), sketch(edited)], [0, 1], [1, 0], [levenshtein(text, edited)] * 2
    ).all()


def test_texts_of_false_positive_candidates_are_not_shuffled(spark, monkeypatch):
    texts = [generate_text(seed, 300)[:600] for seed in range(20)]
    texts.append(add_typos(texts[0], 10, 0))
    original_join = pair_blocks.join_balanced
    shuffled_nodes = []

    def spy_join(keys_df, contents_df, *args):
        if dict(contents_df.dtypes)["text"] == "string":
            shuffled_nodes.extend(row.node for row in keys_df.collect())
        return original_join(keys_df, contents_df, *args)

    monkeypatch.setattr(pair_blocks, "join_balanced", spy_join)
    candidates_df = make_pairs_df(spark, texts, combinations(range(len(texts)), 2))
    assert_rows_equal(
        filter_near_duplicate_pairs(candidates_df, make_nodes_df(spark, texts), 0.05),
        [(20, 0)],
    )
    assert sorted(shuffled_nodes) == [0, 20]
