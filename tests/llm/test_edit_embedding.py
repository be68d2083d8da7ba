"""Test the edit embedding against a reference random walk, and near-duplicate search against all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from product_signals.llm.anchored_walks import compute_anchored_bands
from product_signals.llm.edit_distance import edit_distance, edit_distances
from product_signals.llm.edit_embedding import (
    EmbeddingConfig,
    compute_sample_bytes,
    hash_characters,
)
from product_signals.llm.edit_search import (
    HOT_BAND_THRESHOLD,
    SEARCH_EMBEDDING,
    edit_groups,
    add_pair_comparison,
)
from product_signals.llm.rare_segments import (
    MAX_SUPPORTED_EDIT_RATIO,
    find_segment_candidates,
)
from tests.llm.corpora import (
    find_connected_components,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, to_tuples

EMBEDDING = EmbeddingConfig()


def reference_fingerprint(text):
    """Compute a fingerprint by materializing the full output of each walk and then sampling it."""
    char_hashes = hash_characters(text)
    multipliers = EMBEDDING.coins(0, 4 * len(text) + 100).tolist()
    outputs = [[] for _ in range(EMBEDDING.walks)]
    for walk, output in enumerate(outputs):
        position = 0
        for step in count():
            if position == len(text):
                break
            output.append(position)
            position += (
                int(char_hashes[position]) * multipliers[step][walk] % 2**16 >= 2**15
            )
    samples = np.zeros((EMBEDDING.walks, EMBEDDING.samples), np.uint8)
    for step, walk, position in EMBEDDING.refills():
        if step < len(outputs[walk]):
            samples[walk, position] = compute_sample_bytes(
                step, char_hashes[[outputs[walk][step]]]
            )[0]
    return samples


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        diagonal, row[0] = row[0], row[0] + 1
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def add_typos(text, num_typos, seed):
    """Apply random insertions, deletions and substitutions to a text."""
    rng = random.Random(seed)
    for _ in range(num_typos):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def likeness(left_texts, right_texts):
    return (
        EMBEDDING.fingerprints(pa.array(left_texts))
        == EMBEDDING.fingerprints(pa.array(right_texts))
    ).mean(axis=(1, 2))


def find_segment_pairs(spark, texts, max_edit_ratio):
    nodes_df = make_corpus_df(spark, enumerate(texts)).selectExpr(
        "doc_id node", "length(text) size", "doc_id component", "text"
    )
    return set(
        to_tuples(
            find_segment_candidates(nodes_df, nodes_df, max_edit_ratio).select(
                "one.node", "other.node"
            )
        )
    )


def test_fingerprints_match_reference_regardless_of_batch():
    texts = [
        "",
        "a",
        "\x00",
        "😀é",
        *(generate_text(seed, 5 * seed) for seed in range(40)),
        generate_text(0, 1500),
    ]
    batch_fingerprints = EMBEDDING.fingerprints(pa.array(texts))
    assert np.array_equal(
        batch_fingerprints, [reference_fingerprint(text) for text in texts]
    )
    assert np.array_equal(
        batch_fingerprints[20:21], EMBEDDING.fingerprints(pa.array(texts[20:21]))
    )


def test_multi_batch_input_preserves_order_and_fingerprints():
    texts = [generate_text(seed, 7 * seed % 30) for seed in range(30)]
    assert np.array_equal(
        EMBEDDING.fingerprints(pa.array(texts * 900)),
        [reference_fingerprint(text) for text in texts] * 900,
    )


def test_similarity_decreases_with_edit_ratio_regardless_of_position():
    texts, unrelated = (
        [generate_text(seed + offset, 400)[:2000] for seed in range(60)]
        for offset in (0, 100)
    )
    assert likeness(texts, ["#" + text for text in texts]).mean() > 0.9
    assert likeness(texts, [add_typos(text, 5, 0) for text in texts]).mean() > 0.8
    assert (
        0.85
        < likeness(texts, [a[:1800] + b[:200] for a, b in zip(texts, unrelated)]).mean()
        < 0.95
    )
    assert (
        0.45
        < likeness(
            texts, [a[:1000] + b[:1000] for a, b in zip(texts, unrelated)]
        ).mean()
        < 0.62
    )
    assert likeness(texts, unrelated).max() < 0.2


@settings(deadline=None, max_examples=500, database=None)
@given(st.text("ab😀", max_size=30), st.text("ab😀", max_size=30), st.integers(0, 30))
def test_bounded_edit_distance_matches_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_batched_edit_distances_respect_per_pair_limits():
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab\0😀", k=rng.randint(0, 14))) for _ in range(200)]
    pairs = [
        (rng.randrange(200), rng.randrange(200), rng.randrange(16)) for _ in range(9000)
    ]
    reference = [(levenshtein(texts[i], texts[j]), limit) for i, j, limit in pairs]
    assert edit_distances(texts, *zip(*pairs)).tolist() == [
        distance if distance <= limit else None for distance, limit in reference
    ]
    assert edit_distances([], [], [], []).tolist() == []


def test_fingerprint_similarity_matches_between_spark_and_numpy(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_corpus_df(spark, rows)).selectExpr(
        "*", "substring(text, 2) AS other"
    )
    fingerprinted_df = EMBEDDING.with_fingerprints(
        docs, fingerprint="text", second="other"
    )
    texts = [row[1] or "" for row in rows]
    expected = likeness(texts, [text[1:] for text in texts]).tolist()
    actual = fingerprinted_df.select(
        "doc_id", EMBEDDING.likeness("fingerprint", "second")
    )
    assert_rows_equal(actual, zip((row[0] for row in rows), expected))


def test_lsh_bands_reach_90_percent_recall_without_false_positives():
    texts = [generate_text(seed, 200) for seed in range(200)]
    near_duplicates = [
        add_typos(text, 1 + seed % (len(text) // 20), seed)
        for seed, text in enumerate(texts)
    ]
    original_fps, duplicate_fps = (
        SEARCH_EMBEDDING.fingerprints(pa.array(batch))
        for batch in (texts, near_duplicates)
    )

    def candidate_rate(other_fps):
        return (
            (original_fps == other_fps)
            .reshape(len(texts), -1, SEARCH_EMBEDDING.band_samples)
            .all(axis=2)
            .any(axis=1)
            .mean()
        )

    assert (
        candidate_rate(duplicate_fps) >= 0.9
        and candidate_rate(np.roll(duplicate_fps, 1, axis=0)) == 0
    )


@pytest.mark.parametrize("size", [40, 150, 600, 2_000, 8_000, 50_000])
def test_recall_holds_across_lengths_for_random_edits_and_headers(size):
    def compute_bands(texts):
        anchored_bands = map(set, compute_anchored_bands(pa.array(texts)).to_pylist())
        # Longer texts must meet the recall target with anchored bands alone, without the full-walk bands.
        if size > 1_000:
            return list(anchored_bands)
        walk_bands = SEARCH_EMBEDDING.fingerprints(pa.array(texts)).reshape(
            len(texts), -1, SEARCH_EMBEDDING.band_samples
        )
        return [
            anchored | set(enumerate(map(bytes, full_walk)))
            for anchored, full_walk in zip(anchored_bands, walk_bands)
        ]

    texts = [
        generate_text(seed, size // 4)[:size]
        for seed in range(100 if size < 10_000 else 30)
    ]
    original_bands = compute_bands(texts)

    def candidate_rate(other_texts):
        return np.mean(
            [
                not left.isdisjoint(right)
                for left, right in zip(original_bands, compute_bands(other_texts))
            ]
        )

    for edit_ratio in (0.03, 0.05):
        assert (
            candidate_rate(
                [
                    add_typos(text, int(edit_ratio * size), seed)
                    for seed, text in enumerate(texts)
                ]
            )
            >= 0.9
        )
    for edit_ratio in (0.02, 0.03, 0.05):
        headers = (
            generate_text(1_000 + seed, size // 50 + 1)[: int(edit_ratio * size)]
            for seed in count()
        )
        assert (
            candidate_rate([header + text for header, text in zip(headers, texts)])
            >= 0.9
        )
    assert candidate_rate(texts[1:] + texts[:1]) == 0


def test_groups_long_texts_with_header_prefixed_duplicates(spark):
    texts = [generate_text(seed, 3_000)[: 5_000 + 70 * seed] for seed in range(100)]
    near_duplicates = [
        generate_text(1_000 + seed, 60)[: len(text) // 50] + text
        for seed, text in enumerate(texts)
    ]
    actual = edit_groups(make_corpus_df(spark, enumerate(texts + near_duplicates)))
    assert_rows_equal(actual, [(doc_id, doc_id % 100) for doc_id in range(200)])


def test_pair_comparison_matches_levenshtein(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 2_000)
    pairs = [
        (text, other)
        for other in (
            add_typos(text, 9, 0),
            generate_text(3, 99)[: len(text)],
            text[:99],
        )
    ]
    pairs += [(None, ""), ("a", None), (long_text, "#" * 300 + long_text)]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    docs = with_conflicting_columns(
        frame(spark, "id bigint, text string, other_text string", rows)
    )
    fingerprinted_df = SEARCH_EMBEDDING.with_fingerprints(
        docs, fingerprint="text", other_fingerprint="other_text"
    )
    expected_distances = [levenshtein(*pairs[0]), None, None, 0, None, 300]
    actual = add_pair_comparison(fingerprinted_df, "", "other_", "result").select(
        "id", "result.*"
    )
    assert_rows_equal(
        actual,
        [
            (n, distance is not None, distance)
            for n, distance in enumerate(expected_distances)
        ],
    )


@pytest.mark.parametrize("share", [0.05, MAX_SUPPORTED_EDIT_RATIO])
def test_segment_candidates_include_all_near_duplicates_in_both_directions(
    spark, share
):
    originals = [
        generate_text(size, 80)[:size] for size in (3, 7, 19, 20, 39, 40, 133, 400)
    ] + ["ab" * 50, "😀" * 40]
    randomly_edited = [
        add_typos(text, seed % int(share * len(text) + 2), seed)
        for text in originals
        for seed in range(12)
    ]
    # Evenly spaced edits are the worst case: they alter the maximum number of segments.
    stride = round(1 / share)
    evenly_edited = [
        "#".join(text[start : start + stride] for start in range(0, len(text), stride))
        for text in originals
    ]
    prefixed = ["#" * int(share * len(text) / (1 - share)) + text for text in originals]
    texts = sorted({"", *originals, *randomly_edited, *evenly_edited, *prefixed})
    pairs = list(combinations(range(len(texts)), 2))
    limits = [share * max(len(texts[i]), len(texts[j])) for i, j in pairs]
    expected_pairs = {
        pair
        for pair, distance in zip(
            pairs, edit_distances(texts, *zip(*pairs), limits).tolist()
        )
        if distance
    }
    assert len(expected_pairs) > 100 and expected_pairs | {
        pair[::-1] for pair in expected_pairs
    } <= find_segment_pairs(spark, texts, share)


def test_shared_header_does_not_cause_candidate_explosion(spark):
    pages = [
        generate_text(0)[:500] + generate_text(page)[:500] for page in range(1, 601)
    ]
    assert len(find_segment_pairs(spark, pages, 0.05)) < 0.03 * len(pages) ** 2


@pytest.mark.parametrize("crowded_band", [1, HOT_BAND_THRESHOLD])
def test_edit_groups_match_all_pairs_comparison(spark, crowded_band):
    texts = [
        add_typos(generate_text(cluster, 60), variant % 4, variant)
        for cluster in range(12)
        for variant in range(8)
    ]
    # These texts share bands through their common prefix, but only those with the same suffix seed are near-duplicates.
    texts += [
        generate_text(99, 60) + generate_text(suffix_seed, 15) + "!" * variant
        for suffix_seed in range(6)
        for variant in range(2)
    ]
    near_duplicate_pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if edit_distance(texts[i], texts[j], max(len(texts[i]), len(texts[j])) // 20)
        is not None
    ]
    actual = edit_groups(
        make_corpus_df(spark, enumerate(texts)), crowded_band=crowded_band
    )
    assert_rows_equal(
        actual, enumerate(find_connected_components(len(texts), near_duplicate_pairs))
    )


def test_groups_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, add_typos(generate_text(6, 40_000), 30, 0))]
    actual = to_tuples(
        edit_groups(with_conflicting_columns(make_corpus_df(spark, rows)))
    )
    expected_duplicates = [(2, 1), (None, 1), (20, 6), (2**63 - 1, -(2**63))]
    assert len(actual) == len(rows)
    assert_rows_equal([row for row in actual if row[0] != row[1]], expected_duplicates)


def test_empty_input_returns_no_rows(spark):
    assert edit_groups(make_corpus_df(spark, [])).count() == 0
