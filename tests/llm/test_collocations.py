"""Test collocation mining against a brute-force count of every n-gram in every clause."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from product_signals.llm import jobs
from product_signals.llm.bloom import BloomFilter, might_contain
from product_signals.llm.collocations import (
    COLLOCATIONS_SQL,
    PhraseRules,
    mine_collocations,
    build_score_sql,
)
from product_signals.llm.prefix_free import build_chunk_dictionary
from tests.llm.corpora import (
    make_corpus_df,
    run_corpus_sql,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame


def iter_ngrams(words, max_n):
    return (
        tuple(words[i : i + n])
        for n in range(1, max_n + 1)
        for i in range(len(words) - n + 1)
    )


def reference_collocations(rows, rules):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for clause in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(re.findall(rb"[^ \t]+", clause), rules.max_words)
            )
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase in freq
            if len(phrase) > 1 and freq[phrase] >= rules.min_count
        }
        subphrase_pairs = (
            (sub, parent)
            for parent in candidates
            for sub in iter_ngrams(parent, len(parent) - 1)
        )
        scored = []
        for ngram in candidates - {
            sub
            for sub, parent in subphrase_pairs
            if 100 * freq[parent] >= rules.fragment_percent * freq[sub]
        }:
            score, k = min(
                (
                    1000
                    * freq[ngram]
                    * total_words
                    // (freq[ngram[:k]] * freq[ngram[k:]]),
                    k,
                )
                for k in range(1, len(ngram))
            )
            scored.append(
                (
                    -score,
                    -freq[ngram],
                    b" ".join(ngram),
                    k,
                    freq[ngram[:k]],
                    freq[ngram[k:]],
                )
            )
        for rank, (score, count, phrase, *split_stats) in enumerate(
            sorted(scored)[: rules.top], 1
        ):
            yield lang, rank, phrase.decode(), -count, *split_stats, total_words, -score


def make_small_vocab_rows():
    """Generate texts from a small vocabulary, so that long phrases repeat, overlap themselves and tie."""
    rng = random.Random(5)
    words = [
        "a ",
        "A\t",
        "b  ",
        "É ",
        "😀 ",
        "～ ",
        "x\x00y ",
        "it's ",
        "new york city ",
        ". ",
        ",",
        "\r\n",
        "c\x0b",
    ]
    texts = ["".join(rng.choices(words, k=rng.randrange(60))) for _ in range(120)] + [
        "la " * 500,
        "tick tock " * 99,
    ]
    return [
        (n, text, rng.choice(["en", "en", "", "und", None]), "web")
        for n, text in enumerate(texts + texts[:30])
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(COLLOCATIONS_SQL, medium_dir)
    actual = jobs.rank_collocations(spark, medium_dir).toArrow()
    assert len(expected) > 20 and (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    ("rules", "modulus"),
    [
        (PhraseRules(min_count=3), 3),
        (PhraseRules(3, 2, fragment_percent=60, top=25), 1),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_chunking(spark, rules, modulus):
    rows = [*make_small_vocab_rows(), *make_edge_case_rows()]
    assert_rows_equal(
        mine_collocations(
            with_conflicting_columns(make_corpus_df(spark, rows)), rules, modulus
        ),
        reference_collocations(rows, rules),
    )


def test_results_unchanged_by_saturated_bloom_filter_many_buckets_and_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("product_signals.llm.phrase_counts.MAX_FILTER_WORDS", 1)
    monkeypatch.setattr("product_signals.llm.phrase_counts._WORDS_PER_BUCKET", 300)
    rows = (
        make_small_vocab_rows()
        + [(0, "the same old story, again", "en", "web")] * 20_000
    )
    rules = PhraseRules(min_count=4)
    assert_rows_equal(
        mine_collocations(make_corpus_df(spark, rows), rules),
        reference_collocations(rows, rules),
    )


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n + 1)} {generate_text(-1, 1_000)} {generate_text(100 + n, 7)}",
        )
        for n in range(2, 42)
    ]
    chunks = build_chunk_dictionary(
        make_corpus_df(spark, rows), window=4, modulus=8
    ).collect()
    assert sum(chunk.own * chunk.frequency for chunk in chunks) == sum(
        len(text.split()) for _, text in rows
    )
    assert sum(chunk.own for chunk in chunks if chunk.frequency == len(rows)) > 900


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 3 * 10**12 + 1, 10**14 + 31
    rows = [
        (a, 7 * a, 11 * a + 1, n),
        (a, a, n, n),
        (a, a + 1, n, n),
        (100, 100, 100, n),
    ]
    scores = frame(spark, "a bigint, l bigint, r bigint, n bigint", rows).selectExpr(
        build_score_sql(*"alrn")
    )
    assert_rows_equal(
        scores,
        [
            (1000 * count * total_words // (left * right),)
            for count, left, right, total_words in rows
        ],
    )


def test_bloom_filter_lookups_match_between_spark_and_numpy(spark):
    hashed_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom = BloomFilter.of(hashed_df.filter("id < 1000"), "hash", 1 << 20)
    matched_ids = sorted(row.id for row in bloom.split(hashed_df, "hash")[0].collect())
    assert matched_ids[:1_000] == list(range(1_000)) and len(matched_ids) < 1_200
    hashes = hashed_df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert (
        np.flatnonzero(might_contain(bloom.to_array(), hashes)).tolist() == matched_ids
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ,")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        mine_collocations(
            make_corpus_df(spark, rows), PhraseRules(max_words=2)
        ).collect()
        == []
    )
