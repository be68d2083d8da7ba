"""Tests for the filtered containment join, checked against comparing every block with every template."""

from __future__ import annotations

import random

import pytest

from product_signals.llm import jobs
from product_signals.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from product_signals.llm.licenses import find_licenses, extract_bigrams, extract_words
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def quotes(block, template_text):
    words = extract_words(template_text)
    return [
        set(range(start, start + len(words)))
        for start in range(len(block))
        if block[start : start + len(words)] == words
    ]


def reference_license_scan(text, templates=TEMPLATES, min_containment=0.8, stride=64):
    words, matches = extract_words(text or ""), []
    mentions = [
        (position, label)
        for position in range(len(words))
        for phrase, label in PHRASES.items()
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    template_bigrams = [
        (template, extract_bigrams(template.text)) for template in templates
    ]
    for start in range(0, max(len(words) - stride, 1), stride):
        block = words[start : start + 2 * stride + 1]
        block_bigrams, candidates, best_scores = (
            extract_bigrams(" ".join(block)),
            [],
            {},
        )
        for (label, family, template_text), bigrams in template_bigrams:
            shared = block_bigrams & bigrams
            if len(shared) / len(bigrams) >= min_containment:
                candidates.append(
                    (
                        family,
                        (len(shared) / len(bigrams), len(shared), label),
                        shared,
                        quotes(block, template_text),
                    )
                )
        for family, rank_key, shared, spans in candidates:
            higher_ranked = [
                other
                for other in candidates
                if other[0] == family and other[1] > rank_key
            ]
            uncovered_spans = [
                span
                for span in spans
                if not any(
                    span <= other_span
                    for other in higher_ranked
                    for other_span in other[3]
                )
            ]
            if uncovered_spans or not any(
                shared <= other[2] for other in higher_ranked
            ):
                best_scores[family, rank_key[2]] = max(
                    best_scores.get((family, rank_key[2]), 0), rank_key[0]
                )
        matches += [
            (start, label, containment)
            for (_, label), containment in best_scores.items()
        ]
    return len(words), sorted(mentions), sorted(matches)


def collect_license_results(df):
    return [
        (*row[:2], list(map(tuple, row.mentions)), list(map(tuple, row.matches)))
        for row in df.collect()
    ]


def test_job_matches_brute_force(spark, medium_dir):
    expected = []
    for doc_id, text, *_ in read_sample_rows(medium_dir):
        n_words, mentions, matches = reference_license_scan(text)
        positions = [mention[0] for mention in mentions]
        labels = (
            ",".join(sorted({hit[1] for hit in hits}))
            for hits in (mentions, mentions + matches)
        )
        score = max((match[2] for match in matches), default=0.0)
        first = min(positions, default=None)
        last = max(positions, default=None)
        expected.append((doc_id, n_words, len(positions), first, last, *labels, score))
    assert {"gpl", "mit", "apache", "cc-by,cc-by-nc", "all-rights-reserved"} <= {
        row[6] for row in expected
    }
    assert_rows_equal(jobs.scan_licenses(spark, medium_dir), expected)


@pytest.mark.parametrize("min_containment", [0.3, 0.6, 1.0])
def test_filters_miss_no_matches_with_small_vocabulary(spark, min_containment):
    rng = random.Random(0)

    def generate_random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                "abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(min_words, max_words)
            )
        )

    templates = [
        LicenseTemplate(f"t{i}", f"f{i // 2}", generate_random_text(4, 11))
        for i in range(20)
    ]
    rows = [(doc_id, generate_random_text(0, 70)) for doc_id in range(150)]
    actual_df = find_licenses(
        make_corpus_df(spark, rows),
        templates,
        min_containment=min_containment,
        stride=10,
    )
    expected = [
        (doc_id, *reference_license_scan(text, templates, min_containment, 10))
        for doc_id, text in rows
    ]
    assert any(row[3] for row in expected)
    assert_rows_equal(collect_license_results(actual_df), expected)


def test_detects_wrapped_or_reworded_notices_without_false_positives(spark):
    notices = {
        "bsd": " * Redistribution and use in source and compiled forms, with or without\n * modification, are "
        "permitted provided that the following conditions\n * are met:",
        "lgpl": "# is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser "
        "General Public\n# License as published by the Free Software Foundation",
        "cc-by-nc-sa": "Shared as CC BY-NC-SA 4.0",
        "": "The rights of all guests are reserved under the house license, version 2.0",
    }
    docs = make_corpus_df(
        spark,
        [
            (n, f"{generate_text(n, 55)} {text} {generate_text(n, 200)}")
            for n, text in enumerate(notices.values())
        ],
    )
    actual_df = find_licenses(docs).selectExpr(
        "doc_id", "array_join(array_distinct(matches.label), ',')"
    )
    assert_rows_equal(actual_df, enumerate(notices))


def test_reports_each_license_in_block_once_and_excludes_similar_licenses(spark):
    # These notices are synthetic test data.
    notices = {
        "Text: CC BY-SA 4.0. Images: CC BY-NC 4.0": "cc-by-nc,cc-by-sa",
        "Text: CC BY-NC-SA 4.0. Images: CC BY-NC 4.0": "cc-by-nc,cc-by-nc-sa",
        "Creative Commons Attribution 4.0, maps Creative Commons Attribution-ShareAlike": "cc-by,cc-by-sa",
        "Under the GNU General Public License, parts under the GNU Lesser General Public License": "gpl,lgpl",
        "Text: CC BY-NC-SA 4.0. Images: CC BY-NC-SA 3.0": "cc-by-nc-sa",
        "CC BY-NC 4.0, see creativecommons.org/licenses/by-nc/4.0": "cc-by-nc",
    }
    actual_df = find_licenses(make_corpus_df(spark, enumerate(notices))).selectExpr(
        "doc_id", "array_join(matches.label, ',')"
    )
    assert_rows_equal(actual_df, enumerate(notices.values()))


def test_labels_spdx_identifiers_and_gnu_abbreviations(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "Licensed under GPLv3": "gpl",
        "Released under the AGPL v3.": "agpl",
        "Each file needs an SPDX-License-Identifier line": "",
    }
    actual_df = find_licenses(make_corpus_df(spark, enumerate(notices))).selectExpr(
        "doc_id", "array_join(matches.label, ',')"
    )
    assert_rows_equal(actual_df, enumerate(notices.values()))


def test_edge_cases_match_brute_force(spark):
    texts = [
        "cc CC_by cc-BY",
        "mİt license, mit license, émit license",
        f"{generate_text(1, 40_000)} under the MIT license",
    ]
    rows = [
        *make_edge_case_rows(100),
        *enumerate(texts, 20),
        (7, "All rights reserved"),
        (None, "Apache\nLicense"),
    ]
    actual_df = find_licenses(with_conflicting_columns(make_corpus_df(spark, rows)))
    assert_rows_equal(
        collect_license_results(actual_df),
        [(row[0], *reference_license_scan(row[1])) for row in rows],
    )


def test_rejects_template_longer_than_stride_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="words"):
        find_licenses(make_corpus_df(spark, []), stride=8)
    assert find_licenses(make_corpus_df(spark, [])).count() == 0
