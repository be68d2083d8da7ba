"""Tests for known secret patterns against reference regexes, and for the Markov models on held-out values.

All credentials in this file are fake.
"""

from __future__ import annotations

import hashlib
import random
import re
from string import ascii_uppercase, digits

import pytest

from product_signals.llm import jobs
from product_signals.llm.randomness import (
    generate_labelled_samples,
    train_randomness_model,
)
from tests.llm.corpora import make_edge_case_rows, generate_text, read_sample_rows
from tests.support import frame

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
FAKE_API_KEY = "q7ZxK2mVb9TwLr4YpHs8NdJ3"
BENIGN_IDENTIFIERS = """getUserAccountSettings internationalization MAX_RETRY_COUNT_LIMIT AbstractSingletonProxyFactoryBean
content-security-policy src/main/resources/templates convert_utf8_to_utf16 ArrayIndexOutOfBoundsException
Donaudampfschifffahrtsgesellschaft quarterly_report_2024 XMLHttpRequestUpload setOnClickListener""".split()


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_randomness_model(
        generate_labelled_samples(jobs.read_documents(spark, small_dir))
    )


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_known_patterns_and_ignores_ordinary_words(spark, medium_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.scan_secrets(spark, medium_dir).collect()
    }
    for doc_id, text, *_ in read_sample_rows(medium_dir):
        spans, row = find_pattern_spans(text), results_by_id[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.n_random
        ) == bool(spans)


def test_model_learns_from_provided_labels(spark):
    rows = [("abababababab", True), ("xyxyxyxyxyxy", False)] * 20
    rows += [(None, True), ("", False), ("é😀", False), ("q", None)]
    trained_model = train_randomness_model(
        frame(spark, "value string, is_random boolean", rows)
    )
    assert trained_model.log_ratio("abababab") > 0 > trained_model.log_ratio("xyxyxyxy")
