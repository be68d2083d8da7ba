"""Tests for the text classifier on held-out labels and the hierarchical site model on sites of known quality."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm import jobs
from product_signals.llm.quality import (
    Site,
    drop_low_quality,
    estimate_variance_components,
    score_documents,
)
from product_signals.llm.text_classifier import (
    SIGNAL_NAMES,
    TextClassifier,
    train_text_classifier,
)
from product_signals.sources.tables import read_raw_table
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, session_settings

# Uses word count as the only feature: the odds of high quality are 1:9 for one word, 1:1 for three and 9:1 for nine.
LENGTH_CLASSIFIER = TextClassifier(
    2 * np.eye(2 * len(SIGNAL_NAMES))[SIGNAL_NAMES.index("log word count")],
    -2 * math.log(3),
    0.0,
)
BAD, UNSURE, GOOD = "w", "w w w", "w " * 9


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs = jobs.read_documents(spark, medium_dir)
    labels = read_raw_table(spark, medium_dir, "labels")
    classifier = train_text_classifier(
        docs, labels.filter("doc_id % 2 = 0"), max_rows=150
    )
    scored_df = score_documents(docs, classifier, jobs.DEFAULT_SITE).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_site_prior_shifts_ambiguous_scores_by_strength_of_evidence(spark):
    texts_by_site = {
        ("fine", "news"): [GOOD] * 60,
        ("fine", "blog"): [GOOD] * 60,
        ("fine", "wiki"): [GOOD] * 60,
        ("fine", "ads"): [BAD] * 60,
        ("fine", "new"): [],
        **{("spam", path): [BAD] * 60 for path in "abcd"},
        **{("sound", path): [GOOD] * 30 for path in "abcd"},
        ("spam", "new"): [],
        ("tiny", "a"): [BAD],
        ("unseen", "a"): [],
    }
    pages = [
        (text, path, host)
        for (host, path), texts in texts_by_site.items()
        for text in [*texts, UNSURE]
    ]
    docs = make_corpus_df(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_rows = score_documents(
            docs, LENGTH_CLASSIFIER, jobs.DEFAULT_SITE
        ).collect()
    posteriors = {
        (row.host, row.path): row.p_quality
        for row in scored_rows
        if math.isclose(row.p_text, 0.5)
    }
    global_mean = np.mean([row.p_text for row in scored_rows])
    assert posteriors["unseen", "a"] == pytest.approx(global_mean)
    assert (
        posteriors["fine", "ads"]
        < 0.15
        < global_mean
        < posteriors["fine", "new"]
        < posteriors["fine", "news"]
    )
    assert (
        posteriors["spam", "a"] < posteriors["tiny", "a"] < global_mean
        and posteriors["spam", "a"] < posteriors["spam", "new"] < global_mean
    )


def test_posteriors_on_real_urls_match_leave_one_out_conditioning(spark, medium_dir):
    rng = random.Random(1)
    urls = pq.read_table(f"{medium_dir}/pages.parquet")["url"].to_pylist()
    site_biases = defaultdict(rng.random)
    # The texts are synthetic, so that each host and path is biased towards high or low quality.
    latent_qualities = [
        (
            site_biases[tuple(url.split("/")[:3])]
            + site_biases[tuple(url.split("/")[:4])]
        )
        / 2
        for url in urls
    ]
    texts = [
        UNSURE if rng.random() < 0.2 else GOOD if quality > rng.gauss(0.5, 0.1) else BAD
        for quality in latent_qualities
    ]
    docs = frame(
        spark,
        "doc_id bigint, text string, url string",
        zip(range(len(urls)), texts, urls),
    )
    scored_df = score_documents(docs, LENGTH_CLASSIFIER, jobs.infer_site(docs))
    aggregates = to_aliased_columns(
        n="double(count(*))", good="sum(p_text)", squares="sum(p_text * p_text)"
    )
    components = estimate_variance_components(
        scored_df.groupBy(*to_aliased_columns(host_key="host"), "path").agg(*aggregates)
    )
    rows = scored_df.collect()
    for row in rows:
        others = [
            other for other in rows if other.host == row.host and other is not row
        ]
        paths = np.array([other.path for other in others], object)
        covariance = (
            components.hosts
            + components.paths * (paths[:, None] == paths)
            + components.within * np.eye(len(others))
        )
        weighted_residuals = np.linalg.solve(
            covariance, [other.p_text - components.mean for other in others]
        )
        p_host = components.mean + components.hosts * weighted_residuals.sum()
        p_path = p_host + components.paths * weighted_residuals[paths == row.path].sum()
        odds = p_path / (1 - p_path) * row.p_text / (1 - row.p_text)
        assert (row.p_host, row.p_path, row.p_quality) == pytest.approx(
            (p_host, p_path, odds / (1 + odds))
        )
    assert len({row.host for row in rows}) > 20
    assert {row.keep for row in rows if texts[row.doc_id] == UNSURE} == {True, False}


def test_recovers_variance_components_of_simulated_hierarchy(spark):
    rng, rows = np.random.default_rng(0), []
    for host, host_mean in enumerate(rng.normal(0.6, 0.2, 1500)):
        for path_mean in rng.normal(host_mean, 0.1, rng.integers(1, 6)):
            values = rng.normal(path_mean, 0.3, rng.integers(1, 30))
            rows.append((str(host), float(len(values)), values.sum(), values @ values))
    components = estimate_variance_components(
        frame(spark, "host_key string, n double, good double, squares double", rows)
    )
    assert (
        components.mean,
        components.hosts,
        components.paths,
        components.within,
    ) == pytest.approx((0.6, 0.04, 0.01, 0.09), rel=0.12)


def test_extracts_host_and_first_path_segment_from_url(spark):
    urls = [
        "https://WWW.Example.com/blog/2024/a?b=c",
        "http://m.example.org/page",
        "not a url",
        None,
    ]
    site = Site.from_url()
    actual_df = frame(spark, "url string", zip(urls)).selectExpr(site.host, site.path)
    assert_rows_equal(
        actual_df,
        [("example.com", "blog"), ("m.example.org", ""), (None, None), (None, None)],
    )


@pytest.mark.parametrize(
    "labels", [[], [(7, 1), (7, 1), (8, None), (None, 0), (1, 0), (999, 0)]]
)
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, labels):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    classifier = train_text_classifier(
        docs, frame(spark, "doc_id bigint, quality bigint", labels)
    )
    scored_df = score_documents(docs, classifier, jobs.DEFAULT_SITE)
    assert_rows_equal(
        scored_df.select("doc_id", "keep"),
        [(row[0], bool((row[1] or "").strip())) for row in rows],
    )
    filtered_df = drop_low_quality(docs, classifier, jobs.DEFAULT_SITE)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang", "source"),
        [row for row in rows if (row[1] or "").strip()],
    )


@pytest.mark.parametrize("rows", [[], [(1, GOOD)]])
def test_scoring_handles_empty_and_single_row_input(spark, rows):
    scored_df = score_documents(
        make_corpus_df(spark, rows), LENGTH_CLASSIFIER, jobs.DEFAULT_SITE
    )
    assert_rows_equal(
        scored_df.select("doc_id", "keep"), [(row[0], True) for row in rows]
    )
