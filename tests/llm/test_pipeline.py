"""End-to-end pipeline tests with injected duplicates and spam, edge-case rows and empty tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from product_signals.cli import main
from product_signals.llm.jobs import JOBS
from product_signals.llm.stages import Stage, run_stages
from product_signals.sources.workspace import materialize
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    reference_token_ids,
    read_sample_rows,
    make_corpus_table,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    high_quality_ids = set(
        pq.read_table(f"{medium_dir}/labels.parquet", filters=[("quality", "=", 1)])[
            "doc_id"
        ].to_pylist()
    )
    rows_by_snippet = {
        row[1][300:340]: row
        for row in read_sample_rows(medium_dir)
        if row[0] in high_quality_ids and len(row[1]) > 1000
    }
    clean_rows = list(rows_by_snippet.values())[:40]
    longest_row = max(clean_rows, key=lambda row: len(row[1]))
    # Synthetic rows: spam, a duplicate with different whitespace, and a near-duplicate with one extra word.
    injected_rows = [
        (9001, "BUY!! NOW!! " * 80),
        (9002, longest_row[1].replace(" ", "  ")),
        (9003, longest_row[1] + " More."),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, [*clean_rows, *injected_rows])
    )
    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir))
        id_counts_by_stage.append(
            Counter(
                row.doc_id for row in docs.collect() if getattr(row, "piece", 0) == 0
            )
        )
    filtered, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert set(filtered) == {row[0] for row in clean_rows} | {9002, 9003}
    assert set(filtered - exact_deduped) == {9002} and set(
        exact_deduped - near_deduped
    ) == {9003}
    assert {mixed[doc_id] for doc_id in near_deduped} == {0, 1, 2} and set(mixed) < set(
        near_deduped
    )
    assert packed == mixed


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, rows):
    pq.write_table(make_corpus_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [7, 8, None], "quality": [1, None, 0]}),
        tmp_path / "labels.parquet",
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert {row.doc_id for row in pieces_df.collect()} == (
        {None, -(2**63), 4, 5, 6, 7, 8} if rows else set()
    )


def test_failed_run_resumes_and_changed_input_invalidates_checkpoints(
    spark, tmp_path, monkeypatch
):
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 1")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail")
        return (
            docs.filter("raise_error('stopped') IS NULL")
            if calls.count("fail") == 1
            else docs
        )

    def run_pipeline():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("fail", fail_once)]
    )
    pq.write_table(
        make_corpus_table([(1, "a"), (2, "b")]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [2] and calls == ["drop", "fail", "fail"]
    pq.write_table(
        make_corpus_table([(1, "a"), (2, "b"), (3, "c")]),
        tmp_path / "documents.parquet",
    )
    assert run_pipeline() == [2, 3] and calls[3:] == ["drop", "fail"]


def test_changed_weights_rerun_mixing_even_when_column_shadows_file_metadata(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, "one two", "en", "ab"[doc_id % 2]) for doc_id in range(100)]
    pq.write_table(
        make_corpus_table(rows).append_column("_metadata", pa.array(["own"] * 100)),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("mix", corpus_pipeline.mix_to_weights)]
    )
    for weights, dominant_source in [((2, 1), "a"), ((1, 2), "b")]:
        monkeypatch.setattr("product_signals.llm.jobs.SOURCE_WEIGHTS", weights)
        mixed_rows = corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        assert Counter(
            (row.source, row["_metadata"]) for row in mixed_rows
        ).most_common(1) == [((dominant_source, "own"), 100)]


def test_scratch_dir_retains_only_current_stage_input(spark, tmp_path, monkeypatch):
    scratch_counts = []

    def step(docs):
        scratch_counts.append(len(list(tmp_path.iterdir())))
        return materialize(materialize(docs)).filter(f"doc_id > {len(scratch_counts)}")

    monkeypatch.setattr(
        "product_signals.sources.workspace.shared_root", lambda _: str(tmp_path)
    )
    result_df = run_stages(
        make_corpus_df(spark, enumerate("abcde")),
        [Stage("step", step, "documents", "")] * 3,
        [],
        None,
    )
    assert (
        [row.text for row in result_df.collect()] == ["e"]
        and scratch_counts == [0, 1, 1]
        and len(list(tmp_path.iterdir())) == 1
    )


def test_training_sequences_contain_every_token_once(spark, tmp_path):
    rows = make_edge_case_rows(long_words=5_000)
    pq.write_table(make_corpus_table(rows), tmp_path / "documents.parquet")
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in JOBS["training_sequences"](spark, str(tmp_path)).collect()
    ]
    assert max(map(len, sequences)) == 4096
    assert sorted(np.concatenate(sequences)) == sorted(
        token_id for row in rows for token_id in [*reference_token_ids(row[1]), 1]
    )


def test_corpus_job_runs_from_cli(spark, small_dir, tmp_path):
    assert (
        main(["pack_documents", "--data", small_dir, "--output", str(tmp_path)], JOBS)
        == 0
    )
    pieces_df = spark.read.parquet(f"{tmp_path}/pack_documents.parquet")
    assert pieces_df.filter("piece = 0").count() == len(read_sample_rows(small_dir))
