"""Tests for tokenization, the seekable shard format, and round trips through Spark."""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from product_signals.llm import jobs, tokens
from product_signals.llm.shard_format import CorruptShardError, ShardReader, ShardWriter
from product_signals.llm.token_shards import read_token_shards, write_token_shards
from product_signals.llm.tokens import Encoder
from tests.llm.corpora import (
    make_corpus_df,
    nulls_first,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, session_settings

ENCODER = Encoder.from_file("word_bpe_49k.json", end_id=2)
TOKEN_IDS_BY_DOC = {None: [9], 4: [1, 2, 3], 7: list(range(500)), 11: [65_535]}


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_tokenized_rows(rows):
    def signed_hash(text):
        return int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), 42), signed=True
        )

    start = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (nulls_first(row[0]), signed_hash(row[1]))
    ):
        ids = [*reference_token_ids(text), 2]
        yield doc_id, start, len(ids), serialize_token_ids(ids)
        start += len(ids)


def make_small_shard():
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, id_bytes=2)
    for doc_id, ids in TOKEN_IDS_BY_DOC.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return buffer.getvalue()


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text() | st.text(" \t\n\x0b\x1c\x85 ́'sΣİe1.<|>^")))
def test_cached_encoding_matches_reference_tokenizer(texts):
    texts = [*texts, "a<|endoftext|> b <|startoftext|>"]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == [
        serialize_token_ids([*reference_token_ids(text), 2]) for text in texts
    ]


def test_uncached_words_containing_separator_are_encoded_correctly():
    texts = [
        f"{generate_text(500, 300)} ^ x^2 a^ ^^ \u2003 {generate_text(501, 300)}",
        "^ a^",
    ]
    tokens._load_tokenizer.cache_clear()
    for text in [*texts, " ".join(reversed(texts[0].split(" ")))]:
        assert ENCODER.encode(pa.array([text])).to_pylist() == [
            serialize_token_ids([*reference_token_ids(text), 2])
        ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 300)
    texts = pa.array([generate_text(seed) for seed in range(4)])
    for start in range(4):
        assert ENCODER.encode(texts[start : start + 1])[
            0
        ].as_py() == serialize_token_ids(
            [*reference_token_ids(generate_text(start)), 2]
        )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    text = "two  spaces\n\tand a tab "
    actual = Encoder.from_file("byte_bpe_50k.json", end_id=0).encode(pa.array([text]))
    assert actual.to_pylist() == [
        serialize_token_ids([*reference_token_ids(text, "byte_bpe_50k.json"), 0])
    ]


def test_shard_is_valid_zstandard_with_standard_seek_table():
    content = make_small_shard()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in TOKEN_IDS_BY_DOC.values() for token in ids
    ]
    assert struct.unpack("<IBI", content[-9:]) == (5, 0x80, 0x8F92EAB1)
    assert struct.unpack_from("<II", content, -77) == (0x184D2A5E, 69)
    assert struct.unpack_from("<III", content, -69)[1:] == (
        2,
        xxhash.xxh64(b"\x09\x00").intdigest() % 2**32,
    )


def test_corruption_is_detected_and_other_documents_remain_readable():
    content = bytearray(make_small_shard())
    # Corrupt one token ID of document 4, whose frame is too short to be compressed.
    content[content.index(b"\x01\x00\x02\x00\x03\x00")] = 5
    reader = ShardReader(io.BytesIO(content))
    assert [reader.read(index).tolist() for index in reader.find([11, 7, 99])] == [
        TOKEN_IDS_BY_DOC[7],
        TOKEN_IDS_BY_DOC[11],
    ]
    with pytest.raises(CorruptShardError, match="checksum"):
        reader.read(1)


@pytest.mark.parametrize("kept", [slice(0, 0), slice(0, -1), slice(1, None)])
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptShardError):
        ShardReader(io.BytesIO(make_small_shard()[kept]))


def test_job_round_trips_tokenizer_output(spark, small_dir, tmp_path):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_tokenized_rows(read_sample_rows(small_dir))
    ]
    assert_rows_equal(
        jobs.store_token_ids(spark, small_dir, str(tmp_path / "with space")), expected
    )


def test_edge_cases_round_trip_across_shards_and_support_lookup_by_id(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id)) for doc_id in range(100, 160)),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_shards(
            with_conflicting_columns(make_corpus_df(spark, rows)),
            tmp_path,
            ENCODER,
            shard_bytes=1500,
        )
    assert manifest_df.count() > 16
    # Simulate a partial file left by a lost executor.
    (tmp_path / "shards" / "0000000000000000-lost.zst").write_bytes(b"half a file")
    expected = list(reference_tokenized_rows(rows))
    assert_rows_equal(read_token_shards(spark, tmp_path), expected)
    assert_rows_equal(
        read_token_shards(spark, tmp_path, [7, 8, 50, 131]),
        [row for row in expected if row[0] in (7, 8, 131)],
    )
    assert read_token_shards(spark, tmp_path, []).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(make_corpus_df(spark, rows), tmp_path, ENCODER)


def test_large_ids_are_stored_in_four_bytes(spark, tmp_path):
    write_token_shards(
        make_corpus_df(spark, [(1, "a")]),
        tmp_path,
        Encoder(ENCODER.definition, end_id=2**32 - 1),
    )
    assert read_token_shards(spark, tmp_path).first().ids == serialize_token_ids(
        [*reference_token_ids("a"), 2**32 - 1]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_shards(make_corpus_df(spark, []), tmp_path, ENCODER)
    assert read_token_shards(spark, tmp_path).count() == 0
