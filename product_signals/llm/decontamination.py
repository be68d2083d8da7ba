"""Find and remove passages in training texts that overlap with benchmarks (Brown et al., 2020).

The benchmark's normalised word windows (n-grams) are broadcast as a hash set, and every window of every text is looked
up without a shuffle. Each match is verified, so the result is exact. A benchmark too large for one broadcast is split
into shards. Shards after the first read only the texts that pass a Bloom filter of their windows, so they share a
single scan of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import to_aliased_columns
from product_signals.llm.documents import (
    TEXT_SQL,
    left_join_with_bloom_filter,
    select_keyed_texts,
    get_unused_column_name,
    select_texts,
    add_exclusive_prefix_sum,
)
from product_signals.llm.window_filter import find_candidate_texts
from product_signals.llm.window_index import SEPARATORS, WindowIndex
from product_signals.llm.words import TokenizedTexts
from product_signals.llm.workers import (
    SLICE_BYTES,
    map_batches,
    ship_package,
    slice_bounds,
    iter_text_slices,
)
from product_signals.operators.frames import union_all
from product_signals.sources.workspace import materialize

WINDOW_WORDS = 10
# Approximate limit on the bytes of benchmark items per broadcast. The resulting index is about eight times larger.
MAX_INDEX_BYTES = 8 << 20
# Replaces a removed passage. It counts as a word, so the surrounding words cannot form a new matching window.
REDACTION_MARKER = "[…]"

# DuckDB SQL equivalent of the counts from ``find_contamination``, assuming unique document ids.
CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^{SEPARATORS}]+'
    ) AS words, row_number() OVER () AS text_id
    FROM texts
), places AS (
    SELECT * EXCLUDE (word), list(word) OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING
    ) AS run
    FROM (SELECT doc_id, item_id, text_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), windows AS (
    SELECT DISTINCT item_id, run FROM places WHERE item_id IS NOT NULL AND (place = 1 OR len(run) = {WINDOW_WORDS})
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word
    FROM (SELECT doc_id, place, run[:width] AS run FROM places, (SELECT DISTINCT len(run) AS width FROM windows))
    JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE item_id IS NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word count ``n_hit``, matched ``item_ids`` and ``spans``.

    The benchmark must have ``item_id`` and ``text``. Texts are compared word by word, ignoring ASCII case and
    punctuation. A span is a maximal run of words that are each covered by a match of a benchmark window. It has word
    offsets (``first_word``, ``end_word``) and code point offsets (``start``, ``end``), both zero-based and
    end-exclusive. ``item_ids`` are distinct, sorted strings.

    Null and empty texts have no words in either input, and long texts are scanned in full. Items sharing an id are
    treated as one item, and a null id is treated as an empty string. Duplicate rows each produce an output row. Other
    columns are ignored. Empty ``docs`` returns an empty result, and an empty benchmark produces no spans.
    """
    findings_df = _add_findings(
        select_texts(docs), benchmark, "found", window_words, max_index_bytes
    )
    n_hit_sql = "aggregate(found.spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit"
    return findings_df.selectExpr(
        "doc_id", "found.n_words", n_hit_sql, "found.item_ids", "found.spans"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    findings_col = get_unused_column_name(docs, "found")
    findings_df = _add_findings(
        docs, benchmark, findings_col, window_words, MAX_INDEX_BYTES
    )
    return findings_df.filter(f"size({findings_col}.spans) = 0").drop(findings_col)


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Replace each contaminated span with ``REDACTION_MARKER``, preserving all rows, columns and null texts."""

    def redact_text(text: str, spans: Sequence[dict]) -> str:
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return REDACTION_MARKER.join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and redact_text(text, text_spans) for text, text_spans in rows],
            texts.type,
        )

    findings_col = get_unused_column_name(docs, "found")
    findings_df = _add_findings(
        docs, benchmark, findings_col, window_words, MAX_INDEX_BYTES
    )
    contaminated_text = F.expr(f"IF(size({findings_col}.spans) > 0, {TEXT_SQL}, NULL)")
    redacted_text = F.arrow_udf(redact_batch, "string")(
        contaminated_text, f"{findings_col}.spans"
    )
    return findings_df.withColumn(
        "text", F.coalesce(redacted_text, F.col("text").cast("string"))
    ).drop(findings_col)


def _add_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    """Add a struct column with each row's ``n_words``, ``spans`` and ``item_ids``."""
    if window_words < 1 or max_bytes < 1:
        raise ValueError(
            "a window needs at least one word, and an index at least one byte"
        )
    ship_package(docs.sparkSession)
    first_shard, *extra_shards = _split_benchmark(benchmark, window_words, max_bytes)
    if not extra_shards:
        return docs.withColumn(
            output_col,
            _build_findings_column(_broadcast_index(first_shard, window_words)),
        )
    candidates_df = find_candidate_texts(
        select_keyed_texts(docs), union_all(extra_shards), window_words
    )

    def materialize_hits(shard: DataFrame) -> DataFrame:
        index = _broadcast_index(shard, window_words)
        shard_findings_df = candidates_df.select(
            "row", _build_findings_column(index).alias("found")
        )
        hits_df = materialize(
            shard_findings_df.filter("size(found.spans) > 0").distinct()
        )
        index.destroy()
        return hits_df

    extra_col = get_unused_column_name(docs, "more")
    hits_by_row = (
        union_all(map(materialize_hits, extra_shards))
        .groupBy("row")
        .agg(*to_aliased_columns(**{extra_col: "collect_list(found)"}))
    )
    findings_df = left_join_with_bloom_filter(
        docs, materialize(hits_by_row)
    ).withColumn(
        output_col, _build_findings_column(_broadcast_index(first_shard, window_words))
    )
    all_findings_sql = f"(array({output_col}) || coalesce({extra_col}, array()))"
    merged_sql = f"""struct({output_col}.n_words, {_merge_spans_sql(f"flatten({all_findings_sql}.spans)")} AS spans,
        sort_array(array_distinct(flatten({all_findings_sql}.item_ids))) AS item_ids)"""
    return findings_df.withColumn(output_col, F.expr(merged_sql)).drop(extra_col)


def _merge_spans_sql(spans_sql: str) -> str:
    """Build SQL that sorts spans and merges those that overlap or are adjacent."""
    last_span = "try_element_at(done, -1)"
    extended_span = f"""struct({last_span}.first_word, greatest({last_span}.end_word, next.end_word) AS end_word,
        {last_span}.start, greatest({last_span}.`end`, next.`end`) AS `end`)"""
    return f"""aggregate(sort_array({spans_sql}), CAST(array() AS {_SPANS_TYPE}), (done, next) -> IF(
        next.first_word <= {last_span}.end_word, slice(done, 1, size(done) - 1) || array({extended_span}), done || array(next)
    ))"""


def _split_benchmark(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> list[DataFrame]:
    """Split the benchmark into shards of bounded size. Long items are chunked with overlap so no window is lost."""
    items_df = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", f"{TEXT_SQL} AS text"
    ).filter("text != ''")
    size_sql = "bigint(octet_length(item_id) + octet_length(text))"
    if (items_df.selectExpr(f"sum({size_sql})").first()[0] or 0) <= max_bytes:
        return [items_df]
    # This stride keeps each chunk well under the size limit, even with long words.
    stride = max(max_bytes // 1024, 1)

    def chunk_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches):
            words = TokenizedTexts.of(batch["text"], SEPARATORS)
            item_start = words.per_word(words.bounds[:-1])
            item_stop = words.per_word(words.bounds[1:])
            positions = np.arange(len(words))
            first_words = np.flatnonzero(
                ((positions - item_start) % stride == 0)
                & ((positions == item_start) | (positions + window_words <= item_stop))
            )
            last_words = (
                np.minimum(
                    first_words + stride + window_words - 1, item_stop[first_words]
                )
                - 1
            )
            chunks = [
                words.data[start:end].tobytes()
                for start, end in zip(words.starts[first_words], words.ends[last_words])
            ]
            yield batch["item_id"].take(words.text_of(first_words)), chunks

    chunks_df = map_batches(items_df, chunk_items, "item_id string, text string")
    offsets_df = add_exclusive_prefix_sum(
        chunks_df, [F.xxhash64("item_id", "text")], size_sql, "before"
    )
    sharded_df = materialize(
        offsets_df.selectExpr("item_id", "text", f"before div {max_bytes} AS part"),
        partition_by="part",
    )
    shard_ids = [row.part for row in sharded_df.select("part").distinct().collect()]
    return [
        sharded_df.filter(f"part = {shard_id}").drop("part")
        for shard_id in shard_ids or [0]
    ]


def _broadcast_index(items_df: DataFrame, window_words: int) -> Broadcast[WindowIndex]:
    table = items_df.toArrow()
    index = WindowIndex(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), window_words
    )
    return items_df.sparkSession.sparkContext.broadcast(index)


def _build_findings_column(index: Broadcast[WindowIndex]) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        slices = (texts[start:stop] for start, stop in slice_bounds(texts, SLICE_BYTES))
        return pa.concat_arrays(
            [_scan(text_slice, index.value) for text_slice in slices]
        )

    # Mark the UDF as nondeterministic so Spark does not duplicate it into every filter on its result.
    scan_udf = F.arrow_udf(
        scan_batch, f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
    ).asNondeterministic()
    return scan_udf(F.expr(TEXT_SQL))


def _scan(texts: pa.Array, index: WindowIndex) -> pa.StructArray:
    words = TokenizedTexts.of(texts, SEPARATORS)
    hits = index.find(words)
    hit_text_ids = words.text_of(hits.starts)
    max_stops = np.maximum.accumulate(hits.stops)
    is_span_start = (np.diff(hit_text_ids, prepend=-1) != 0) | (
        hits.starts > np.roll(max_stops, 1)
    )
    span_starts = hits.starts[is_span_start]
    span_ends = max_stops[np.roll(is_span_start, -1)]
    span_text_ids = hit_text_ids[is_span_start]

    continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    word_base = words.bounds[span_text_ids]
    char_base = to_char_offsets(words.byte_bounds[span_text_ids])
    char_offsets = (
        to_char_offsets(offsets) - char_base
        for offsets in (words.starts[span_starts], words.ends[span_ends - 1])
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - word_base, span_ends - word_base, *char_offsets], _SPAN_FIELDS
    )
    span_bounds, hit_bounds = (
        np.searchsorted(positions, words.bounds).tolist()
        for positions in (span_starts, hits.starts)
    )
    item_ids = [
        (
            index.item_ids(hits.item_starts[start:stop], hits.item_stops[start:stop])
            if start < stop
            else []
        )
        for start, stop in zip(hit_bounds, hit_bounds[1:])
    ]
    list_arrays = pa.ListArray.from_arrays(span_bounds, spans), pa.array(
        item_ids, pa.list_(pa.string())
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), *list_arrays], ["n_words", "spans", "item_ids"]
    )
