"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *"row rank KEY key_ salt part size words tokens ids length offset fingerprint leader result document".split(),
    *"origin ticket copies weight host path keep quality spans position count node".split(),
    *"found more fields hashed slot bits number salt own frequency phrase segment seen fault total place".split(),
    "a.b`c",
)

_SYLLABLES = "ba ce di fo gu han jel kim lor mus nat pe qui ros tav ul ven wo xi yan zer é".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows, and duplicate and extreme IDs."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, "word", "en", ""),
        (5, "Ünïcode İİ K 😀 東京 no break \x00 nul\x1c\x85", "en", "b"),
        (6, generate_text(6, long_words), "en", "b"),
        (7, generate_text(7), "de", "b"),
        (7, generate_text(7), "de", "b"),
        (8, generate_text(8), "de", "c"),
        (8, generate_text(80), "de", "c"),
        (None, generate_text(9), "en", "c"),
        (None, generate_text(10), None, None),
        (None, None, None, None),
        (-(2**63), generate_text(11), "en", "a"),
        (2**63 - 1, generate_text(11), "en", "a"),
    ]


def make_corpus_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows of ``doc_id``, ``text`` and, optionally, ``lang`` and ``source``."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )


def make_corpus_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(rows)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add map columns, which cannot be compared or hashed, whose names collide with the operators' internal columns."""
    return docs.withColumns(
        {
            name: F.create_map(F.lit("from"), F.lit("input"))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a sample dataset's ``documents`` and ``benchmark`` tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()


def nulls_first(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id or 0


def reference_token_ids(text: str | None, file: str = "word_bpe_49k.json") -> list[int]:
    """Return a text's token IDs by calling the tokenizer directly."""
    return _load_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


@cache
def _load_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
