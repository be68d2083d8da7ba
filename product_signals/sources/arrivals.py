"""Detect the rows added to a table since its summary was last written, regardless of their dates.

Rows have no ingestion timestamp, so new rows are detected by file. Each summary is stored with a manifest of its
source files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from product_signals.sources.sinks import is_finished, read_back
from product_signals.sources.tables import conform_to_schema, read_raw_table, table_path


class ListedTable:
    """A table's ``rows``, with the path, size and modification time of exactly the ``files`` they are read from."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str) -> None:
        self.name = table
        self._path = table_path(data_dir, table)
        self._stored = read_raw_table(spark, data_dir, table)
        self.rows = conform_to_schema(self._stored, table)
        file_reader = spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        self.files = file_reader.load(
            _escape_glob_paths(map(unquote, self._stored.inputFiles()))
        ).drop("content")

    def rows_since(self, manifest_path: str) -> DataFrame | None:
        """Return the rows from files that are not in the stored manifest.

        Returns ``None`` if there is no fully written manifest, or if a listed file was deleted or modified; the summary
        must then be rebuilt. Both file lists are collected to the driver, which holds one anyway to plan a scan.
        """
        spark = self.rows.sparkSession
        if not is_finished(spark, manifest_path):
            return None
        current_files = set(self.files.collect())
        processed_files = set(read_back(self.files, manifest_path).collect())
        if not processed_files <= current_files:
            return None
        if processed_files == current_files:
            return self.rows.limit(0)
        reader = spark.read.schema(self._stored.schema).option("basePath", self._path)
        return conform_to_schema(
            reader.parquet(
                *_escape_glob_paths(
                    file.path for file in current_files - processed_files
                )
            ),
            self.name,
        )


def _escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters, because Spark interprets input paths as glob patterns."""
    return [re.sub(r"([\\*?{}\[\]])", r"\\\1", path) for path in paths]
