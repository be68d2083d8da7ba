"""Run pipeline stages sequentially, checkpointing each result so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from product_signals.operators.frames import union_all
from product_signals.sources.sinks import is_finished, write_once
from product_signals.sources.tables import table_path
from product_signals.sources.workspace import materialize, materialized_folders

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A step that transforms documents into a ``table``. ``settings`` captures everything else the result depends on."""

    name: str
    apply: Callable[[DataFrame], DataFrame]
    table: str
    settings: str


def run_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    other_inputs: Sequence[DataFrame],
    output_dir: str | None,
) -> DataFrame:
    """Run the stages and return the last materialized result. Scratch tables are removed after each stage.

    Without an ``output_dir``, results are temporary too, and each is removed once the next is materialized. With one,
    each result is a table in the data folder ``<stage>-<fingerprint>`` and is computed only if no run has completed it.
    The fingerprint covers the settings and each input file's path, size and modification time, so a completed result
    is never overwritten.
    """
    input_folders = []
    for stage in stages:
        with materialized_folders() as scratch_folders:
            docs = (
                _load_or_run_stage(stage, docs, other_inputs, output_dir)
                if output_dir
                else stage.apply(docs)
            )
        with materialized_folders() as result_folders:
            docs = docs if output_dir else materialize(docs)
        for folder in scratch_folders + input_folders:
            folder.remove()
        input_folders = result_folders
    return docs


def _load_or_run_stage(
    stage: Stage, docs: DataFrame, other_inputs: Sequence[DataFrame], output_dir: str
) -> DataFrame:
    path = table_path(
        f"{output_dir}/{stage.name}-{_fingerprint_inputs([docs, *other_inputs], stage.settings)}",
        stage.table,
    )
    if is_finished(docs.sparkSession, path):
        log.info("reusing %s", path)
        return docs.sparkSession.read.parquet(path)
    log.info("writing %s", path)
    return write_once(stage.apply(docs), path)


def _fingerprint_inputs(tables: Sequence[DataFrame], settings: str) -> str:
    """Hash the settings and the metadata of the files containing the tables' rows. No data columns are read."""
    file_hash_expr = (
        "xxhash64(file.file_path, file.file_size, file.file_modification_time) AS file"
    )
    metadata_dfs = (
        table.select(table.metadataColumn("_metadata").alias("file"))
        for table in tables
    )
    files_hash = (
        union_all(df.selectExpr(file_hash_expr) for df in metadata_dfs)
        .distinct()
        .selectExpr("bit_xor(file)")
        .first()[0]
    )
    return hashlib.sha256(f"{files_hash} {settings}".encode()).hexdigest()[:16]
