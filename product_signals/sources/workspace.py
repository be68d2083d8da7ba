"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from product_signals.sources.files import Folder, OwnedFolder, unique_path
from product_signals.sources.sinks import write_in_place

_materialized_folders: ContextVar[list[OwnedFolder]] = ContextVar("materialized")


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    """Create a local temporary folder that is removed when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="product-signals-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, job_name: str
) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a unique path in shared storage."""
    if not output_dir:
        return unique_path(shared_root(spark), job_name)
    check_not_data_folder(spark, data_dir, output_dir)
    return str(output_dir)


def check_not_data_folder(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Raise a ``ValueError`` if ``output_dir`` is the data folder, where outputs would overwrite same-named inputs."""
    output_folder = Folder(spark, str(output_dir))
    data_folder = Folder(spark, str(data_dir))
    if output_folder.holds([data_folder.uri()]) and data_folder.holds(
        [output_folder.uri()]
    ):
        raise ValueError(f"the output folder must not be the data folder: {output_dir}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new temporary folder in shared storage, and remove it when the block exits."""
    folder = OwnedFolder(spark, shared_root(spark), "scratch")
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to shared storage and read them back, so they are computed once and survive executor loss.

    The stored copy is removed when the application exits.
    """
    spark = rows.sparkSession
    folder = OwnedFolder(spark, shared_root(spark), "scratch")
    stored_df = write_in_place(rows, folder.path, partition_by)
    folder.remove_at_exit()
    _materialized_folders.get([]).append(folder)
    return stored_df


@contextmanager
def materialized_folders() -> Iterator[list[OwnedFolder]]:
    """Track the folders that this thread materializes within the block, so the caller can clean them up early."""
    token = _materialized_folders.set([])
    try:
        yield _materialized_folders.get()
    finally:
        _materialized_folders.reset(token)
