"""Parquet writers for snapshots, append-only history tables and partition overwrites."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from product_signals.functions.expressions import literal
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.files import Folder
from product_signals.sources.schemas import SchemaError
from product_signals.sources.staging import StagedFolder, appended, staged
from product_signals.sources.tables import table_path

_COMPLETE = "_COMPLETE"

# Validates a staged table before it is committed, and raises to abort the commit.
AuditFn = Callable[[DataFrame], None]


@dataclass(frozen=True)
class PublishResult:
    """A table's snapshot and history after publishing. ``history`` is ``None`` if the append was skipped."""

    snapshot_path: str
    snapshot: DataFrame
    history: DataFrame | None


class HistoryAppendError(RuntimeError):
    """Raised when the history append fails after the snapshot was replaced. The snapshot is not rolled back."""


class SnapshotRejectedError(ValueError):
    """Raised when a new snapshot fails its audit. The existing snapshot is left unchanged."""


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    audit: AuditFn | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, creating missing folders, and return the stored table.

    The data is staged and audited before it is swapped in (write-audit-publish), so a failure leaves the existing
    table unchanged. A path that contains any input files of ``df`` is rejected.
    """
    check_path_not_input(df, path)
    with staged(df.sparkSession, path) as staging_path:
        staged_df = write_in_place(df, staging_path, partition_by)
        if audit:
            audit(staged_df)
    return read_back(df, path, partition_by)


def read_previous_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the previous version of the snapshot at ``path``, or ``None`` after the first write or a failed one."""
    folder = StagedFolder(spark, path)
    return spark.read.parquet(folder.spare.path) if folder.keeps_previous() else None


def restore_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Roll back the snapshot at ``path`` to its previous version and return it. A second call undoes the rollback."""
    with staged(spark, path):
        if read_previous_snapshot(spark, path) is None:
            raise ValueError(f"no earlier snapshot of {path} is kept")
    return spark.read.parquet(path)


def write_in_place(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` without staging, and return the stored table.

    A failure leaves no table, so use this for scratch tables or for output protected by a completion marker or replay.
    """
    check_path_not_input(df, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return read_back(df, path, partition_by)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run completed the write, and return the stored table."""
    if not is_finished(df.sparkSession, path):
        write_in_place(df, path)
        mark_finished(df.sparkSession, path)
    return read_back(df, path)


def mark_finished(spark: SparkSession, path: str) -> None:
    """Write a completion marker for the table at ``path``. The next write to the table removes it."""
    Folder(spark, path).mark(_COMPLETE)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a completion marker."""
    return Folder(spark, path).has(_COMPLETE)


def append_history(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Append ``df`` to the table at ``path``, creating it if needed, and return the full stored table.

    Columns are matched by name and must have the table's types. Rows are not deduplicated, so this is not idempotent.
    The data is fully staged before it is moved in, so a failed or killed write appends nothing.
    """
    spark = df.sparkSession
    with appended(spark, path) as staging_path:
        if Folder(spark, path).has(
            f"{partition_by}=*" if partition_by else "*.parquet"
        ):
            existing_df = spark.read.parquet(path)
            mismatched_columns = {
                name for name, _ in set(existing_df.dtypes) ^ set(df.dtypes)
            }
            if mismatched_columns:
                raise SchemaError(
                    f"cannot append to {path}: these columns differ: {', '.join(sorted(mismatched_columns))}"
                )
            if not partition_by and existing_df.columns != df.columns:
                df = df.select(*existing_df.columns)
        df.write.parquet(staging_path, partitionBy=partition_by)
    return read_back(df, path, partition_by)


def register_in_catalog(
    stored_df: DataFrame, name: str, path: str, partition_by: str | None = None
) -> None:
    """Register the data at ``path``, including all partitions, as the external table ``name``.

    This only updates metadata. ``saveAsTable`` would delete the contents of a folder that is not yet in the catalog.
    """
    spark = stored_df.sparkSession
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    location = literal(Folder(spark, path).uri())
    schema_ddl = stored_df.schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite), so the write is idempotent."""
    check_path_not_input(df, path)
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column so that each partition is written as a few well-sized files.

    Only adaptive query execution can split a skewed partition across tasks, so without it ``df`` is returned unchanged.
    """
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", partition_by) if aqe_enabled else df


def publish(
    df: DataFrame,
    output_dir: str,
    table: str,
    settings: Settings = DEFAULTS,
    history_partition: str | None = None,
) -> PublishResult:
    """Overwrite ``snapshot/<table>.parquet`` and append the same rows to ``history/<table>.parquet``.

    The history append reads from the stored snapshot, so ``df`` is computed once. If the computation fails or the row
    count does not meet ``settings.min_snapshot_share``, both tables are left unchanged.
    """
    latest_path = snapshot_path(output_dir, table)
    snapshot_df = write_snapshot(
        df,
        latest_path,
        audit=_min_row_ratio_audit(latest_path, settings.min_snapshot_share),
    )
    if not settings.append_history:
        return PublishResult(latest_path, snapshot_df, None)
    append_path = history_path(output_dir, table)
    try:
        history_df = append_history(snapshot_df, append_path, history_partition)
    except (SchemaError, OSError, PySparkException, Py4JJavaError) as error:
        raise HistoryAppendError(
            f"wrote {latest_path}, but could not append to {append_path}: {error}"
        ) from error
    if settings.history_database:
        register_in_catalog(
            history_df,
            f"{settings.history_database}.{table}",
            append_path,
            history_partition,
        )
    return PublishResult(latest_path, snapshot_df, history_df)


def snapshot_path(output_dir: str, table: str) -> str:
    """Return the path where ``publish`` writes a table's latest snapshot."""
    return table_path(f"{output_dir}/snapshot", table)


def history_path(output_dir: str, table: str) -> str:
    """Return the path where ``publish`` appends a table's history."""
    return table_path(f"{output_dir}/history", table)


def read_back(
    written_df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Read the table at ``path`` with the schema of ``written_df``, even if no rows were written."""
    stored_df = written_df.sparkSession.read.schema(written_df.schema).parquet(path)
    return stored_df.to(written_df.schema.toNullable()) if partition_by else stored_df


def check_path_not_input(df: DataFrame, path: str) -> None:
    """Raise a ``ValueError`` if ``path`` contains any input files of ``df``."""
    target = Folder(df.sparkSession, path)
    if target.exists() and target.holds(map(unquote, df.inputFiles())):
        raise ValueError(
            f"cannot overwrite {path}, which holds this job's input; choose another output folder"
        )


def _min_row_ratio_audit(path: str, min_ratio: float) -> AuditFn:
    """Build an audit that catches truncated input by requiring at least ``min_ratio`` of the row count at ``path``."""

    def audit(df: DataFrame) -> None:
        if min_ratio and Folder(df.sparkSession, path).exists():
            new_count = df.count()
            old_count = df.sparkSession.read.parquet(path).count()
            if new_count < min_ratio * old_count:
                raise SnapshotRejectedError(
                    f"kept {path}: {new_count} new rows are under {min_ratio:.0%} of its {old_count}"
                )

    return audit
