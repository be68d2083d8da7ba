"""Staged overwrites and appends that leave the target folder unchanged if the write fails.

Each folder has a staging folder, ``_versions/spare/<name>`` under the same parent, which Parquet readers ignore. New
data is fully written there, and the two folders are then swapped. Nothing is deleted: the previous version stays in the
staging folder, available for rollback, until the next write replaces it. A table thus uses at most twice its size.

Appends are also staged first, each in a new folder under the table's ``_appending``. Spark's native appends share one
temporary folder, so the next append would commit the completed tasks of a killed job along with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from product_signals.sources.files import Folder, OwnedFolder

_WAS_LIVE, _WRITTEN = "_WAS_LIVE", "_WRITTEN"
_APPENDING, _NEW_FILES = "_appending", "files"


class StagedFolder:
    """A ``live`` folder and its staging folder, ``spare``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.live = Folder(spark, path)
        parent, _, name = self.live.uri().rpartition("/")
        self.spare = Folder(spark, f"{parent}/_versions/spare/{name}")
        self._parked = Folder(spark, f"{parent}/_versions/parked/{name}")

    def readable_path(self) -> str:
        """Return the path of the last committed version, which is the live folder unless a swap was interrupted."""
        return (
            self._parked.path
            if not self.live.exists() and self._parked.exists()
            else self.live.path
        )

    def keeps_previous(self) -> bool:
        """Return whether the staging folder holds the previous live version rather than an uncommitted write."""
        return self.spare.has(_WAS_LIVE)

    def swap_in(self, staged_folder: Folder) -> None:
        """Promote the staging folder, or one of its subfolders, to live, and move the previous version to its place."""
        if not self.live.exists():
            staged_folder.move_to(self.live)
            return
        if self.live.is_folder():
            self.live.mark(_WAS_LIVE)
        self.live.move_to(self._parked)
        try:
            staged_folder.move_to(self.live)
            self._parked.move_to(staged_folder)
        finally:
            self.repair()

    def repair(self) -> None:
        """Recover an interrupted swap: complete it if the new version is already live, otherwise roll it back."""
        if self._parked.exists():
            destinations = self.live, self.spare, self.spare.child("replaced")
            self._parked.move_to(
                next(folder for folder in destinations if not folder.exists())
            )


@contextmanager
def staged(spark: SparkSession, path: str, part: str | None = None) -> Iterator[str]:
    """Yield a staging path for overwriting ``path``. The data is committed only if the block exits without an error.

    The staging path may contain stale data, so the block must overwrite every table in it. If ``part`` is given, only
    that subfolder is committed.
    """
    folder = StagedFolder(spark, path)
    folder.repair()
    yield folder.spare.path
    folder.swap_in(folder.spare.child(part) if part else folder.spare)
    spark.catalog.refreshByPath(path)


@contextmanager
def appended(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging path for appending to ``path``. The files are added only if the block exits without an error.

    The append is committed at that point: if the job stops while moving the files, ``recover_pending_appends`` moves
    the rest. A new partition is added with a single rename.
    """
    table_folder = Folder(spark, path)
    if table_folder.exists() and not table_folder.is_folder():
        raise NotADirectoryError(f"cannot append to {path}, which is a single file")
    recover_pending_appends(spark, path)
    batch_folder = OwnedFolder(spark, f"{path}/{_APPENDING}", "batch")
    try:
        yield batch_folder.child(_NEW_FILES).path
        batch_folder.mark(_WRITTEN)
    except Exception:
        batch_folder.remove()
        raise
    try:
        batch_folder.child(_NEW_FILES).merge_into(table_folder)
    except (OSError, Py4JJavaError) as error:
        raise OSError(
            f"the rows wait in {batch_folder.path}, and the next write to {path} will add them: {error}"
        ) from error
    batch_folder.remove()
    spark.catalog.refreshByPath(path)


def recover_pending_appends(spark: SparkSession, path: str) -> None:
    """Complete interrupted appends to ``path`` that were fully staged. Any other write to it must call this first."""
    table_folder = Folder(spark, path)
    pending_folder = table_folder.child(_APPENDING)
    for batch_folder in map(pending_folder.child, pending_folder.names("batch-*")):
        if batch_folder.has(_WRITTEN) and batch_folder.has(_NEW_FILES):
            batch_folder.child(_NEW_FILES).merge_into(table_folder)
