"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A path on cluster storage, accessed through the same Hadoop FileSystem client as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI of the path."""
        return self._system.makeQualified(self._location).toString()

    def child(self, name: str) -> Folder:
        """Return the child path with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def holds(self, uris: Iterable[str]) -> bool:
        """Return whether any of the fully qualified URIs is this path or lies under it, resolving local symlinks."""
        base_uri = _normalize_uri(self.uri())
        return any(_normalize_uri(uri).startswith(base_uri) for uri in uris)

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._location)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._system.isDirectory(self._location)

    def has(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in the folder that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the folder."""
        stream = self._system.create(self._location.suffix(f"/{name}"), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist, creating any missing parent folders."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Recursively move entries into ``target`` without overwriting, using one rename per new file or folder."""
        if not target.exists():
            self.move_to(target)
        elif self.is_folder():
            for status in self._system.listStatus(self._location):
                name = status.getPath().getName()
                self.child(name).merge_into(target.child(name))

    def _matches(self, pattern: str):
        return self._system.globStatus(self._location.suffix(f"/{pattern}")) or []


class OwnedFolder(Folder):
    """A uniquely named folder under ``parent`` that this run owns. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, unique_path(parent, prefix))

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits. The folder must already exist."""
        self._system.deleteOnExit(self._location)


def unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _normalize_uri(uri: str) -> str:
    scheme, _, path = uri.partition(":")
    path = os.path.realpath(path) if scheme == "file" else path
    return f"{scheme}:/{path.strip('/')}/"
