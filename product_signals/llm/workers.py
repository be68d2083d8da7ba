"""Run Python functions on the executors over size-bounded batches of text."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from product_signals.sources.files import OwnedFolder
from product_signals.sources.workspace import shared_root

SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "product_signals_for_executors.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors. Skipped when it runs from an archive, which they already have."""
    context = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = OwnedFolder(spark, shared_root(spark), "code")
        folder.write(_ARCHIVE_NAME, buffer.getvalue())
        folder.remove_at_exit()
        context.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield batches as one array or list per column."""
    ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``columns_ddl``. ``func`` maps texts to one array or list per column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_slices(batches):
            yield *batch.drop_columns("text").columns, *func(batch["text"])

    return map_batches(
        df,
        process_batches,
        StructType([*df.drop("text").schema, *StructType.fromDDL(columns_ddl)]),
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in slices of about ``max_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], max_bytes):
            yield batch[start:stop]


def slice_bounds(texts: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """Return non-empty index ranges that cover the texts, each under ``max_bytes`` excluding its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(texts)]))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_pylist()


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
