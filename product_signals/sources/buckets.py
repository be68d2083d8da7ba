"""Dated tables partitioned by month and bucketed by product, so Spark can join and group them without a shuffle."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from product_signals.functions.expressions import literal
from product_signals.sources.files import Folder


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table with the given ``schema``, stored as one file per month and bucket.

    Spark reads bucketing metadata only from the catalog, so the table is registered there under a name derived from its
    path and definition. This lets a session with an empty catalog read the files written by an earlier session.
    """

    spark: SparkSession
    path: str
    schema: StructType
    buckets: int

    def read(self) -> DataFrame:
        """Read the table with its ``month`` partition column. Filtering on that column prunes partitions."""
        table_name = self._described("static")
        self.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        return self.spark.table(table_name)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``df``."""
        self._write(df, "dynamic")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Spark uses the same hash for repartitioning and bucketing, so each task writes one bucket.
        bucketed_df = df.selectExpr(
            *self.schema.names, "trunc(date, 'month')"
        ).repartition(self.buckets, "product_id")
        bucketed_df.write.insertInto(self._described(overwrite_mode), overwrite=True)

    def _described(self, overwrite_mode: str) -> str:
        """Register the table if needed and return its name. The overwrite mode is set per table, not per write."""
        table_ddl = f"""({self.schema.toNullable().toDDL()}, month date) USING parquet
            OPTIONS (partitionOverwriteMode '{overwrite_mode}')
            PARTITIONED BY (month) CLUSTERED BY (product_id) INTO {self.buckets} BUCKETS
            LOCATION {literal(Folder(self.spark, self.path).uri())}"""
        table_name = (
            f"product_signals_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        return table_name
