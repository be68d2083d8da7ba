"""Model run registry, which records the data cutoff and model version behind each stored result."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from product_signals.functions.expressions import literal
from product_signals.operators.frames import inline_table
from product_signals.sources.schemas import MODEL_RUNS, column_names
from product_signals.sources.sinks import append_history, write_snapshot
from product_signals.sources.staging import recover_pending_appends
from product_signals.sources.tables import conform_to_schema, read_or_empty, table_path


@dataclass(frozen=True)
class ModelRun:
    """Metadata for one model run on the data up to ``cutoff``."""

    prefix: str
    cutoff: dt.date | None
    model_version: str
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC))
    notes: str | None = None

    @property
    def run_id(self) -> str:
        """The prefix and cutoff date, e.g. ``daily_20250318``, or just the prefix if the data had no dates."""
        return (
            f"{self.prefix}_{self.cutoff.isoformat().replace('-', '')}"
            if self.cutoff
            else self.prefix
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``run_id`` added as the first column."""
        return df.selectExpr(f"{literal(self.run_id)} AS run_id", "*")

    def is_registered(self, spark: SparkSession, output_dir: str) -> bool:
        """Whether ``model_runs.parquet`` lists a run with this id, once any stopped append to it is finished."""
        path = table_path(output_dir, MODEL_RUNS)
        recover_pending_appends(spark, path)
        runs_df = read_or_empty(spark, path, {"run_id": "string"})
        return not runs_df.filter(f"run_id = {literal(self.run_id)}").isEmpty()

    def register(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Append the run to ``model_runs.parquet`` and return that table. Call it once the results are stored."""
        started_at = self.started_at.astimezone(dt.UTC).isoformat()
        row = (self.run_id, started_at, self.cutoff, self.model_version, self.notes)
        entry_df = conform_to_schema(
            inline_table(spark, column_names(MODEL_RUNS), [row]), MODEL_RUNS
        )
        return append_history(entry_df, table_path(output_dir, MODEL_RUNS))


def store_run(df: DataFrame, run: ModelRun, output_dir: str, table: str) -> DataFrame:
    """Store any result under a run, register the run, and return the stored rows with its entry in the register."""
    stored_df = write_snapshot(run.stamp(df), table_path(output_dir, table))
    runs_df = run.register(df.sparkSession, output_dir)
    entry_df = (
        runs_df.filter(f"run_id = {literal(run.run_id)}")
        .orderBy("run_ts", ascending=False)
        .limit(1)
    )
    return stored_df.join(entry_df.hint("broadcast"), "run_id")
