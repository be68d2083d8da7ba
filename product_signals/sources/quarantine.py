"""Write a table's valid and rejected rows to separate tables in a single pass over the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.validation import validate_table, with_validation_verdict
from product_signals.sources.schemas import column_types
from product_signals.sources.sinks import (
    check_path_not_input,
    write_in_place,
    write_snapshot,
)
from product_signals.sources.staging import staged


def validate_and_store(
    df: DataFrame, table: str, valid_path: str, quarantine_path: str
) -> tuple[int, DataFrame]:
    """Overwrite both tables with the output of ``validate_table``. Return the valid row count and the quarantine table.

    A single write partitions the rows by verdict and counts the valid ones. The valid partition is promoted without a
    rewrite, and only the rejected rows are reread to add their rejection reasons. Input with mismatched types or extra
    columns cannot share a write with its conformed version, so it is read once per output table.
    """
    for path in (valid_path, quarantine_path):
        check_path_not_input(df, path)
    observation = Observation()
    if not set(df.dtypes) <= set(column_types(table).items()):
        valid_df, rejected_df = validate_table(df, table)
        write_snapshot(
            valid_df.observe(observation, *to_aliased_columns(valid="count(*)")),
            valid_path,
        )
        return observation.get["valid"], write_snapshot(rejected_df, quarantine_path)

    verdict_df = with_validation_verdict(df, table).observe(
        observation, *to_aliased_columns(valid="count_if(verdict = 'valid')")
    )
    with staged(df.sparkSession, valid_path, part="verdict=valid") as staging_path:
        staged_df = write_in_place(verdict_df, staging_path, partition_by="verdict")
        if not observation.get["valid"]:
            write_in_place(
                staged_df.drop("verdict").limit(0), f"{staging_path}/verdict=valid"
            )
        _, rejected_df = validate_table(
            staged_df.filter("verdict = 'rejected'").select(*df.columns), table
        )
        return observation.get["valid"], write_snapshot(rejected_df, quarantine_path)
