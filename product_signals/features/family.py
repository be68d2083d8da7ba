"""Feature families: groups of features that are computed together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from product_signals.functions.expressions import finite_or_null, to_aliased_columns
from product_signals.operators.trailing import (
    PRODUCT_DAY_KEY,
    ProbeScope,
    Signal,
    TrailingMeasure,
    compute_measures_at_cutoff,
    compute_measures_from_daily,
    compute_rolling_measures,
)
from product_signals.sources.schemas import SCHEMAS
from product_signals.sources.tables import conform_tables

Tables = Mapping[str, DataFrame]

# Trailing window lengths, in days, for the demand, review and social features.
WINDOWS = (30, 7, 3)


@dataclass(frozen=True)
class FeatureFamily:
    """A group of trailing ``measures``, derived ``formulas`` and the output ``columns`` selected from both.

    A formula can reference any measure or earlier formula. Combine families with ``+``.
    """

    columns: tuple[str, ...]
    measures: Mapping[str, TrailingMeasure]
    formulas: Mapping[str, Column | str] = field(default_factory=dict)

    def __add__(self, other: FeatureFamily) -> FeatureFamily:
        return FeatureFamily(
            tuple(dict.fromkeys(self.columns + other.columns)),
            {**self.measures, **other.measures},
            {**self.formulas, **other.formulas},
        )

    @property
    def tables(self) -> list[str]:
        """Names of the history tables that this family reads."""
        return list(
            dict.fromkeys(measure.signal.table for measure in self.measures.values())
        )

    def at(self, tables: Tables, cutoff: dt.date | None) -> DataFrame:
        """Compute features as of ``cutoff``, one row per product in the lookback window of the first measure's table."""
        return self._finish(
            compute_measures_at_cutoff(
                conform_tables(tables, self.tables), self.measures, cutoff
            ),
            ["product_id"],
        )

    def from_days(
        self, daily_dfs: Mapping[Signal, DataFrame], cutoff: dt.date | None
    ) -> DataFrame:
        """Compute features as of ``cutoff`` from pre-aggregated daily signals."""
        return self._finish(
            compute_measures_from_daily(daily_dfs, self.measures, cutoff),
            ["product_id"],
        )

    def on(
        self,
        tables: Tables,
        probes_df: DataFrame | None = None,
        scope: ProbeScope | None = None,
    ) -> DataFrame:
        """Compute features for each product and date in ``probes_df``, or in the first measure's table by default."""
        measures_df = compute_rolling_measures(
            conform_tables(tables, self.tables), self.measures, probes_df, scope
        )
        return self._finish(
            measures_df,
            list(PRODUCT_DAY_KEY) if probes_df is None else probes_df.columns,
        )

    def _finish(
        self, measures_df: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        if self.formulas:
            measures_df = measures_df.select("*", *to_aliased_columns(**self.formulas))
        return measures_df.selectExpr(*passthrough_columns, *self.columns)


def build_struct_signal(table: str, name: str, through: str) -> Signal:
    """Build a signal that packs each row of a history table into a struct called ``name``.

    The struct holds ``date``, then the non-key columns in schema order, up to and including ``through``.
    """
    value_columns = [
        column for column in SCHEMAS[table] if column.name not in PRODUCT_DAY_KEY
    ]
    struct_columns = value_columns[
        : [column.name for column in value_columns].index(through) + 1
    ]
    field_exprs = [
        f"{finite_or_null(c.name)} AS {c.name}" if c.data_type == "double" else c.name
        for c in struct_columns
    ]
    return Signal(
        table, {name: f"struct(date, {', '.join(field_exprs)})"}, {name: f"max({name})"}
    )
