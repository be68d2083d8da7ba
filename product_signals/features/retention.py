"""Retention policies for history tables, derived from the feature definitions so that the two stay in sync."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from product_signals.features.table import combine_feature_families
from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.operators.frames import nullify_non_finite
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.operators.timeseries import (
    PRODUCT_KEY,
    drop_null_keys,
    top_n_per_key,
    point_in_time,
)
from product_signals.operators.trailing import PRODUCT_DAY_KEY, Latest
from product_signals.sources.workspace import materialize


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain all rows from the last ``days`` days, plus the latest ``depth`` older rows per product."""

    days: int
    depth: int

    @classmethod
    def of(cls, table: str) -> RetentionPolicy:
        """Derive a history table's retention policy from the features that read it."""
        measures = [
            measure
            for measure in combine_feature_families().measures.values()
            if measure.signal.table == table
        ]
        unbounded_measures = [measure for measure in measures if measure.days is None]
        if not all(isinstance(measure, Latest) for measure in unbounded_measures):
            raise ValueError(f"a feature needs every row of {table}, however old")
        days = max((measure.days or 0) + measure.lag for measure in measures)
        return cls(
            days,
            max((measure.signal.depth for measure in unbounded_measures), default=0),
        )

    def horizon(self, cutoff: dt.date) -> dt.date:
        """Return the latest date that precedes every bounded lookback window, at this or any later cutoff."""
        return cutoff - dt.timedelta(days=self.days)

    def opening_rows(self, history_df: DataFrame, cutoff: dt.date) -> DataFrame:
        """Compact history up to the horizon to the latest ``depth`` rows per product.

        These rows yield the same features as the rows they replace, even if more data arrives later.
        """
        old_df = nullify_non_finite(
            drop_null_keys(point_in_time(history_df, self.horizon(cutoff)))
        )
        sort_columns = [
            "date",
            *(column for column in history_df.columns if column not in PRODUCT_DAY_KEY),
        ]
        return top_n_per_key(old_df, PRODUCT_KEY, sort_columns, self.depth).drop(
            "recency"
        )

    def split(
        self, history_df: DataFrame, cutoff: dt.date | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split history into active rows, needed for builds from ``cutoff`` onward, and rows to archive.

        Rows are not modified. All rows on a product's latest ``depth`` dates up to the horizon stay active.
        If ``cutoff`` is None, nothing is archived.
        """
        if cutoff is None:
            return history_df, history_df.limit(0)
        horizon = literal(self.horizon(cutoff))
        recent_df = history_df.filter(f"date > {horizon}")
        old_df = history_df.filter(f"date <= {horizon} OR date IS NULL")
        if not self.depth:
            return recent_df, old_df
        latest_dates_df = top_n_per_key(
            drop_null_keys(old_df).select(*PRODUCT_DAY_KEY).distinct(),
            PRODUCT_KEY,
            ["date"],
            self.depth,
        )
        start_dates_df = materialize(
            latest_dates_df.groupBy(*PRODUCT_KEY).agg(
                *to_aliased_columns(needed_from="min(date)")
            )
        )
        hot_keys = find_hot_keys(old_df, "product_id")
        salt_columns_sql = ", ".join(history_df.columns)
        joined_df = salted_join(
            drop_null_keys(old_df),
            start_dates_df,
            PRODUCT_KEY,
            hot_keys,
            salt_columns_sql,
        )
        retained_df, superseded_df = (
            joined_df.filter(f"date {op} needed_from").select(*history_df.columns)
            for op in (">=", "<")
        )
        return recent_df.union(retained_df), superseded_df.union(
            old_df.filter("product_id IS NULL OR date IS NULL")
        )
