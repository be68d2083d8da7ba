"""Outcome labels derived from booked profits, for evaluating rules and models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.functions.expressions import finite_or_null, to_aliased_columns
from product_signals.operators.preparation import with_profit_label
from product_signals.operators.timeseries import drop_null_keys

# Label window: a profit record covers this many days after its date and is unavailable until they have passed.
PROFIT_DAYS = 30


def outcomes(profits_df: DataFrame) -> DataFrame:
    """Return the maximum finite booked profit per product and date, with a label for whether it is positive."""
    max_profit_df = (
        drop_null_keys(profits_df)
        .filter(f"{finite_or_null('net_profit_30d')} IS NOT NULL")
        .groupBy("product_id", "date")
        .agg(*to_aliased_columns(net_profit_30d="max(net_profit_30d)"))
    )
    return with_profit_label(max_profit_df)
