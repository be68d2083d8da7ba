"""Operators on keyed daily histories.

Tables can be heavily skewed towards one key, so raw rows only go through aggregates that combine map-side. Operators
that sort a key's rows expect one row per key and day, which bounds each window partition by the number of days.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from product_signals.functions.expressions import literal, to_aliased_columns

PRODUCT_KEY = ("product_id",)
PRODUCT_KEYWORD_KEY = ("product_id", "keyword")
PRODUCT_MARKETPLACE_KEY = ("product_id", "marketplace")

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Convert a date, timestamp or ``YYYY-MM-DD`` string to a date. Raise ``ValueError`` for anything else."""
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(
            f"expected a date as YYYY-MM-DD, got {value!r}: {error}"
        ) from error


def latest_date(history: DataFrame, date: str = "date") -> dt.date | None:
    """Return the maximum date, or ``None`` if there is none. Collecting the value enables predicate pushdown."""
    return history.selectExpr(f"max({date})").collect()[0][0]


def date_span(
    history: DataFrame, date: str = "date"
) -> tuple[dt.date | None, dt.date | None]:
    """Return the minimum and maximum dates in a table."""
    return tuple(history.selectExpr(f"min({date})", f"max({date})").collect()[0])


def drop_null_keys(
    history: DataFrame, keys: Sequence[str] = PRODUCT_KEY, date: str = "date"
) -> DataFrame:
    """Drop rows with a null key or date."""
    return history.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*keys, date))
    )


def distinct_products(history: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids in a table."""
    return history.selectExpr("product_id").filter("product_id IS NOT NULL").distinct()


def point_in_time(
    history: DataFrame, cutoff: dt.date | None, date: str = "date"
) -> DataFrame:
    """Return the rows dated on or before the cutoff."""
    return history.filter(f"date({date}) <= {literal(cutoff)}")


def trailing_window(
    history: DataFrame, cutoff: dt.date | None, days: int, date: str = "date"
) -> DataFrame:
    """Return the rows in the ``days`` calendar days ending on the cutoff, inclusive of both ends."""
    if days < 1:
        raise ValueError(f"a window must span at least one day, got {days}")
    return history.filter(
        f"date({date}) BETWEEN date_sub({literal(cutoff)}, {days - 1}) AND {literal(cutoff)}"
    )


def daily_sum(
    history: DataFrame,
    measures: Sequence[str],
    output_col: str,
    keys: Sequence[str] = PRODUCT_KEY,
    date: str = "date",
) -> DataFrame:
    """Sum the measures into ``output_col`` per key and observed day, treating nulls as 0."""
    row_total = " + ".join(f"coalesce({measure}, 0)" for measure in measures)
    return (
        drop_null_keys(history, keys, date)
        .groupBy(*keys, date)
        .agg(*to_aliased_columns(**{output_col: f"sum({row_total})"}))
    )


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by ``order_by``, descending with nulls last. Also supports streaming DataFrames."""
    return (
        df.groupBy(*keys)
        .agg(*to_aliased_columns(winner=f"max(struct({', '.join(order_by)}))"))
        .selectExpr(*keys, "winner.*")
    )


def latest_rows(
    history: DataFrame, keys: Sequence[str] = PRODUCT_KEY, date: str = "date"
) -> DataFrame:
    """Return the latest row per key. Ties are broken deterministically by the other columns, descending in schema order."""
    value_cols = [column for column in history.columns if column not in (*keys, date)]
    return top_row_per_key(
        drop_null_keys(history, keys, date), keys, [date, *value_cols]
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by`` descending, with the row number in ``recency``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    """
    sort_order = ", ".join(f"{column} DESC" for column in order_by)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {sort_order})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS recency").filter(f"recency <= {n}")


def date_window_clause(
    keys: Sequence[str] = PRODUCT_KEY, date: str = "date", frame: str = ""
) -> str:
    """Build an ``OVER`` clause partitioned by key and ordered by date."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {date} {frame})"


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = PRODUCT_KEY,
    date: str = "date",
) -> DataFrame:
    """Add a ``match`` struct to each probe row with its key's latest history row on or before its date, however old.

    Ties are broken as in ``latest_rows``, and ``match`` is null if there is no such row. ``probes`` must have one row
    per key and day. Both sides are unioned and sorted by date, which avoids joining each probe to its full history.
    """
    value_cols = [column for column in history.columns if column not in (*keys, date)]
    daily = (
        drop_null_keys(history, keys, date)
        .groupBy(*keys, date)
        .agg(
            *to_aliased_columns(
                observed=f"max(struct({', '.join([date, *value_cols])}))"
            )
        )
    )
    return (
        probes.unionByName(daily, allowMissingColumns=True)
        .selectExpr("*", f"max(observed) {date_window_clause(keys, date)} AS match")
        .filter("observed IS NULL")
        .drop("observed")
    )


def collapse_constant_runs(
    daily: DataFrame, value: str, keys: Sequence[str] = PRODUCT_KEY, date: str = "date"
) -> DataFrame:
    """Collapse one row per key and day into runs of consecutive observed days with the same value.

    Each run has its ``value``, ``first_date``, ``last_date``, ``observed_days`` and ``next_date``, the first day of
    the following run. Comparison is null-safe, and missing days do not break a run.
    """
    window = date_window_clause(keys, date)
    return (
        daily.selectExpr(
            *keys, date, value, f"NOT {value} <=> lag({value}) {window} AS changed"
        )
        .selectExpr("*", f"count_if(changed) {window} AS run")
        .groupBy(*keys, "run", value)
        .agg(
            *to_aliased_columns(
                first_date=f"min({date})",
                last_date=f"max({date})",
                observed_days="count(*)",
            )
        )
        .selectExpr(
            "* EXCEPT (run)",
            f"lead(first_date) {date_window_clause(keys, 'first_date')} AS next_date",
        )
    )


def gaps(
    history: DataFrame,
    min_days: int = 1,
    keys: Sequence[str] = PRODUCT_KEY,
    date: str = "date",
) -> DataFrame:
    """Find gaps of at least ``min_days`` missing days between each key's first and last date.

    Such a gap cannot fit between two dates in the same block of ``min_days + 1`` days, so only each block's first and
    last observed dates are shuffled.
    """
    if min_days < 1:
        raise ValueError(f"a gap must span at least one day, got {min_days}")
    return (
        drop_null_keys(history, keys, date)
        .groupBy(
            *keys,
            *to_aliased_columns(block=f"floor(unix_date({date}) / {min_days + 1})"),
        )
        .agg(*to_aliased_columns(first_day=f"min({date})", last_day=f"max({date})"))
        .selectExpr(
            *keys,
            f"lag(last_day) {date_window_clause(keys, 'block')} + 1 AS gap_start",
            "first_day - 1 AS gap_end",
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_days")
        .filter(f"missing_days >= {min_days}")
    )


def fill_date_gaps(
    daily: DataFrame, value: str, keys: Sequence[str] = PRODUCT_KEY, date: str = "date"
) -> DataFrame:
    """Zero-fill missing days between each key's first and last date, flagging the added rows as ``filled``."""
    return (
        daily.selectExpr(
            *keys,
            value,
            f"{date} AS observed",
            f"lead({date}) {date_window_clause(keys, date)} AS following",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(following, observed) - 1, 0))) AS days_after",
        )
        .selectExpr(
            *keys,
            f"date_add(observed, days_after) AS {date}",
            f"IF(days_after = 0, {value}, 0) AS {value}",
            "days_after > 0 AS filled",
        )
    )


def fill_fixed_range(
    daily: DataFrame,
    value: str,
    keys_df: DataFrame,
    end_date: dt.date | None,
    days: int,
    date: str = "date",
) -> DataFrame:
    """Return a row per key for each of the ``days`` days ending on ``end_date``, with missing days as ``filled`` zeros.

    ``keys_df`` holds the distinct keys. The date spine is exploded after the join, so the added rows are never shuffled.
    """
    keys = keys_df.columns
    observed_df = (
        trailing_window(daily, end_date, days, date)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                observed=f"map_from_entries(collect_list(struct({date}, coalesce({value}, 0))))"
            )
        )
    )
    date_spine = f"sequence(date_sub({literal(end_date)}, {days - 1}), date({literal(end_date)}))"
    return (
        keys_df.join(observed_df, keys, "left")
        .selectExpr("*", f"explode({date_spine}) AS {date}")
        .selectExpr(
            *keys,
            date,
            f"coalesce(observed[{date}], 0) AS {value}",
            f"observed[{date}] IS NULL AS filled",
        )
    )


def running_total(
    daily: DataFrame,
    increment: str,
    initial_value: str = "0",
    keys: Sequence[str] = PRODUCT_KEY,
    date: str = "date",
) -> DataFrame:
    """Add ``running_total``: the initial value plus the cumulative sum of increments per key."""
    return daily.selectExpr(
        "*",
        f"{initial_value} + sum({increment}) {date_window_clause(keys, date)} AS running_total",
    )


def with_floored_cumsum(
    daily: DataFrame,
    delta: str,
    initial_value: str,
    floor: str,
    keys: Sequence[str] = PRODUCT_KEY,
    date: str = "date",
) -> DataFrame:
    """Add ``level = max(floor, previous level + delta)``, starting from ``initial_value``.

    The recurrence has a closed form. The level was last clamped, if at all, where the cumulative sum was lowest, so it
    is the greater of the unclamped total and the floor plus the increase since that minimum.
    """
    window = date_window_clause(keys, date)
    return daily.selectExpr("*", f"sum({delta}) {window} AS drift").selectExpr(
        "* EXCEPT (drift)",
        f"greatest({initial_value} + drift, {floor} + (drift - min(drift) {window})) AS level",
    )
