"""Spark SQL expression helpers that keep null handling and bounds checks consistent across jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for threshold comparisons, so that floating-point error never changes the outcome.
TOLERANCE = 1e-9


def to_aliased_columns(**expressions: Column | str) -> list[Column]:
    """Alias each ``Column`` or SQL expression with its keyword name, for use in ``select`` or ``agg``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def literal(value: str | float | bool | dt.date | None) -> str:
    """Render a Python value as a SQL literal. Floats are cast to double because SQL parses ``0.9`` as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def array_literal(values: Iterable[str | float | dt.date]) -> str:
    """Render Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def date_array_literal(dates: Iterable[dt.date]) -> str:
    """Render dates as a sorted, deduplicated SQL array. Spark parses a single string literal regardless of its size."""
    return f"CAST(array_remove(split('{','.join(map(str, sorted(set(dates))))}', ','), '') AS array<date>)"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def is_at_least(value: str, threshold: float) -> str:
    """Check that the value is at least the threshold, within ``TOLERANCE``. Null evaluates to false."""
    return f"coalesce({value} >= {literal(threshold - TOLERANCE)}, false)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to a range. Nulls are preserved, whereas ``least`` and ``greatest`` would return a bound."""
    lower = literal(float(low))
    upper = literal(float(high))
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def rate_ratio(short_sum: str, short_days: int, long_sum: str, long_days: int) -> str:
    """Divide the short window's daily rate by the long window's: 1 for a flat series, null on division by zero."""
    return f"try_divide({short_sum} / {short_days}, {long_sum} / {long_days})"


def signed_log(value: str) -> str:
    """Return ``sign(x) * ln(1 + |x|)``, which compresses heavy tails on both sides of zero."""
    return f"(signum({value}) * log1p(abs({value})))"
