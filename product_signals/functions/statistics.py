"""Statistical functions as Spark SQL expressions."""

from __future__ import annotations

from product_signals.functions.expressions import clamp

MIN_CORRELATION_PAIRS = 3


def sorted_median(values: str) -> str:
    """Return the exact median of a sorted array without nulls, averaging the middle two values for an even count."""
    lower = f"get({values}, int((size({values}) - 1) / 2))"
    upper = f"get({values}, int(size({values}) / 2))"
    return f"((double({lower}) + {upper}) / 2)"


def halfway_date(series_desc: str, total: str) -> str:
    """Return the latest date at which the reverse cumulative sum reaches half of ``total``.

    ``series_desc`` is an array of ``(date, value)`` structs in descending date order. The result is null unless
    ``total`` is positive.
    """
    return f"""IF({total} > 0, aggregate(
        {series_desc},
        named_struct('date', date(NULL), 'value', 0L),
        (seen, day) -> IF(
            seen.value >= {total} - seen.value, seen, named_struct('date', day.date, 'value', seen.value + day.value)
        )
    ).date, NULL)"""


def correlation(x: str, y: str) -> str:
    """Return an aggregate expression for the Pearson correlation of two non-null columns.

    The result is null if there are too few rows or either column is constant. The built-in ``corr`` raises an error
    on a constant column in ANSI mode.
    """
    is_defined = f"count(*) >= {MIN_CORRELATION_PAIRS} AND min({x}) < max({x}) AND min({y}) < max({y})"
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_defined}, {clamp(pearson, -1, 1)}, NULL)"
