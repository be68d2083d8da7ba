"""Review velocity features from cumulative review counts. Rows are ordered by date, then count, with nulls first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from product_signals.features.family import WINDOWS, FeatureFamily
from product_signals.operators.timeseries import top_n_per_key
from product_signals.operators.trailing import Latest, Signal, Total, TrailingMeasure
from product_signals.sources.schemas import REVIEWS

REVIEW_SORT_COLUMNS = ("date", "total_reviews")


def _get_latest_review_deltas(reviews: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the latest row per ``grain`` group, with ``step`` as the count delta from the product's previous row."""
    previous_count = (
        "lag(total_reviews) OVER (PARTITION BY product_id ORDER BY date, recency DESC)"
    )
    return (
        top_n_per_key(reviews, grain, REVIEW_SORT_COLUMNS, 2)
        .selectExpr("*", f"total_reviews - {previous_count} AS step")
        .filter("recency = 1")
    )


REVIEW_DELTAS = Signal(
    REVIEWS,
    values={"review": "struct(date, double(step) AS step)"},
    daily={"review": "max(review)"},
    prepare=_get_latest_review_deltas,
    depth=2,
)

REVIEW_COUNTS = Signal(
    REVIEWS,
    values={"total_reviews": "total_reviews"},
    daily={
        "read_on": "date",
        "readings": "count(*)",
        "first_count": "IF(count(total_reviews) = count(*), min(total_reviews), NULL)",
        "last_count": "max(total_reviews)",
    },
)

# Velocity is the average review gain between consecutive observations, or reviews per day if observed daily.
REVIEW_VELOCITY = FeatureFamily(
    columns=(*(f"rv_{days}d" for days in WINDOWS), "rv_accel_7to3"),
    measures={
        "closing_count": TrailingMeasure(
            REVIEW_COUNTS, "max_by(last_count, read_on)", max(WINDOWS)
        ),
        **{
            f"opening_{days}d": TrailingMeasure(
                REVIEW_COUNTS, "min_by(first_count, read_on)", days
            )
            for days in WINDOWS
        },
        **{
            f"readings_{days}d": Total(REVIEW_COUNTS, "readings", days)
            for days in WINDOWS
        },
    },
    formulas={
        **{
            f"rv_{days}d": f"(closing_count - opening_{days}d) / greatest(1, readings_{days}d - 1)"
            for days in WINDOWS
        },
        "rv_accel_7to3": "try_divide(rv_3d, rv_7d)",
    },
)

REVIEW_LAST_DELTA = FeatureFamily(
    columns=("rv_micro",), measures={"rv_micro": Latest(REVIEW_DELTAS, "review.step")}
)
