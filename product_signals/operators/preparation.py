"""Row-level transformations that enrich or clean a raw table. They preserve the row count and need no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import clamp, finite_or_null, literal
from product_signals.sources.schemas import COMPETITION, PPC, READINESS, REVIEWS, SOCIAL

Bounds = Mapping[str, tuple[float, float]]

# The 70th and 90th percentile cost per click (CPC) as multiples of the median.
CPC_BAND_FACTORS = {"est_p70": 1.1, "est_p90": 1.25}

# The valid range of each rating, share and score, by table.
SCORE_BOUNDS: Mapping[str, Bounds] = {
    REVIEWS: {"rating_avg": (2.5, 5.0)},
    SOCIAL: {"engagement_rate": (0.0, 1.0)},
    PPC: {"click_share": (0.0, 1.0)},
    READINESS: {"aplus_score": (0.0, 1.0), "keyword_coverage_pct": (0.0, 1.0)},
    COMPETITION: {"sov_top_competitors": (0.0, 1.0), "ppc_intensity_score": (0.0, 1.0)},
}


def with_landed_cost(costs_df: DataFrame) -> DataFrame:
    """Add ``derived_landed`` (COGS, freight and duties) and use it to fill ``landed`` where no quote was given."""
    derived_cost = finite_or_null("(cogs + freight + duties)")
    quoted_cost = finite_or_null("landed")
    return _with_expressions(
        costs_df,
        derived_landed=derived_cost,
        landed=f"coalesce({quoted_cost}, {derived_cost})",
        was_filled=f"{quoted_cost} IS NULL AND {derived_cost} IS NOT NULL",
    )


def with_cpc_bands(
    ppc_df: DataFrame, factors: Mapping[str, float] = CPC_BAND_FACTORS
) -> DataFrame:
    """Add upper CPC percentiles estimated from the median."""
    median = finite_or_null("cpc_p50")
    return _with_expressions(
        ppc_df,
        cpc_p50=median,
        **{name: f"{literal(factor)} * {median}" for name, factor in factors.items()},
    )


def with_clipped_scores(rows: DataFrame, bounds: Bounds) -> DataFrame:
    """Clamp each column in ``bounds`` to its range, preserving nulls."""
    return _with_expressions(
        rows,
        **{
            name: clamp(finite_or_null(name), low, high)
            for name, (low, high) in bounds.items()
        },
    )


def with_profit_label(profits_df: DataFrame) -> DataFrame:
    """Add ``profit_positive_30d``, which is null rather than false when the profit is missing."""
    profit = finite_or_null("net_profit_30d")
    return _with_expressions(
        profits_df, net_profit_30d=profit, profit_positive_30d=f"{profit} > 0"
    )


def _with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
