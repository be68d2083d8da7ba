"""Reviews, listing quality and competition per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.features.listing import COMPETITION_SHARE, build_readiness_family
from product_signals.features.reviews import REVIEW_LAST_DELTA, REVIEW_VELOCITY
from product_signals.operators.frames import nullify_non_finite, merge_by_key
from product_signals.operators.timeseries import DateLike, latest_rows, point_in_time
from product_signals.plans.inputs import (
    compute_family_at_cutoff,
    load_tables_with_cutoff,
)
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.schemas import COMPETITION, COSTS, FEES, PPC, READINESS

# Maps each state table to the alias of its date column in the merged output.
STATE_DATE_COLUMNS = {
    COSTS: "cost_date",
    FEES: "fee_date",
    PPC: "ppc_date",
    READINESS: "readiness_date",
    COMPETITION: "competition_date",
}


def review_velocity(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Compute each product's 30-, 7- and 3-day review velocity and the latest change in its review count."""
    features = compute_family_at_cutoff(
        spark, data_dir, REVIEW_LAST_DELTA + REVIEW_VELOCITY, cutoff
    )
    return features.selectExpr(
        "product_id", *REVIEW_VELOCITY.columns, *REVIEW_LAST_DELTA.columns
    )


def listing_readiness(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check whether each product's latest listing meets the image, video and keyword coverage requirements."""
    return compute_family_at_cutoff(
        spark, data_dir, build_readiness_family(settings.readiness), cutoff
    )


def competition_share(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Return the latest share of voice of each product's top competitors, with its measurement date."""
    return compute_family_at_cutoff(spark, data_dir, COMPETITION_SHARE, cutoff)


def latest_product_state(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Merge each product's latest cost, fee, PPC, listing readiness and competition rows, with their dates."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, STATE_DATE_COLUMNS, cutoff
    )
    latest_states = [
        latest_rows(
            nullify_non_finite(point_in_time(tables[name], cutoff_date))
        ).withColumnRenamed("date", date_column)
        for name, date_column in STATE_DATE_COLUMNS.items()
    ]
    return merge_by_key(latest_states, ["product_id"])
