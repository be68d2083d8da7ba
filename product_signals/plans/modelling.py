"""Train and evaluate models, using holdout periods for the predictive ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from product_signals.concurrency import map_concurrently
from product_signals.features.demand import TREND_MOMENTUM, daily_searches
from product_signals.features.economics import build_economics_family
from product_signals.features.listing import COMPETITION_SHARE
from product_signals.features.outcomes import PROFIT_DAYS, outcomes
from product_signals.features.reviews import REVIEW_VELOCITY
from product_signals.features.social import SOCIAL_MOMENTUM
from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.models.forecast import HORIZON_DAYS, forecast_searches
from product_signals.models.linear import fit_least_squares
from product_signals.models.profit import (
    ProfitClassifier,
    ProfitQuantileModel,
    build_training_examples,
    model_feature_families,
)
from product_signals.models.segments import segment_products
from product_signals.operators.frames import inline_table
from product_signals.operators.timeseries import DateLike, trailing_window
from product_signals.operators.trailing import PRODUCT_DAY_KEY
from product_signals.plans.inputs import (
    compute_family_at_cutoff,
    load_tables_with_cutoff,
)
from product_signals.settings import DEFAULTS, Settings
from product_signals.sources.schemas import PROFITS, SEARCH
from product_signals.sources.tables import read_tables
from product_signals.sources.workspace import materialize

HOLDOUT_DAYS = 90
WALK_FORWARD_MONTHS = 6
BASELINE_FEATURES = (
    "unit_margin_pre_ads",
    "cpc_p70",
    "trend_sum_30d",
    "rv_30d",
    "sov_top_competitors",
)


def profit_probability_holdout(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the predicted profit probability and the true label for the 90-day holdout set."""
    train_df, holdout_df = _holdout_split(spark, data_dir, cutoff, settings)
    model = ProfitClassifier.fit(train_df)
    return holdout_df.selectExpr(
        *PRODUCT_DAY_KEY, "profit_positive_30d", f"{model.probability()} AS p_profit"
    )


def profit_quantiles_holdout(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the predicted median and 90th percentile and the actual profit for the 90-day holdout set."""
    train_df, holdout_df = _holdout_split(spark, data_dir, cutoff, settings)
    return holdout_df.select(
        *PRODUCT_DAY_KEY,
        "net_profit_30d",
        *to_aliased_columns(**ProfitQuantileModel.fit(train_df).predictions()),
    )


def walk_forward_profit_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    months: int = WALK_FORWARD_MONTHS,
) -> DataFrame:
    """Backtest the last ``months`` months, scoring each with a model trained only on labels known before it began."""
    tables = read_tables(
        spark, data_dir, [*model_feature_families(settings).tables, PROFITS]
    )
    examples = materialize(
        build_training_examples(tables, outcomes(tables[PROFITS]), settings)
    )
    month_starts = (
        examples.selectExpr("trunc(date, 'month') AS month")
        .distinct()
        .orderBy(F.desc("month"))
    )

    def build_score_expr(month: dt.date) -> str:
        model = ProfitClassifier.fit(
            examples.filter(f"date < date_sub({literal(month)}, {PROFIT_DAYS})")
        )
        probability = model.probability() if model.example_count else "double(NULL)"
        score = (
            f"struct({model.example_count}L AS learned_from, {probability} AS p_profit)"
        )
        return f"IF(trunc(date, 'month') = {literal(month)}, {score}, NULL)"

    score_exprs = map_concurrently(
        spark, build_score_expr, [row.month for row in month_starts.take(months)]
    )
    null_score = "CAST(NULL AS struct<learned_from: bigint, p_profit: double>)"
    return (
        examples.selectExpr(
            "*", f"coalesce({', '.join([*score_exprs, null_score])}) AS score"
        )
        .filter("score IS NOT NULL")
        .selectExpr(
            *PRODUCT_DAY_KEY,
            "score.learned_from",
            "profit_positive_30d",
            "score.p_profit",
        )
    )


def profit_linear_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an interpretable linear regression of 30-day profit on five features and return its coefficients."""
    family = (
        TREND_MOMENTUM
        + REVIEW_VELOCITY
        + build_economics_family(settings.advertising)
        + COMPETITION_SHARE
    )
    tables = read_tables(spark, data_dir, [*family.tables, PROFITS])
    train_df = family.on(tables, outcomes(tables[PROFITS])).dropna(
        subset=list(BASELINE_FEATURES)
    )
    coefficients, example_count = fit_least_squares(
        train_df, BASELINE_FEATURES, "net_profit_30d"
    )
    return inline_table(
        spark, ["term", "coefficient"], coefficients.items()
    ).selectExpr(
        "term",
        "double(coefficient) AS coefficient",
        f"{example_count}L AS example_count",
    )


def product_segments(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster the tracked products into eight segments by demand, social activity, review velocity and margin."""
    family = (
        TREND_MOMENTUM
        + SOCIAL_MOMENTUM
        + REVIEW_VELOCITY
        + build_economics_family(settings.advertising)
    )
    return segment_products(compute_family_at_cutoff(spark, data_dir, family, cutoff))


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Backtest the search forecast by predicting the last two weeks from earlier data and joining the actuals."""
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, [SEARCH], cutoff)
    daily_volume = daily_searches(tables[SEARCH])
    forecast_origin = cutoff_date and cutoff_date - dt.timedelta(days=HORIZON_DAYS)
    return (
        forecast_searches(daily_volume, forecast_origin)
        .join(
            trailing_window(daily_volume, cutoff_date, HORIZON_DAYS),
            list(PRODUCT_DAY_KEY),
            "left",
        )
        .selectExpr(*PRODUCT_DAY_KEY, "search_volume AS actual", "forecast")
    )


def demand_outlook(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike | None = None,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each recently searched product's daily search volume for ``days`` days after the cutoff."""
    tables, cutoff_date = load_tables_with_cutoff(spark, data_dir, [SEARCH], cutoff)
    return forecast_searches(daily_searches(tables[SEARCH]), cutoff_date, days)


def _holdout_split(
    spark: SparkSession, data_dir: str, cutoff: DateLike | None, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and holdout sets, with a gap of one profit window to prevent label leakage."""
    tables, cutoff_date = load_tables_with_cutoff(
        spark, data_dir, [*model_feature_families(settings).tables, PROFITS], cutoff
    )
    examples = materialize(
        build_training_examples(tables, outcomes(tables[PROFITS]), settings)
    )
    return (
        examples.filter(
            f"date <= date_sub({literal(cutoff_date)}, {HOLDOUT_DAYS + PROFIT_DAYS})"
        ),
        examples.filter(f"date > date_sub({literal(cutoff_date)}, {HOLDOUT_DAYS})"),
    )
