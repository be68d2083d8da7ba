"""Models of a product's net profit over the next 30 days: the probability that it is positive, and its quantiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from product_signals.features.demand import IS_TRACKED_SQL, TREND_MOMENTUM
from product_signals.features.economics import build_economics_family
from product_signals.features.family import FeatureFamily, Tables
from product_signals.features.listing import COMPETITION_SHARE, build_readiness_family
from product_signals.features.reviews import REVIEW_VELOCITY
from product_signals.features.social import SOCIAL_MOMENTUM
from product_signals.functions.expressions import (
    array_literal,
    clamp,
    finite_or_null,
    literal,
    signed_log,
)
from product_signals.models.linear import (
    LinearModel,
    Scaling,
    fit_logistic_regression,
    fit_ridge,
)
from product_signals.settings import Settings

# Model features, each mapped to the transform that normalises its scale. The margin of safety uses tanh because it
# matters most near 1, the advertising break-even point, and very little far from it.
MODEL_INPUTS = {
    "trend_sum_30d": signed_log("trend_sum_30d"),
    "trend_pct_7_vs_30_norm": clamp("trend_pct_7_vs_30_norm", 0, 3),
    "rv_30d": signed_log("rv_30d"),
    "social_sum_30d": signed_log("social_sum_30d"),
    "asp_7d": signed_log("asp_7d"),
    "unit_margin_pre_ads": signed_log("unit_margin_pre_ads"),
    "cpc_p70": "IF(cpc_p70 > 0, ln(cpc_p70), NULL)",
    "mos_cpc_ratio": "tanh(mos_cpc_ratio - 1)",
    "readiness_images_ok": "double(readiness_images_ok)",
    "readiness_video_ok": "double(readiness_video_ok)",
    "readiness_coverage_ok": "double(readiness_coverage_ok)",
    "sov_top_competitors": clamp("sov_top_competitors", 0, 1),
}
INPUT_COLUMNS = {feature: f"input_{feature}" for feature in MODEL_INPUTS}
QUANTILES = {"net_profit_p50": 0.5, "net_profit_p90": 0.9}
REASON_COUNT = 5


def model_feature_families(settings: Settings) -> FeatureFamily:
    """Return the combined feature families that provide the model inputs."""
    signals = TREND_MOMENTUM + REVIEW_VELOCITY + SOCIAL_MOMENTUM + COMPETITION_SHARE
    return (
        signals
        + build_economics_family(settings.advertising)
        + build_readiness_family(settings.readiness)
    )


def with_model_inputs(features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the transformed model inputs."""
    input_exprs = (
        f"{finite_or_null(expr)} AS {INPUT_COLUMNS[feature]}"
        for feature, expr in MODEL_INPUTS.items()
    )
    return features_df.selectExpr(*passthrough_cols, *input_exprs)


def build_training_examples(
    tables: Tables, outcomes_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the outcomes of tracked products, each with the model inputs as of its date."""
    return with_model_inputs(
        model_feature_families(settings).on(tables, outcomes_df).filter(IS_TRACKED_SQL),
        *outcomes_df.columns,
    )


@dataclass(frozen=True)
class ProfitClassifier:
    """Logistic regression that predicts whether profit is positive. Missing inputs are imputed with the mean."""

    log_odds: LinearModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> ProfitClassifier:
        """Fit on the output of ``build_training_examples``."""
        labelled_df = train_df.selectExpr(
            "*", "double(profit_positive_30d) AS profitable"
        )
        scaling = Scaling.fit(labelled_df, [*INPUT_COLUMNS.values(), "profitable"])
        return cls(fit_logistic_regression(labelled_df, "profitable", scaling))

    @property
    def example_count(self) -> int:
        """The number of training examples."""
        return self.log_odds.scaling.row_count

    def probability(self) -> str:
        """Return SQL over the model inputs for the probability of a positive profit."""
        return f"1 / (1 + exp(-{self.log_odds.score()}))"

    def reasons(self, top_n: int = REASON_COUNT) -> str:
        """Return SQL over features and inputs for a JSON array of the top features, by descending absolute SHAP value.

        In a linear model a feature's SHAP value is its weight times its deviation from the mean, so these are exact.
        """
        contributions = ", ".join(
            f"struct('{feature}' AS feature, double({feature}) AS value, {self.log_odds.contribution(column)} AS shap)"
            for feature, column in INPUT_COLUMNS.items()
        )
        sorted_contributions = f"array_sort(array({contributions}), (a, b) -> int(signum(abs(b.shap) - abs(a.shap))))"
        return f"to_json(slice({sorted_contributions}, 1, {top_n}), map('ignoreNullFields', 'false'))"


@dataclass(frozen=True)
class ProfitQuantileModel:
    """Location-scale model of profit quantiles.

    Gains and losses both grow with demand, so profit is divided by its typical magnitude at that demand (``size``)
    and asinh-transformed. A linear model predicts the transformed value, and ``offsets`` holds its residual quantiles.
    Both inverse transforms are monotonic, so quantiles are preserved and never cross.
    """

    size: LinearModel
    location: LinearModel
    offsets: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> ProfitQuantileModel:
        """Fit on the output of ``build_training_examples``."""
        log_size_df = train_df.selectExpr("*", "log1p(abs(net_profit_30d)) AS log_size")
        size = fit_ridge(
            log_size_df,
            "log_size",
            Scaling.fit(log_size_df, [INPUT_COLUMNS["trend_sum_30d"], "log_size"]),
        )
        transformed_df = train_df.selectExpr(
            "*", f"asinh(net_profit_30d / exp({size.score()})) AS squeezed"
        )
        location = fit_ridge(
            transformed_df,
            "squeezed",
            Scaling.fit(transformed_df, [*INPUT_COLUMNS.values(), "squeezed"]),
        )
        residual_quantiles = f"percentile_approx(squeezed - {location.score()}, {array_literal(QUANTILES.values())})"
        offsets = transformed_df.selectExpr(residual_quantiles).collect()[0][0] or [
            0.0
        ] * len(QUANTILES)
        return cls(size, location, dict(zip(QUANTILES, offsets)))

    def predictions(self) -> dict[str, str]:
        """Return SQL over the model inputs for each quantile, keyed by column name."""
        return {
            name: f"exp({self.size.score()}) * sinh({self.location.score()} + {literal(offset)})"
            for name, offset in self.offsets.items()
        }
