"""Linear models on standardised inputs.

MLlib fits them in a few passes over the training data. A fitted model is a small set of coefficients applied as a
plain SQL expression, so scoring needs no model object on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import clamp, literal

# L2 regularisation keeps the fit well defined under collinearity or perfect class separation.
L2_PENALTY = 0.005
# Convergence tolerance: fitting stops once no weight changes by more than this.
WEIGHT_TOLERANCE = 1e-3
# Inputs are clipped to this many standard deviations, so an outlier such as a wrong price cannot dominate a prediction.
MAX_Z_SCORE = 4
# Inputs are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each non-constant column, over ``row_count`` rows."""

    row_count: int
    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Compute the column statistics in one pass."""
        moment_exprs = (
            f"IF(min({c}) < max({c}), array(avg({c}), stddev_pop({c})), NULL)"
            for c in columns
        )
        row_count, *moments = df.selectExpr("count(*)", *moment_exprs).collect()[0]
        return cls(
            row_count,
            {
                name: tuple(stats)
                for name, stats in zip(columns, moments)
                if stats and stats[1] > 0
            },
        )

    def z_score(self, column: str) -> str:
        """Return SQL for the column's z-score, which is 0 for null values and constant columns."""
        if column not in self.moments:
            return "0D"
        mean, stddev = self.moments[column]
        return f"coalesce(({column} - {literal(mean)}) / {literal(stddev)}, 0)"

    def model_input(self, column: str) -> str:
        """Return SQL for the z-score, clipped to ``MAX_Z_SCORE`` in either direction."""
        return clamp(self.z_score(column), -MAX_Z_SCORE, MAX_Z_SCORE)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept and one weight per scaled input."""

    scaling: Scaling
    intercept: float
    weights: Mapping[str, float]

    def contribution(self, column: str) -> str:
        """Return SQL for one input's contribution to the score, relative to an average example."""
        return f"{literal(self.weights.get(column, 0.0))} * {self.scaling.model_input(column)}"

    def score(self) -> str:
        """Return SQL for the linear predictor: the intercept plus all contributions."""
        return f"({' + '.join([literal(self.intercept), *map(self.contribution, self.weights)])})"


def fit_logistic_regression(
    train_df: DataFrame, label: str, scaling: Scaling
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label. ``scaling`` must be fitted on both the label and the inputs.

    If the label or all inputs are constant, return an intercept-only model that predicts the smoothed base rate.
    """
    if label in scaling.moments and len(scaling.moments) > 1:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=L2_PENALTY, tol=WEIGHT_TOLERANCE
        )
        return _fit_estimator(estimator, train_df, label, scaling)
    positive_count = train_df.filter(f"{label} > 0").count()
    return LinearModel(
        scaling,
        math.log((positive_count + 1) / (scaling.row_count - positive_count + 1)),
        {},
    )


def fit_ridge(train_df: DataFrame, target: str, scaling: Scaling) -> LinearModel:
    """Fit a ridge regression. ``scaling`` must be fitted on both the target and the inputs."""
    if target in scaling.moments and len(scaling.moments) > 1:
        return _fit_estimator(
            GeneralizedLinearRegression(family="gaussian", regParam=L2_PENALTY),
            train_df,
            target,
            scaling,
        )
    return LinearModel(
        scaling, train_df.selectExpr(f"coalesce(avg({target}), 0)").collect()[0][0], {}
    )


def fit_least_squares(
    df: DataFrame, input_cols: Sequence[str], target: str
) -> tuple[dict[str, float | None], int]:
    """Fit ordinary least squares on unscaled inputs. Return the coefficients, with ``intercept``, and the row count.

    Covariances are computed in one pass. All coefficients are ``None`` if the solution is not unique, whereas MLlib
    would return an arbitrary one.
    """
    columns = [*input_cols, target]
    covariance_sql = ", ".join(
        f"array({', '.join(f'covar_pop({x}, {y})' for y in columns)})"
        for x in input_cols
    )
    row_count, all_inputs_vary, means, covariance = df.selectExpr(
        "count(*)",
        " AND ".join(f"min({name}) < max({name})" for name in input_cols),
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({covariance_sql})",
    ).collect()[0]
    undefined_fit = dict.fromkeys([*input_cols, "intercept"]), row_count
    if row_count <= len(input_cols) or not all_inputs_vary:
        return undefined_fit
    covariance = np.array(covariance)
    stddevs = np.sqrt(np.diag(covariance))
    correlations = covariance[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(correlations, tol=RANK_TOLERANCE, hermitian=True) < len(
        input_cols
    ):
        return undefined_fit
    slopes = np.linalg.solve(correlations, covariance[:, -1] / stddevs) / stddevs
    return {
        **dict(zip(input_cols, slopes.tolist())),
        "intercept": float(means[-1] - slopes @ means[:-1]),
    }, row_count


def _fit_estimator(
    estimator: Estimator, train_df: DataFrame, target: str, scaling: Scaling
) -> LinearModel:
    input_cols = [column for column in scaling.moments if column != target]
    features = array_to_vector(
        F.expr(f"array({', '.join(map(scaling.model_input, input_cols))})")
    )
    model = estimator.fit(
        train_df.select(features.alias("features"), F.expr(f"{target} AS label"))
    )
    return LinearModel(
        scaling,
        model.intercept,
        dict(zip(input_cols, model.coefficients.toArray().tolist())),
    )
