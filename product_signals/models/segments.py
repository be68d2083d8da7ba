"""Cluster products by demand, social activity, review velocity and margin."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from product_signals.functions.expressions import finite_or_null, signed_log
from product_signals.models.linear import Scaling
from product_signals.sources.workspace import materialize

# Maps each standardised column to its source feature.
CLUSTERING_FEATURES = {
    "demand_z": "trend_sum_30d",
    "buzz_z": "social_sum_30d",
    "review_z": "rv_30d",
    "margin_z": "unit_margin_pre_ads",
}
SEGMENT_COUNT = 8
SEED = 1
MAX_ITERATIONS = 100
# Convergence tolerance: fitting stops once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01


def segment_products(
    features_df: DataFrame, num_segments: int = SEGMENT_COUNT
) -> DataFrame:
    """Return each product's standardised log features and k-means ``segment``. Missing features are imputed with 0."""
    log_exprs = (
        f"{signed_log(f'coalesce({finite_or_null(feature)}, 0)')} AS {name}"
        for name, feature in CLUSTERING_FEATURES.items()
    )
    log_df = materialize(features_df.selectExpr("product_id", *log_exprs))
    scaling = Scaling.fit(log_df, list(CLUSTERING_FEATURES))
    scaled_df = log_df.selectExpr(
        "product_id",
        *(f"{scaling.z_score(name)} AS {name}" for name in CLUSTERING_FEATURES),
    )
    if not scaling.moments:
        return scaled_df.selectExpr("*", "0 AS segment")
    vectors_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(*CLUSTERING_FEATURES))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=CENTRE_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(vectors_df).transform(vectors_df).drop("features")
