"""Join catalogue attributes onto per-product results."""

from __future__ import annotations

from pyspark.sql import DataFrame

UNKNOWN = "unknown"


def with_catalog_attributes(
    df: DataFrame, products_df: DataFrame, *attributes: str
) -> DataFrame:
    """Left join string attributes by product, using ``unknown`` for nulls and products missing from the catalogue.

    Aggregate ``df`` to a few rows per product first, so that a best seller cannot skew the join.
    """
    attributes_df = products_df.selectExpr("product_id", *attributes)
    return df.join(attributes_df, "product_id", "left").fillna(
        UNKNOWN, list(attributes)
    )
