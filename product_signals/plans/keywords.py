"""Keyword demand and keyword overlap between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from product_signals.functions.expressions import literal, to_aliased_columns
from product_signals.operators.catalog import UNKNOWN, with_catalog_attributes
from product_signals.operators.graph import connected_components
from product_signals.operators.joins import find_hot_keys, salted_join
from product_signals.operators.similarity import find_similar_sets
from product_signals.operators.timeseries import drop_null_keys
from product_signals.sources.feed import VERSION, latest_records
from product_signals.sources.schemas import FEED, KEYWORDS, PRODUCTS, SEARCH
from product_signals.sources.sinks import write_snapshot
from product_signals.sources.tables import read_table, read_tables, table_path
from product_signals.sources.workspace import materialize, resolve_output_folder

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts under 1%.
SKETCH_BITS = 14
TOP_KEYWORD_SHARE = 0.002
MIN_SHARED_KEYWORDS = 2
MIN_JACCARD = 0.5


def demand_by_keyword_intent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a keyword snapshot from the feed and aggregate monthly search volume by keyword locale and intent."""
    tables = read_tables(spark, data_dir, [SEARCH, FEED])
    path = table_path(
        resolve_output_folder(spark, data_dir, output_dir, KEYWORDS), KEYWORDS
    )
    keywords = write_snapshot(
        latest_records(tables[FEED], KEYWORDS, ["keyword"]).drop(*VERSION), path
    )
    return (
        drop_null_keys(tables[SEARCH])
        .groupBy("keyword", *to_aliased_columns(month_start="trunc(date, 'month')"))
        .agg(*to_aliased_columns(search_volume="sum(coalesce(search_volume, 0))"))
        .join(keywords, "keyword", "left")
        .fillna(UNKNOWN, ["locale", "intent"])
        .groupBy("month_start", "locale", "intent")
        .agg(
            *to_aliased_columns(
                search_volume="sum(search_volume)", keyword_count="count(keyword)"
            )
        )
    )


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct keyword count and the product count per category and month.

    Keywords are aggregated map-side into HyperLogLog sketches per product and month, so only sketches are shuffled.
    They are hashed first, because the sketch would ignore empty strings.
    """
    tables = read_tables(spark, data_dir, [SEARCH, PRODUCTS])
    product_months = (
        drop_null_keys(tables[SEARCH])
        .selectExpr(
            "*",
            "trunc(date, 'month') AS month_start",
            "nvl2(keyword, xxhash64(keyword), NULL) AS term",
        )
        .groupBy("product_id", "month_start")
        .agg(
            *to_aliased_columns(
                row_count="count(*)", keywords=f"hll_sketch_agg(term, {SKETCH_BITS})"
            )
        )
    )
    return (
        with_catalog_attributes(product_months, tables[PRODUCTS], "category")
        .groupBy("category", "month_start")
        .agg(
            *to_aliased_columns(
                row_count="sum(row_count)",
                keyword_estimate="hll_sketch_estimate(hll_union_agg(keywords))",
                product_estimate="count(*)",
            )
        )
    )


def approx_top_keywords(
    spark: SparkSession, data_dir: str, min_share: float = TOP_KEYWORD_SHARE
) -> DataFrame:
    """Return the keywords that account for at least ``min_share`` of total search volume (0.2% by default).

    Partial aggregation before the shuffle makes the exact result as cheap to compute as a sketch.
    """
    searches = read_table(spark, data_dir, SEARCH).filter(
        "keyword IS NOT NULL AND search_volume > 0"
    )
    total_volume = searches.selectExpr("sum(search_volume)").collect()[0][0]
    return (
        searches.groupBy("keyword")
        .agg(
            *to_aliased_columns(
                volume_estimate="sum(search_volume)",
                total_volume=f"bigint({literal(total_volume)})",
            )
        )
        .filter(f"volume_estimate / total_volume >= {literal(min_share)}")
    )


def similar_products(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: float = MIN_JACCARD,
    min_shared: int = MIN_SHARED_KEYWORDS,
) -> DataFrame:
    """Find all product pairs with at least ``min_shared`` common keywords and ``min_jaccard`` Jaccard similarity."""
    set_items = _select_product_keywords(read_table(spark, data_dir, SEARCH)).toDF(
        "set_id", "item"
    )
    return find_similar_sets(set_items, min_jaccard, min_shared).toDF(
        "product_a", "product_b", "shared_keywords", "jaccard"
    )


def keyword_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's niche (its connected component via shared keywords) with the niche's size and volume."""
    keyword_volumes = materialize(
        read_table(spark, data_dir, SEARCH)
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", "keyword")
        .agg(*to_aliased_columns(volume="sum(coalesce(search_volume, 0))"))
    )
    # Linking a keyword's products to a single hub connects them with one edge per product instead of all pairs.
    product_keywords = _select_product_keywords(keyword_volumes)
    hubs = product_keywords.groupBy("keyword").agg(
        *to_aliased_columns(neighbour="min(product_id)")
    )
    edges = salted_join(
        product_keywords,
        hubs,
        ["keyword"],
        find_hot_keys(product_keywords, "keyword"),
        "product_id",
    )
    components = connected_components(
        edges.selectExpr("product_id AS node", "neighbour")
    )
    products = materialize(
        keyword_volumes.groupBy("product_id")
        .agg(*to_aliased_columns(volume="sum(volume)"))
        .join(components.toDF("product_id", "component"), "product_id", "left")
        .selectExpr(
            "product_id", "volume", "coalesce(component, product_id) AS component"
        )
    )
    niches = products.groupBy("component").agg(
        *to_aliased_columns(
            niche_id="min(product_id)",
            niche_size="count(*)",
            niche_volume="sum(volume)",
        )
    )
    product_niches = salted_join(
        products,
        niches,
        ["component"],
        find_hot_keys(products, "component"),
        "product_id",
    )
    return product_niches.selectExpr(
        "product_id", "niche_id", "niche_size", "niche_volume"
    )


def _select_product_keywords(searches: DataFrame) -> DataFrame:
    return searches.filter("product_id IS NOT NULL AND keyword != ''").selectExpr(
        "product_id", "keyword"
    )
