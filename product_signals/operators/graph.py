"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.functions.expressions import to_aliased_columns
from product_signals.operators.joins import (
    MIN_ROWS_PER_SLICE,
    HotKeys,
    find_hot_keys,
    salted_join,
)
from product_signals.sources.workspace import materialize


def connected_components(
    edges_df: DataFrame, skew_threshold: int = MIN_ROWS_PER_SLICE
) -> DataFrame:
    """Label each ``node`` that has a ``neighbour`` with its ``component``, identified by one of the member nodes.

    Each iteration draws a new pseudo-random ranking, assigns every node the lowest-ranked node within two hops as its
    leader, and contracts each group into one node. The graph shrinks by a constant factor each time, so even a long
    path needs only O(log n) iterations. Nodes with degree above ``skew_threshold`` are salted across tasks.
    """
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return _find_components(symmetric_df, skew_threshold, seed=0)


def _find_components(
    symmetric_df: DataFrame, skew_threshold: int, seed: int
) -> DataFrame:
    edges_df = materialize(symmetric_df.filter("node != neighbour").distinct())
    edge_count = edges_df.count()
    if not edge_count:
        return edges_df.toDF("node", "component").limit(0)

    def get_hot_keys(df: DataFrame, key: str) -> HotKeys:
        return (
            find_hot_keys(df, key, skew_threshold)
            if edge_count > skew_threshold
            else {}
        )

    hot_nodes = get_hot_keys(edges_df, "node")
    leaders_df = materialize(_select_leaders(edges_df, hot_nodes, seed))
    components_df = _find_components(
        _contract_edges(edges_df, leaders_df, hot_nodes), skew_threshold, seed + 1
    ).toDF("leader", "component")
    joined_df = salted_join(
        leaders_df,
        components_df,
        ["leader"],
        get_hot_keys(leaders_df, "leader"),
        "node",
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(component, leader) AS component")


def _select_leaders(edges_df: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    def rank_expr(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS rank, {column} AS id)"

    one_hop_min_df = edges_df.groupBy("node").agg(
        *to_aliased_columns(
            best=f"least({rank_expr('node')}, min({rank_expr('neighbour')}))"
        )
    )
    propagated_df = salted_join(
        edges_df, one_hop_min_df, ["node"], hot_nodes, "neighbour"
    )
    return (
        propagated_df.groupBy("neighbour")
        .agg(*to_aliased_columns(leader="min(best).id"))
        .toDF("node", "leader")
    )


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    half_contracted_df = salted_join(
        edges_df, leaders_df, ["node"], hot_nodes, "neighbour"
    ).selectExpr("neighbour AS node", "node AS origin", "leader AS neighbour")
    return salted_join(
        half_contracted_df, leaders_df, ["node"], hot_nodes, "origin"
    ).selectExpr("leader AS node", "neighbour")
