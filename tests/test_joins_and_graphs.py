"""Test salted joins, set similarity and connected components against brute-force results and on skewed data."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from product_signals import plans
from product_signals.operators.graph import connected_components
from product_signals.operators.joins import (
    MAX_INLINE_ROWS,
    find_hot_keys,
    cross_join_parameters,
    salted_join,
)
from product_signals.operators.similarity import find_similar_sets
from tests.support import assert_rows_equal, frame, session_settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    keys = ["it's hot"] * 2000 + [None] * 20 + [f"cold {i % 200}" for i in range(1000)]
    skewed_df = frame(
        spark, "key string, number bigint", [(key, i) for i, key in enumerate(keys)]
    )
    lookup_df = frame(
        spark,
        "key string, value bigint",
        [("it's hot", 1), ("cold 1", 2), (None, 3), ("unused", 4)],
    )
    hot_keys = find_hot_keys(skewed_df, "key", min_rows=10)
    assert list(hot_keys) == ["it's hot"]
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], hot_keys, "number", how)
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 900
        )


@pytest.mark.parametrize("count", [0, 3, MAX_INLINE_ROWS + 5])
def test_cross_join_parameters_handles_any_parameter_row_count(spark, count):
    factors = [(f"factor {i}", i / 2 or None) for i in range(count)]
    items_df = frame(spark, "item string", [("a",), (None,)])
    joined_df = cross_join_parameters(
        items_df, frame(spark, "name string, factor double", factors), "item"
    )
    assert_rows_equal(
        joined_df,
        [
            (item, *factor)
            for item in ("a", None)
            for factor in factors or [(None, None)]
        ],
    )


def test_custom_scenario_with_default_multipliers_matches_baseline(spark, awkward_dir):
    columns = ["product_id", "unit_margin_pre_ads", "breakeven_cpc", "mos_cpc_ratio"]
    stressed_df = plans.stress_scenarios(
        spark, awkward_dir, scenarios=frame(spark, "scenario_name string", [("calm",)])
    )
    assert_rows_equal(
        stressed_df.select(*columns),
        plans.unit_economics(spark, awkward_dir).select(*columns),
    )


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(0.5, 2), (1 / 3, 1), (0.7, 3), (1.0, 1)]
)
def test_similar_sets_match_brute_force(spark, min_jaccard, min_shared):
    rng = random.Random(5)
    sets = {
        f"s{n}": {f"i{int(rng.paretovariate(0.6))}" for _ in range(n % 14 + 1)}
        for n in range(250)
    }
    sets |= {
        f"giant {start}": {f"tail {i}" for i in range(start, start + 300)}
        for start in (0, 100, 101)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        pair for pair in expected if pair[2] >= min_shared and pair[3] >= min_jaccard
    ]
    members_df = frame(
        spark,
        "set_id string, item string",
        [(set_id, item) for set_id in sets for item in sets[set_id]] * 2,
    )
    assert expected
    assert_rows_equal(
        find_similar_sets(members_df, min_jaccard, min_shared, hot_rows=20), expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    groups = [
        [f"chain {n:03}" for n in range(300)],
        ["hub", *(f"spoke {n}" for n in range(200))],
        ["", "😀"],
    ]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((spoke, "hub") for spoke in groups[1]),
        ("", "😀"),
        ("😀", ""),
    ]
    components_df = connected_components(
        frame(spark, "node string, neighbour string", [*edges, ("alone", "alone")]), 50
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(map(sorted, groups))
    assert all(component in nodes for component, nodes in members)
