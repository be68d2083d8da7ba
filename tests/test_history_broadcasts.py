"""Tests that feature history jobs never broadcast a probe table with many rows, however small its files are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from product_signals.features.table import build_feature_history
from product_signals.operators import trailing
from product_signals.sources.schemas import HISTORIES, SEARCH
from product_signals.sources.tables import read_tables
from tests.support import CUTOFF, ago, frame, write_tables


@pytest.fixture(autouse=True)
def any_probes_are_many(monkeypatch):
    monkeypatch.setattr(trailing, "MAX_BROADCAST_PROBES", 0)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in", {SEARCH: [("p", "a", day, 1) for day in (ago(7), CUTOFF)]}
    )


def get_broadcast_join_types(df: DataFrame) -> set[str]:
    """Return the join types of the broadcast hash joins in the physical plan."""
    return set(
        re.findall(
            r"BroadcastHashJoin .*?, (\w+), Build",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


@pytest.mark.parametrize(("max_products", "expected"), [(1, {"LeftSemi"}), (0, set())])
def test_refresh_broadcasts_only_product_list_within_limit(
    spark, data_dir, monkeypatch, max_products, expected
):
    monkeypatch.setattr(trailing, "MAX_BROADCAST_PRODUCTS", max_products)
    changes_df = frame(spark, "product_id string, changed_from date", [("p", CUTOFF)])
    refreshed_df = build_feature_history(
        read_tables(spark, data_dir, HISTORIES), [CUTOFF], changes=changes_df
    )
    assert get_broadcast_join_types(refreshed_df) == expected
