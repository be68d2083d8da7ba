"""Derive a launch decision from each product's predictions and screening results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from product_signals.functions.expressions import literal
from product_signals.settings import DecisionThresholds


def with_decision(df: DataFrame, thresholds: DecisionThresholds) -> DataFrame:
    """Add ``decision`` and ``decision_reason`` from the first matching rule.

    ``Go`` requires every check to pass. ``Discard`` requires a negative result, not just missing data, and never
    applies to a product that passes the economics gate. All other products get ``Monitor``, with the blocking reason.
    """
    discard_threshold = literal(thresholds.discard_below_probability)
    go_threshold = literal(thresholds.go_from_probability)
    rules = (
        (
            "unit_margin_pre_ads <= 0 AND NOT gate_pass",
            "Discard",
            "loses money before advertising",
        ),
        ("mos_cpc_ratio IS NULL", "Monitor", "economics are incomplete"),
        (
            f"NOT gate_pass AND p_profit < {discard_threshold}",
            "Discard",
            "fails the economics gate and profit is unlikely",
        ),
        ("NOT gate_pass", "Monitor", "fails the economics gate"),
        (
            f"p_profit < {go_threshold} OR net_profit_p50 <= 0",
            "Monitor",
            "profit is uncertain",
        ),
        ("readiness_pass IS NOT TRUE", "Monitor", "listing is not ready"),
        ("NOT survives_stress", "Monitor", "advertising is unaffordable under stress"),
        ("true", "Go", "passes every check"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{decision}' AS decision, '{reason}' AS decision_reason)"
        for condition, decision, reason in rules
    )
    return df.selectExpr("*", f"CASE {when_clauses} END AS verdict").selectExpr(
        "* EXCEPT (verdict)", "verdict.*"
    )
