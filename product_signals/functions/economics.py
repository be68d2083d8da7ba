"""Unit economics formulas. Every argument may be a ``Column``, a column name or a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from product_signals.settings import AdvertisingSettings

Operand = Column | str | float | None


def unit_margin_pre_ads(
    asp: Operand,
    cogs: Operand,
    landed_cost: Operand,
    fba_fee: Operand,
    referral_fee_pct: Operand,
    returns_cost: Operand,
    promo_drag: Operand,
) -> Column:
    """Return the per-unit margin before advertising at the average selling price ``asp``.

    ``landed_cost`` already includes the cost of goods, so it takes precedence over ``cogs``. The margin is null if
    both are null, or if any other input is null.
    """
    price = _to_column(asp)
    unit_cost = F.coalesce(_to_column(landed_cost), _to_column(cogs))
    selling_cost = (
        _to_column(fba_fee)
        + _to_column(referral_fee_pct) * price
        + _to_column(returns_cost)
        + _to_column(promo_drag)
    )
    return price - unit_cost - selling_cost


def breakeven_cpc(unit_margin: Operand, conversion_rate: Operand) -> Column:
    """Return the cost per click (CPC) at which ad spend equals the margin. Null unless the conversion rate is positive."""
    return _to_column(unit_margin) * _positive_or_null(conversion_rate)


def max_safe_cpc(
    unit_margin: Operand,
    conversion_rate: Operand,
    safety_factor: Operand = AdvertisingSettings.safety_factor,
) -> Column:
    """Return the maximum safe bid: the breakeven CPC scaled by ``safety_factor``."""
    return _to_column(safety_factor) * breakeven_cpc(unit_margin, conversion_rate)


def mos_cpc_ratio(
    unit_margin: Operand,
    conversion_rate: Operand,
    cpc: Operand,
    safety_factor: Operand = AdvertisingSettings.safety_factor,
) -> Column:
    """Return the margin of safety: the maximum safe bid divided by the market CPC. Null unless ``cpc`` is positive."""
    return max_safe_cpc(
        unit_margin, conversion_rate, safety_factor
    ) / _positive_or_null(cpc)


def _to_column(value: Operand) -> Column:
    if isinstance(value, Column):
        return value
    return F.expr(value) if isinstance(value, str) else F.lit(value)


def _positive_or_null(value: Operand) -> Column:
    column = _to_column(value)
    return F.when(column > 0, column)
