"""Exact decimal money arithmetic.

Amounts and prices are decimal(15,12), balances decimal(22,12). Fee rates are
stored in percent as doubles and are taken exactly to 2 decimal places before
any money is computed, so every product below stays within Spark's 38 digits
without losing scale. Rounding is half away from zero (Spark's HALF_UP).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BALANCE_TYPE = "decimal(22,12)"
AMOUNT_TYPE = "decimal(15,12)"


def zero() -> Column:
    """A balance-typed zero."""
    return F.lit(Decimal("0")).cast(BALANCE_TYPE)


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def rate_2dp(fee_rate: Column | str) -> Column:
    """Fee rate in percent, exact to 2 decimal places."""
    return _col(fee_rate).cast("decimal(5,2)")


def fee_factor(fee_rate: Column | str) -> Column:
    """f = 1 + fee_rate / 100 as decimal(5,4): exact for rates given to 0.01%."""
    return (F.lit(Decimal("1")) + rate_2dp(fee_rate) * F.lit(Decimal("0.01"))).cast("decimal(5,4)")


def round12(value: Column) -> Column:
    """Round half away from zero to 12 places."""
    return F.round(value, 12)


def to_balance(value: Column) -> Column:
    """Round to 12 places and store as a balance, decimal(22,12)."""
    return F.round(value, 12).cast(BALANCE_TYPE)
