"""Ending open orders whose expiration has passed, and giving their reserves back.

Everything is derived from the ledger and the open book, so ending the same
orders again gives the same balances. Once their new status versions are part of
the history, the book no longer holds them and nothing is released twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE
from cambio.operators.session import end_orders


def expired_reserves(expired: DataFrame, decisions: DataFrame) -> DataFrame:
    """(order_id, account_id, reserve_amt) of expired open orders: the reserve frozen when each was admitted."""
    return expired.select("order_id", "account_id").join(decisions.select("order_id", "reserve_amt"), "order_id")


def expire_orders(history: DataFrame, expired: DataFrame, as_of: str) -> DataFrame:
    """The status versions that change: each order's open one, closed at ``as_of``, and its EXPIRED one."""
    return end_orders(history, expired.select("order_id", F.lit(as_of).cast("timestamp_ntz").alias("valid_to")), "EXPIRED")


def balances_after_release(balances: DataFrame, expired: DataFrame) -> DataFrame:
    """Every account's balances with the reserves of its expired orders moved back, and their number and sum."""
    released = expired.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("reserve_amt").alias("_sum"))
    amount = F.coalesce("_sum", F.lit(0)).cast(BALANCE_TYPE)
    return balances.join(released, "account_id", "left").select(
        "account_id", (F.col("balance_amt") + amount).cast(BALANCE_TYPE).alias("balance_amt"),
        (F.col("frozen_balance_amt") - amount).cast(BALANCE_TYPE).alias("frozen_balance_amt"),
        F.coalesce("_n", F.lit(0)).alias("orders_expired"), amount.alias("released_amt"))
