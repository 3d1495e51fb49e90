"""A matching session: the open book is matched and its trades settle at once.

The session starts from a replayed ledger and derives everything from it, so
running it again on the same ledger gives the same trades and settles none
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.operators.replay import apply_postings
from cambio.operators.scans import prefix_scan


def number_trades(proposed: DataFrame, recorded: DataFrame) -> DataFrame:
    """Proposed trades as trade rows, with ids counting up from the largest recorded one.

    An order trades once in a session, so the buyer's order id numbers the trades.
    """
    last = recorded.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).scalar()
    counted = prefix_scan(proposed.withColumn("_one", F.lit(1).cast("bigint")), None, "order_a_id", "_one", "_nth")
    return counted.select((last + F.col("_nth")).cast("bigint").alias("transaction_id"),
                          "order_a_id", "order_b_id", "transaction_dttm")


def filled_orders(trades: DataFrame) -> DataFrame:
    """(order_id, transaction_dttm) of both orders of every trade."""
    return trades.select("transaction_dttm", F.explode(F.array("order_a_id", "order_b_id")).alias("order_id"))


def end_orders(history: DataFrame, ended: DataFrame, status: str) -> DataFrame:
    """The status versions that change when orders end: their open version, now closed, and one with the new status.

    ``ended`` has order_id and valid_to, the moment. New versions take status
    ids after the largest in the history, in order of order_id.
    """
    last = history.agg(F.coalesce(F.max("order_status_id"), F.lit(0))).scalar()
    open_versions = history.filter(F.col("valid_to").isNull()).drop("valid_to")
    closed = open_versions.join(ended, "order_id")
    counted = prefix_scan(closed.withColumn("_one", F.lit(1).cast("bigint")), None, "order_id", "_one", "_nth")
    final = counted.select(
        (last + F.col("_nth")).cast("bigint").alias("order_status_id"), "order_id",
        (F.col("seq") + 1).cast("int").alias("seq"), F.lit(status).alias("order_status_code"),
        F.col("valid_to").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.select(*final.columns).unionByName(final)


def complete_orders(history: DataFrame, trades: DataFrame) -> DataFrame:
    """The status versions a session changes: both orders of every trade end as COMPLETED."""
    return end_orders(history, filled_orders(trades).withColumnRenamed("transaction_dttm", "valid_to"), "COMPLETED")


def balances_after_session(balances: DataFrame, postings: DataFrame, trades: DataFrame, book: DataFrame) -> DataFrame:
    """Every account's balances after the session, and how many orders placed from it were filled."""
    filled = filled_orders(trades).join(book.select("order_id", "account_id"), "order_id").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_filled"))
    return apply_postings(balances, postings).join(filled, "account_id", "left").select(
        "account_id", "balance_amt", "frozen_balance_amt", F.coalesce("_filled", F.lit(0)).alias("orders_filled"))
