"""Which raw rows count, and the lookups every ledger step shares.

A transfer counts when its code is exactly REPLENISHMENT or WITHDRAWAL and its
account exists. An order counts when its side is exactly BUY or SELL, amount
and price are positive and its account exists. Repeated deliveries count once.
A client's open status version is its row with the highest client_status_id
(arrival decides, not time).

Every function takes plain DataFrames so that the same rules serve a full
replay, a later batch on top of a previous snapshot, and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, fee_factor
from cambio.functions.pairs import base_currency, quote_currency

# Allowed transfer codes and order sides, compared exactly (case and spaces count).
TRANSFER_CODES = ("REPLENISHMENT", "WITHDRAWAL")
ORDER_SIDES = ("BUY", "SELL")


def counted_transfers(transfers: DataFrame, account: DataFrame) -> DataFrame:
    """Transfers that move money, once per operation_id, with a signed amount."""
    tr = transfers.filter(F.col("operation_code").isin(*TRANSFER_CODES)).dropDuplicates(["operation_id"])
    tr = tr.join(account.select("account_id"), "account_id", "left_semi")
    signed = F.when(F.col("operation_code") == "REPLENISHMENT", F.col("operation_amt")).otherwise(
        -F.col("operation_amt"))
    return tr.withColumn("signed_amt", signed.cast(BALANCE_TYPE))


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders with an allowed side and positive amount and price, once per order_id."""
    o = orders.filter(
        F.col("order_type_code").isin(*ORDER_SIDES) & (F.col("order_amt") > 0) & (F.col("price_rate") > 0))
    return o.dropDuplicates(["order_id"])


def counted_orders(orders: DataFrame, account: DataFrame) -> DataFrame:
    """Counted orders with their client, the currency of their own account, base and quote."""
    acc = account.select("account_id", "client_id", F.col("currency_id").alias("account_currency_id"))
    return with_pair(valid_orders(orders).join(acc, "account_id", "inner"))


def with_pair(orders: DataFrame) -> DataFrame:
    """Add base_currency_id and quote_currency_id to orders carrying account_currency_id."""
    return orders.withColumn("base_currency_id", base_currency()).withColumn(
        "quote_currency_id", quote_currency())


def open_status(client_status: DataFrame) -> DataFrame:
    """Each client's open version: the row with the highest client_status_id.

    A partial max_by per client, so a client with many versions never needs
    all of them in one place.
    """
    cols = ["client_status_id", "verified_flg", "frozen_flg", "status_code", "valid_from"]
    latest = client_status.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.max_by(F.struct(*cols), "client_status_id").alias("v"))
    return latest.select("client_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def client_fees(client_status: DataFrame, fee_rate: DataFrame) -> DataFrame:
    """client_id, status_code, fee_rate (NULL for an unknown tier) and fee factor f.

    fee_rate is a fixed table of a handful of tiers, so it is broadcast.
    """
    current = open_status(client_status)
    fees = F.broadcast(fee_rate.select("status_code", "fee_rate"))
    return current.join(fees, "status_code", "left").select(
        "client_id", "status_code", "fee_rate", fee_factor("fee_rate").alias("f"))


def receiving_accounts(account: DataFrame) -> DataFrame:
    """The account a client receives a currency in: its lowest account_id in that currency."""
    return account.filter(F.col("client_id").isNotNull() & F.col("currency_id").isNotNull()).groupBy(
        "client_id", "currency_id").agg(F.min("account_id").alias("receiving_account_id"))


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Trades once per transaction_id."""
    return trades.dropDuplicates(["transaction_id"])


def named_in_trades(trades: DataFrame) -> DataFrame:
    """(order_id, transaction_id, transaction_dttm) for every trade naming an order on either side."""
    return distinct_trades(trades).select(
        "transaction_id", "transaction_dttm",
        F.explode(F.array_distinct(F.array_compact(F.array("order_a_id", "order_b_id")))).alias("order_id"))
