"""Balances from transfers, and the funds each order must reserve.

Balances are never updated in place: an account's balance is its opening
balance plus the signed sum of its counted transfers. The sum is a partial
aggregate, so a hot account contributes one row per map task to the shuffle,
and it is joined to accounts only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, zero, round12
from cambio.operators.counting import client_fees, counted_transfers, valid_orders, with_pair
from cambio.operators.scans import prefix_scan


def apply_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """account_id, balance_amt (opening plus signed transfers), frozen_balance_amt.

    ``accounts`` carries the balances to start from: the opening account table
    or a previous snapshot.
    """
    sums = counted_transfers(transfers, accounts).groupBy("account_id").agg(
        F.sum("signed_amt").alias("_moved"))
    return accounts.join(sums, "account_id", "left").select(
        "account_id",
        (F.col("balance_amt") + F.coalesce(F.col("_moved"), zero())).cast(BALANCE_TYPE).alias("balance_amt"),
        F.col("frozen_balance_amt").cast(BALANCE_TYPE).alias("frozen_balance_amt"))


def net_transfers(account: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per account with counted transfers: deposits, withdrawals, net and count."""
    tr = counted_transfers(transfers, account)
    dep = F.when(F.col("operation_code") == "REPLENISHMENT", F.col("operation_amt"))
    wd = F.when(F.col("operation_code") == "WITHDRAWAL", F.col("operation_amt"))
    agg = tr.groupBy("account_id").agg(
        F.coalesce(F.sum(dep), F.lit(0)).cast(BALANCE_TYPE).alias("deposits"),
        F.coalesce(F.sum(wd), F.lit(0)).cast(BALANCE_TYPE).alias("withdrawals"),
        F.count(F.lit(1)).alias("transfers"))
    return agg.select("account_id", "deposits", "withdrawals",
                      (F.col("deposits") - F.col("withdrawals")).cast(BALANCE_TYPE).alias("net"),
                      "transfers")


def account_statement(account: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every counted transfer with its signed amount and the running balance after it.

    Running sums are taken in operation_id (arrival) order with the bucketed
    prefix scan, so one busy account is spread over many tasks.
    """
    tr = counted_transfers(transfers, account).select(
        "account_id", "operation_id", "operation_dttm", "signed_amt")
    scanned = prefix_scan(tr, ["account_id"], "operation_id", "signed_amt", "_moved")
    opening = account.select("account_id", "balance_amt")
    return scanned.join(opening, "account_id").select(
        "account_id", "operation_id", "operation_dttm", "signed_amt",
        (F.col("balance_amt") + F.col("_moved")).cast(BALANCE_TYPE).alias("running_balance"))


def overdraft_check(account: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per account, the first transfer after which the running balance is below zero."""
    st = account_statement(account, transfers).filter(F.col("running_balance") < 0)
    first = st.groupBy("account_id").agg(
        F.min_by(F.struct("operation_id", "running_balance"), "operation_id").alias("v"))
    return first.select("account_id", "v.operation_id", "v.running_balance")


def order_reserve(orders: DataFrame, account: DataFrame, client_status: DataFrame,
                  fee_rate: DataFrame) -> DataFrame:
    """Counted orders with fee_rate and the funds each must freeze.

    reserve_amt = r12(amt x f x price) for a BUY and r12(amt x f) for a SELL,
    NULL when the client, its open version or its tier is missing. The result
    keeps every order column, base and quote, so later steps need no rejoin.
    """
    # accounts learn their owner's fee first, so that orders are shuffled by account only
    fees = client_fees(client_status, fee_rate).select("client_id", "fee_rate", "f")
    payers = account.select("account_id", "client_id", F.col("currency_id").alias("account_currency_id")).join(
        fees, "client_id", "left")
    o = with_pair(valid_orders(orders).join(payers, "account_id"))
    base = F.col("order_amt") * F.col("f")
    reserve = F.when(F.col("order_type_code") == "BUY", round12(base * F.col("price_rate"))).otherwise(
        round12(base))
    return o.withColumn("reserve_amt", reserve.cast(BALANCE_TYPE))


def order_reserve_report(orders: DataFrame, account: DataFrame, client_status: DataFrame,
                         fee_rate: DataFrame) -> DataFrame:
    """order_id, order_type_code, account_id, client_id, fee_rate, reserve_amt."""
    return order_reserve(orders, account, client_status, fee_rate).select(
        "order_id", "order_type_code", "account_id", "client_id", "fee_rate", "reserve_amt")
