"""Presentation views, with personal data masked.

``trader`` and ``name`` are first_nm || ' ' || second_nm as stored (NULL when
either part is NULL). Wallets, phones and passports go through mask_text,
emails through mask_email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.masks import mask_email, mask_text


def full_name() -> F.Column:
    return F.concat(F.col("first_nm"), F.lit(" "), F.col("second_nm"))


def account_view(account: DataFrame, client: DataFrame, currency: DataFrame, balances: DataFrame) -> DataFrame:
    """Accounts of known clients and currencies with masked wallet and live balance."""
    c = client.select("client_id", full_name().alias("trader"))
    cur = F.broadcast(currency.select("currency_id", "currency_nm"))
    a = account.select("account_id", "client_id", "currency_id", "wallet_no").join(c, "client_id").join(cur, "currency_id")
    return a.join(balances.select("account_id", "balance_amt"), "account_id", "left").select(
        "account_id", "trader", "currency_nm", mask_text("wallet_no").alias("wallet_no"), "balance_amt")


def client_view(client: DataFrame) -> DataFrame:
    """Clients with phone, email and passport masked."""
    return client.select(
        "client_id", full_name().alias("name"), mask_text("phone_no").alias("phone_no"), "country_cd",
        mask_email("email").alias("email"),
        F.concat(mask_text("passport_series"), F.lit(" "), mask_text("passport_no")).alias("passport"))


def client_status_view(history: DataFrame, client: DataFrame) -> DataFrame:
    """Each known client's open version: flags and fee tier."""
    open_rows = history.filter(F.col("valid_to").isNull())
    return open_rows.join(client.select("client_id", full_name().alias("trader")), "client_id").select(
        "client_id", "trader", "verified_flg", "frozen_flg", "status_code")


def currency_view(currency: DataFrame) -> DataFrame:
    return currency.select(F.col("currency_cd").alias("code"), F.col("currency_nm").alias("name"))


def fee_rate_view(fee_rate: DataFrame) -> DataFrame:
    """Fee shown with exactly two decimals and a percent sign, e.g. 0.25%."""
    fee = F.concat(F.col("fee_rate").cast("decimal(20,2)").cast("string"), F.lit("%"))
    return fee_rate.select(F.col("status_nm").alias("name"), fee.alias("fee"))


def order_view(orders: DataFrame, account: DataFrame, currency: DataFrame) -> DataFrame:
    """Orders with trading_pair = account currency code / order currency code."""
    cur = currency.select("currency_id", "currency_cd")
    acc = account.select("account_id", F.col("currency_id").alias("_acc_cur"))
    o = orders.dropDuplicates(["order_id"]).join(acc, "account_id").join(
        F.broadcast(cur.select(F.col("currency_id").alias("_acc_cur"), F.col("currency_cd").alias("_acc_cd"))),
        "_acc_cur").join(
        F.broadcast(cur.select(F.col("currency_id").alias("order_currency_id"), F.col("currency_cd").alias("_ord_cd"))),
        "order_currency_id")
    return o.select("order_id", "order_type_code",
                    F.concat(F.col("_acc_cd"), F.lit("/"), F.col("_ord_cd")).alias("trading_pair"),
                    "price_rate", "order_dttm", "expiration_dttm")


def order_status_view(history: DataFrame) -> DataFrame:
    """The open (last) version of every order."""
    return history.filter(F.col("valid_to").isNull()).select("order_id", "order_status_code")


def trade_view(trades: DataFrame) -> DataFrame:
    return trades.dropDuplicates(["transaction_id"]).select(
        "transaction_id", F.col("order_a_id").alias("buy_order"), F.col("order_b_id").alias("sell_order"),
        "transaction_dttm")


def transfer_operation_view(transfers: DataFrame, account: DataFrame, client: DataFrame,
                            currency: DataFrame) -> DataFrame:
    """Transfers of accounts with known client and currency, both wallets masked."""
    acc = account.select("account_id", "client_id", "currency_id", F.col("wallet_no").alias("_wallet"))
    c = client.select("client_id", full_name().alias("trader"))
    cur = F.broadcast(currency.select("currency_id", "currency_cd"))
    t = transfers.dropDuplicates(["operation_id"]).join(acc, "account_id").join(c, "client_id").join(cur, "currency_id")
    return t.select("operation_id", "trader", "currency_cd", "operation_code", "operation_amt",
                    mask_text("_wallet").alias("wallet_no"), mask_text("external_wallet_no").alias("external_wallet_no"),
                    "operation_dttm")
