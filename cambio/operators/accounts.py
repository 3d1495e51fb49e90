"""Repair of the account table: one account per client and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, zero
from cambio.operators.scans import prefix_scan

ACCOUNT_COLUMNS = ["account_id", "client_id", "wallet_no", "currency_id", "balance_amt", "frozen_balance_amt"]


def invalid_accounts(account: DataFrame, client: DataFrame, currency: DataFrame) -> DataFrame:
    """Accounts that name a client or a currency that does not exist; a NULL names none."""
    unknown_client = account.filter(F.col("client_id").isNotNull()).join(
        client.select("client_id"), "client_id", "left_anti")
    unknown_currency = account.filter(F.col("currency_id").isNotNull()).join(
        F.broadcast(currency.select("currency_id")), "currency_id", "left_anti")
    return unknown_client.select("account_id").union(unknown_currency.select("account_id")).distinct()


def replaced_accounts(valid: DataFrame) -> DataFrame:
    """(account_id, kept_id) of every account that is merged into its owner's lowest one in that currency."""
    keys = ["client_id", "currency_id"]
    kept = valid.groupBy(*keys).agg(F.min("account_id").alias("kept_id"))
    return valid.join(kept, keys).filter(F.col("account_id") != F.col("kept_id")).select("account_id", "kept_id")


def missing_accounts(valid: DataFrame, client: DataFrame, currency: DataFrame, account: DataFrame) -> DataFrame:
    """An empty account for each client and currency without one.

    Ids count up from the largest in ``account`` by client, then currency. The
    wallet is a digest of the new id and its owner: 32 letters and digits.
    """
    known = currency.agg(F.collect_set("currency_id")).scalar()
    last = account.agg(F.coalesce(F.max("account_id"), F.lit(0))).scalar()
    held = valid.select("client_id", "currency_id").unionByName(
        client.select("client_id", F.lit(None).cast("bigint").alias("currency_id")))
    lacking = held.groupBy("client_id").agg(F.collect_set("currency_id").alias("_held")).select(
        "client_id", F.sort_array(F.array_except(known, F.col("_held"))).alias("_lacks")).filter(F.size("_lacks") > 0)
    counts = prefix_scan(lacking.withColumn("_n", F.size("_lacks").cast("bigint")), None, "client_id", "_n", "_upto")
    opened = counts.select("client_id", "_n", "_upto", F.posexplode("_lacks").alias("_i", "currency_id"))
    new_id = (last + F.col("_upto") - F.col("_n") + F.col("_i") + 1).cast("bigint")
    return opened.withColumn("account_id", new_id).select(
        "account_id", "client_id", F.md5(F.concat_ws(":", "account_id", "client_id", "currency_id")).alias("wallet_no"),
        "currency_id", zero().alias("balance_amt"), zero().alias("frozen_balance_amt"), F.lit("opened").alias("change"))


def repair_accounts(account: DataFrame, client: DataFrame, currency: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The repaired accounts with their ``change``, the merged ids and the deleted invalid ids.

    Accounts without a client or without a currency stay as they are.
    """
    invalid = invalid_accounts(account, client, currency)
    left = account.join(invalid, "account_id", "left_anti").select(*ACCOUNT_COLUMNS)
    owned = F.col("client_id").isNotNull() & F.col("currency_id").isNotNull()
    valid = left.filter(owned)
    merged = valid.groupBy("client_id", "currency_id").agg(
        F.min_by(F.struct("account_id", "wallet_no"), "account_id").alias("_first"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).cast(BALANCE_TYPE).alias(c) for c in ("balance_amt", "frozen_balance_amt")]).select(
        "_first.account_id", "client_id", "_first.wallet_no", "currency_id", "balance_amt", "frozen_balance_amt",
        F.when(F.col("_n") > 1, "merged").otherwise("kept").alias("change"))
    untouched = left.filter(~owned).withColumn("change", F.lit("kept"))
    repaired = merged.unionByName(untouched).unionByName(missing_accounts(valid, client, currency, account))
    return repaired, replaced_accounts(valid), invalid


def with_merged_accounts(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """Transfers or orders with each merged account replaced by the one that stays."""
    return rows.join(replaced, "account_id", "left").withColumn(
        "account_id", F.coalesce("kept_id", "account_id")).select(*rows.columns)
