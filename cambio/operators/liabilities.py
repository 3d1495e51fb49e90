"""Proof of liabilities: one hash per currency that commits to every client's funds.

The accounts of a currency are the leaves of a binary tree, in the order of
their ids. Each node holds the sum of the two below it and a hash of that sum and
their hashes. Who knows an account and the nodes beside its path to the root can
check that its funds are part of the published total.

Trees are built in blocks of 2^BLOCK_LEVELS neighbours, each by one task, so a
thousand million accounts take three passes, each a thousandth of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.operators.scans import group_rank

BLOCK_LEVELS = 10
SUM_TYPE = "decimal(32,12)"
NODE_COLUMNS = ["currency_id", "level", "position", "account_id", "owed", "hash"]


def sum_text(amount: Column) -> Column:
    """An amount of at least 0 with exactly twelve decimals."""
    whole = F.floor(amount)
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(((amount - whole) * 10**12).cast("bigint").cast("string"), 12, "0"))


def _sha(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", *parts).cast("binary"), 256)


def leaves(balances: DataFrame, account: DataFrame, currency: DataFrame) -> DataFrame:
    """The accounts of known currencies with what each is owed; a debt counts as 0, so that it hides no one's funds."""
    total = F.col("balance_amt") + F.col("frozen_balance_amt")
    owners = account.select("account_id", "wallet_no", "currency_id").join(
        F.broadcast(currency.select("currency_id")), "currency_id", "left_semi")
    owed = balances.select("account_id", F.greatest(total, F.lit(0)).cast(SUM_TYPE).alias("owed")).join(owners, "account_id")
    ranked = group_rank(owed, ["currency_id"], [F.col("account_id")], "_nth")
    text = _sha(F.col("account_id").cast("string"), F.coalesce("wallet_no", F.lit("")), sum_text(F.col("owed")))
    return ranked.select("currency_id", F.lit(0).alias("level"), (F.col("_nth") - 1).alias("position"), "account_id", "owed",
                         text.alias("hash"))


def _joined(left: Column, right: Column) -> Column:
    total = (left["owed"] + right["owed"]).cast(SUM_TYPE)
    return F.struct(total.alias("owed"), _sha(sum_text(total), left["hash"], right["hash"]).alias("hash"))


def _level_above(nodes: Column) -> Column:
    """Neighbours joined in twos; a last node without a partner moves up unchanged."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.when(2 * i + 1 < F.size(nodes), _joined(F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)))
                       .otherwise(F.get(nodes, 2 * i)))


def _levels_above(nodes: DataFrame, sizes: DataFrame, level: int) -> DataFrame:
    """The next BLOCK_LEVELS levels of every tree that isn't complete at ``level``."""
    block = F.floor(F.col("position") / (1 << BLOCK_LEVELS)).alias("block")
    gathered = nodes.groupBy("currency_id", block).agg(F.sort_array(F.collect_list(F.struct("position", "owed", "hash"))).alias("n"))
    bottom = F.transform("n", lambda x: F.struct(x["owed"].alias("owed"), x["hash"].alias("hash")))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(bottom),
                        lambda done, _: F.concat(done, F.array(_level_above(F.element_at(done, -1)))))
    rows = gathered.select("currency_id", "block", F.posexplode(steps).alias("up", "row")).filter("up > 0").select(
        "currency_id", "block", "up", F.posexplode("row").alias("place", "node"))
    start = F.col("block") * F.expr(f"shiftleft(1L, {BLOCK_LEVELS} - up)")
    return rows.join(F.broadcast(sizes), "currency_id").filter(F.col("accounts") > F.expr(f"shiftleft(1L, {level} + up - 1)")).select(
        "currency_id", (F.col("up") + level).alias("level"), (start + F.col("place")).alias("position"),
        F.lit(None).cast("bigint").alias("account_id"), "node.owed", "node.hash")


def build_trees(bottom: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """All nodes of the trees over ``bottom``; ``store`` writes a table under a name and reads it again."""
    parts = [store(bottom, "nodes_000")]
    sizes = parts[0].groupBy("currency_id").agg(F.count(F.lit(1)).alias("accounts"))
    most, level = sizes.agg(F.max("accounts")).first()[0] or 0, 0
    while most > 1 << level:
        top = parts[-1].filter(F.col("level") == level)
        level += BLOCK_LEVELS
        parts.append(store(_levels_above(top, sizes, level - BLOCK_LEVELS), f"nodes_{level:03}"))
    return reduce(DataFrame.unionByName, parts)


def published_roots(nodes: DataFrame, currency: DataFrame) -> DataFrame:
    """What the venue publishes: accounts, total and root hash of each currency."""
    heights = nodes.groupBy("currency_id").agg(F.count("account_id").alias("accounts"), F.max("level").alias("level"))
    # one row for each currency: it is sent to the nodes, which are not shuffled
    roots = nodes.drop("account_id").join(F.broadcast(heights), ["currency_id", "level"])
    return roots.join(F.broadcast(currency), "currency_id").select(
        "currency_cd", "accounts", F.col("owed").alias("owed_total"), F.col("hash").alias("root_hash"))


def account_proofs(nodes: DataFrame, accounts: DataFrame) -> DataFrame:
    """The nodes beside each account's path to its root, from the bottom up.

    Joining them in turn with the account's own hash, on the side given, ends in
    the published root. ``accounts`` holds the account_id of those who ask.
    """
    height = nodes.groupBy("currency_id").agg(F.max("level").alias("height"))
    asked = nodes.join(accounts.select("account_id").distinct(), "account_id").join(F.broadcast(height), "currency_id").filter("height > 0")
    beside = asked.select("account_id", "currency_id", "position", F.explode(F.expr("sequence(0, height - 1)")).alias("level")).select(
        "account_id", "currency_id", "level", F.expr("shiftright(position, level) ^ 1L").alias("position"))
    return beside.join(nodes.drop("account_id"), ["currency_id", "level", "position"]).select(
        "account_id", "level", F.when(F.col("position") % 2 == 0, "left").otherwise("right").alias("side"), "owed", "hash")
