"""The best prices open at any moment, and trades that passed a better price over.

An order is open for a stretch of time. Each stretch is cut into blocks whose
lengths are powers of two seconds, at most two of each length, and only the best
prices of each block are kept. A moment lies in one block of each length, so a
trade meets a few dozen prices instead of all the orders open at its time, and
both steps are plain aggregations and joins on (group, block).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.operators.matching import GROUP


def _block(length: int, number: Column) -> Column:
    return F.struct(F.lit(length).alias("length"), number.cast("bigint").alias("number"))


def covering_blocks(start: Column, end: Column, lengths: int) -> Column:
    """The fewest blocks that make up the seconds from ``start`` to before ``end``; none if there are no seconds."""
    blocks = []
    for k in range(lengths + 1):
        first, after = F.shiftright(start + F.lit((1 << k) - 1), k), F.shiftright(end, k)
        blocks += [F.when((first < after) & (first % 2 == 1), _block(k, first)),
                   F.when((first < after) & (after % 2 == 1), _block(k, after - 1))]
    return F.filter(F.array(*blocks), lambda b: b.isNotNull())


def blocks_around(second: Column, lengths: int) -> Column:
    return F.array(*[_block(k, F.shiftright(second, k)) for k in range(lengths + 1)])


def checked_trades(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Trades of a counted BUY with a counted SELL of the same pair and amount, once per id."""
    def side(code: str, key: str, price: str) -> DataFrame:
        return orders.filter(F.col("order_type_code") == code).select(
            F.col("order_id").alias(key), *GROUP, F.col("price_rate").alias(price))

    return trades.dropDuplicates(["transaction_id"]).join(side("BUY", "order_a_id", "buy_price"), "order_a_id").join(
        side("SELL", "order_b_id", "sell_price"), ["order_b_id", *GROUP])


def _block_id(block: Column) -> Column:
    """A block as one number, which is shuffled more cheaply than a struct."""
    return (block["number"] * 64 + block["length"]).alias("block")


def price_priority_audit(trades: DataFrame, orders: DataFrame, active: DataFrame) -> DataFrame:
    """For each trade the best bid and ask open at its time among orders of its pair and amount.

    An order is open while its version in ``active`` (see active_versions) holds; times are
    whole seconds. ``passed_over`` tells whether a better price than the trade's
    own was open on either side.
    """
    first, last = trades.agg(F.min("transaction_dttm"), F.max("transaction_dttm")).first()
    first, last = first or datetime(1970, 1, 1), last or datetime(1970, 1, 1)
    lengths = int((last - first).total_seconds()).bit_length()
    second = lambda time: F.timestamp_diff("SECOND", F.lit(first).cast("timestamp_ntz"), F.col(time).cast("timestamp_ntz"))

    whole = F.lit(1 << lengths)
    stretches = active.dropna(subset=GROUP).select(
        *GROUP, "order_type_code", "price_rate", F.greatest(F.lit(0), second("valid_from")).alias("start"),
        F.least(whole, F.coalesce(second("valid_to"), whole)).alias("end")).filter("start < end")
    buy = F.col("order_type_code") == "BUY"
    best = stretches.select(
        *GROUP, "order_type_code", "price_rate", F.explode(covering_blocks(F.col("start"), F.col("end"), lengths)).alias("block")
    ).withColumn("block", _block_id(F.col("block"))).groupBy(*GROUP, "block").agg(F.max(F.when(buy, F.col("price_rate"))).alias("bid"),
                                   F.min(F.when(~buy, F.col("price_rate"))).alias("ask"))
    own = ["transaction_id", "buy_price", "sell_price"]
    moments = checked_trades(trades, orders).select(
        *own, *GROUP, F.explode(blocks_around(second("transaction_dttm"), lengths)).alias("block")).withColumn("block", _block_id(F.col("block")))
    met = moments.join(best, [*GROUP, "block"], "left").groupBy(*own).agg(
        F.max("bid").alias("best_bid"), F.min("ask").alias("best_ask"))
    better = (F.col("best_bid") > F.col("buy_price")) | (F.col("best_ask") < F.col("sell_price"))
    return met.withColumn("passed_over", F.coalesce(better, F.lit(False)))
