"""The open order book and order matching.

The book is the counted orders whose last status version is ACTIVE. Orders meet
within a (base, quote, order_amt) group: bids rank by price descending, asks by
price ascending, both then by time and id, and the k-th bid trades with the
k-th ask while the bid price is at or above the ask price. Because bids only
fall and asks only rise with k, "while they cross" equals "where they cross".

With a round limit the ranking is a row_number window with a rank filter,
which Spark cuts per task before the shuffle, so each group sends at most
``max_rounds`` rows per side. Without a limit the ranks come from the
range-partitioned group_rank, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.operators.history import last_status
from cambio.operators.scans import group_rank, prefix_scan

GROUP = ["base_currency_id", "quote_currency_id", "order_amt"]
TRADE_DELAY = "INTERVAL 3 SECONDS"
#: Asks in each block that ``crossing_order_pairs`` pairs with bids.
BLOCK_ASKS = 1000

BOOK_COLUMNS = ["order_id", "client_id", "account_id", "order_type_code", "order_amt", "price_rate",
                "order_dttm", "expiration_dttm", "order_currency_id", "account_currency_id",
                "base_currency_id", "quote_currency_id", "reserve_amt"]


def open_book(reserved: DataFrame, history: DataFrame) -> DataFrame:
    """Counted orders whose last status version is ACTIVE; the versions in ``history`` need not be closed."""
    active = last_status(history).filter(F.col("order_status_code") == "ACTIVE").select("order_id")
    return reserved.join(active, "order_id", "left_semi").select(*BOOK_COLUMNS)


def top_of_book(book: DataFrame, currency: DataFrame) -> DataFrame:
    """Best bid, best ask and order counts per (base, quote); crossed when bid >= ask."""
    buy = F.col("order_type_code") == "BUY"
    sell = F.col("order_type_code") == "SELL"
    agg = book.groupBy("base_currency_id", "quote_currency_id").agg(
        F.max(F.when(buy, F.col("price_rate"))).alias("best_bid"),
        F.min(F.when(sell, F.col("price_rate"))).alias("best_ask"),
        F.count(F.when(buy, 1)).alias("bids"), F.count(F.when(sell, 1)).alias("asks"))
    cur = F.broadcast(currency.select("currency_id", "currency_cd"))
    base = cur.select(F.col("currency_id").alias("base_currency_id"), F.col("currency_cd").alias("base_cd"))
    quote = cur.select(F.col("currency_id").alias("quote_currency_id"), F.col("currency_cd").alias("quote_cd"))
    return agg.join(base, "base_currency_id").join(quote, "quote_currency_id").select(
        "base_cd", "quote_cd", "best_bid", "best_ask", "bids", "asks",
        (F.col("best_bid") >= F.col("best_ask")).alias("crossed"))


def _sides(book: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = [*GROUP, "order_id", "price_rate", "order_dttm"]
    bids = book.filter(F.col("order_type_code") == "BUY").select(*cols)
    asks = book.filter(F.col("order_type_code") == "SELL").select(*cols)
    return bids, asks


def crossing_order_pairs(book: DataFrame) -> DataFrame:
    """Every (bid, ask) of one group with bid price at or above ask price.

    The asks of a group are numbered by price and cut into blocks. A bid that k
    asks don't exceed trades with the first k: with all of each full block, and
    with part of the last. So the work grows with the result, which is the
    feature and can exceed the book, and a busy group is spread over its blocks.
    """
    ask = F.col("order_type_code") == "SELL"
    orders = book.dropna(subset=GROUP).filter(F.col("order_type_code").isin("BUY", "SELL")).select(
        *GROUP, "order_id", "price_rate", ask.cast("bigint").alias("_ask"))
    ranked = group_rank(orders, GROUP, [F.col("price_rate"), F.col("_ask").desc(), F.col("order_id")], "_nth")
    counted = prefix_scan(ranked, GROUP, "_nth", "_ask", "_asks")
    last_block = F.floor((F.col("_asks") - 1) / BLOCK_ASKS)
    b = counted.filter("_ask = 0 AND _asks > 0").select(
        *GROUP, F.col("order_id").alias("buy_order_id"), F.col("price_rate").alias("buy_price"), F.col("_asks").alias("_met"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_block"))
    a = counted.filter("_ask = 1").select(
        *GROUP, F.col("order_id").alias("sell_order_id"), F.col("price_rate").alias("sell_price"), "_asks", last_block.alias("_block"))
    return b.join(a, [*GROUP, "_block"]).filter("_asks <= _met").select(
        "buy_order_id", "sell_order_id", "order_amt", "buy_price", "sell_price")


def match_orders(book: DataFrame, max_rounds: int | None = 10) -> DataFrame:
    """Proposed trades: k-th bid against k-th ask per group while they cross."""
    bids, asks = _sides(book)
    bid_order = [F.col("price_rate").desc(), F.col("order_dttm").asc(), F.col("order_id").asc()]
    ask_order = [F.col("price_rate").asc(), F.col("order_dttm").asc(), F.col("order_id").asc()]
    if max_rounds is not None:
        bw = Window.partitionBy(*GROUP).orderBy(*bid_order)
        aw = Window.partitionBy(*GROUP).orderBy(*ask_order)
        bids = bids.withColumn("k", F.row_number().over(bw)).filter(F.col("k") <= max_rounds)
        asks = asks.withColumn("k", F.row_number().over(aw)).filter(F.col("k") <= max_rounds)
    else:
        bids = group_rank(bids, GROUP, bid_order, "k")
        asks = group_rank(asks, GROUP, ask_order, "k")
    b = bids.select(*GROUP, "k", F.col("order_id").alias("order_a_id"), F.col("price_rate").alias("buy_price"),
                    F.col("order_dttm").alias("buy_dttm"))
    a = asks.select(*GROUP, "k", F.col("order_id").alias("order_b_id"), F.col("price_rate").alias("sell_price"),
                    F.col("order_dttm").alias("sell_dttm"))
    trades = b.join(a, [*GROUP, "k"]).filter(F.col("buy_price") >= F.col("sell_price"))
    return trades.select(
        "order_a_id", "order_b_id", F.col("k").cast("int").alias("round"), "buy_price", "sell_price",
        "base_currency_id", "quote_currency_id",
        (F.greatest("buy_dttm", "sell_dttm") + F.expr(TRADE_DELAY)).alias("transaction_dttm"))
