"""What clients gained on their sales, oldest purchases sold first.

A client's purchases of a coin lie end to end on an axis of bought amounts, and
each sale uses up the next stretch of it. Running sums give the stretch, and the
cost of everything up to either end of it gives the cost of the sale, so no sale
is joined with the purchases that it uses. All running sums are spread over
tasks, however many trades one client has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import AMOUNT_TYPE, to_balance
from cambio.operators.scans import group_rank, prefix_scan

HOLDING = ["client_id", "base_cd", "quote_cd"]
_AMOUNTS, _COSTS = "decimal(26,12)", "decimal(37,24)"


def _used_stretches(trades: DataFrame) -> DataFrame:
    """Trades in order with ``_from`` and ``_to`` on the axis, and for purchases the cost of all earlier ones."""
    buy = F.col("order_type_code") == "BUY"
    amount = lambda holds: F.when(holds, F.col("order_amt")).otherwise(0).cast(_AMOUNTS)
    ranked = group_rank(trades, HOLDING, [F.col("transaction_dttm"), F.col("transaction_id"), F.col("order_type_code"),
                                          F.col("side")], "_nth")
    sums = prefix_scan(
        ranked.withColumns({"_buy": amount(buy), "_sale": amount(~buy),
                            "_cost": F.when(buy, F.col("order_amt") * F.col("price_rate")).otherwise(0).cast(_COSTS)}),
        HOLDING, "_nth", ["_buy", "_sale", "_cost"], ["_bought", "_sold", "_spent"])
    # sales beyond the purchases so far stay uncovered: the largest excess up to now is what was never covered
    excess = sums.withColumn("_excess", (F.col("_sold") - F.col("_bought")).cast(_AMOUNTS))
    known = prefix_scan(excess, HOLDING, "_nth", "_excess", "_earlier", how="max", inclusive=False)
    none = F.lit(0).cast(_AMOUNTS)
    start = F.when(buy, F.col("_bought") - F.col("_buy")).otherwise(
        F.col("_sold") - F.col("_sale") - F.greatest(none, "_earlier"))
    end = F.when(buy, F.col("_bought")).otherwise(F.col("_sold") - F.greatest(none, "_earlier", "_excess"))
    return known.select(*trades.columns, start.cast(_AMOUNTS).alias("_from"), end.cast(_AMOUNTS).alias("_to"),
                        (F.col("_spent") - F.col("_cost")).cast(_COSTS).alias("_before"))


def realised_gains(trades: DataFrame) -> DataFrame:
    """One row per sale of ``trades`` (as ``client_trades`` gives them): covered amount, proceeds, cost and gain.

    Amounts that earlier purchases don't cover earn and cost nothing. Trades
    without a client, pair or positive amount, or neither BUY nor SELL, are left out.
    """
    known = trades.dropna(subset=HOLDING).filter((F.col("order_amt") > 0) & F.col("order_type_code").isin("BUY", "SELL"))
    used = _used_stretches(known.select("transaction_id", "side", *HOLDING, "order_type_code", "order_amt", "price_rate",
                                        "transaction_dttm"))
    sale = F.col("order_type_code") == "SELL"
    # a purchase marks where it starts, a sale asks for the cost up to both of its ends
    places = used.withColumn("_end", F.explode(F.when(sale, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0))))).withColumns({
        "_at": F.when(F.col("_end") == 2, F.col("_to")).otherwise(F.col("_from")),
        "_lot": F.when(~sale, F.struct(F.col("_from").alias("at"), F.col("_before").alias("cost"), F.col("price_rate").alias("price")))})
    ranked = group_rank(places, HOLDING, [F.col(c) for c in ("_at", "_end", "transaction_id", "side")], "_place")
    found = prefix_scan(ranked, HOLDING, "_place", "_lot", "_last", how="max").filter(sale)
    part = (F.col("_at") - F.col("_last.at")).cast(AMOUNT_TYPE) * F.col("_last.price")
    upto = F.coalesce(F.col("_last.cost") + part.cast(_COSTS), F.lit(0)).cast(_COSTS)
    sales = found.groupBy("transaction_id", "side", *HOLDING, F.col("order_amt").alias("sold_amt"), "price_rate",
                          (F.col("_to") - F.col("_from")).cast(AMOUNT_TYPE).alias("covered_amt")).agg(
        F.sum(F.when(F.col("_end") == 2, upto).otherwise(-upto)).alias("_cost"))
    proceeds, cost = to_balance(F.col("covered_amt") * F.col("price_rate")), to_balance(F.col("_cost"))
    return sales.select("transaction_id", "side", *HOLDING, "sold_amt", "covered_amt", proceeds.alias("proceeds"),
                        cost.alias("cost"), (proceeds - cost).cast("decimal(22,12)").alias("gain"))
