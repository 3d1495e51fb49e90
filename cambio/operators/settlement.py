"""Settlement of recorded trades, and reports on them.

order_a is the buyer and order_b the seller; sides are not checked. Each side
settles at its own price. A trade yields four postings:

- buyer_release, buyer's own account: frozen -= r12(r12(buy_amt x f_buyer) x buy_price)
- buyer_credit, buyer's receiving account: balance += buy_amt
- seller_release, seller's own account: frozen -= r12(sell_amt x f_seller)
- seller_credit, seller's receiving account: balance += r12(sell_amt x sell_price)

Fees and spread are credited to no account. The buyer's release rounds before
multiplying by the price while the reserve rounds after, so frozen funds may
not return to zero; frozen_residue reports that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, zero, round12
from cambio.operators.counting import (
    distinct_trades, named_in_trades, receiving_accounts, with_pair)

POSTING_COLUMNS = ["transaction_id", "kind", "account_id", "balance_delta", "frozen_delta"]


def _side(orders: DataFrame, prefix: str, id_col: str) -> DataFrame:
    cols = ["order_id", "client_id", "account_id", "order_type_code", "order_amt", "price_rate",
            "order_dttm", "order_currency_id", "account_currency_id", "base_currency_id", "quote_currency_id"]
    return orders.select(*[F.col(c).alias(f"{prefix}_{c}") for c in cols]).withColumnRenamed(
        f"{prefix}_order_id", id_col)


def trade_sides(trades: DataFrame, counted: DataFrame) -> DataFrame:
    """Distinct trades whose two ids name counted orders, with both orders' columns (b_*, s_*)."""
    t = distinct_trades(trades).filter(F.col("order_a_id").isNotNull() & F.col("order_b_id").isNotNull())
    return t.join(_side(counted, "b", "order_a_id"), "order_a_id").join(
        _side(counted, "s", "order_b_id"), "order_b_id")


def _with_settlement_inputs(sides: DataFrame, account: DataFrame, fees: DataFrame) -> DataFrame:
    recv = receiving_accounts(account)
    f = fees.select("client_id", "f")
    out = sides
    for p in ("b", "s"):
        out = out.join(
            recv.select(F.col("client_id").alias(f"{p}_client_id"), F.col("currency_id").alias(f"{p}_order_currency_id"),
                        F.col("receiving_account_id").alias(f"{p}_recv")),
            [f"{p}_client_id", f"{p}_order_currency_id"], "left")
        out = out.join(f.select(F.col("client_id").alias(f"{p}_client_id"), F.col("f").alias(f"{p}_f")),
                       f"{p}_client_id", "left")
    return out


def settle_trades(trades: DataFrame, counted: DataFrame, account: DataFrame, fees: DataFrame) -> DataFrame:
    """Postings of every trade of two counted orders; a posting without its account or f is left out.

    ``counted`` are counted orders with client and currencies (order_reserve);
    ``fees`` the fee factor f of each client's open version.
    """
    s = _with_settlement_inputs(trade_sides(trades, counted), account, fees)
    buyer_release = -round12(round12(F.col("b_order_amt") * F.col("b_f")) * F.col("b_price_rate"))
    seller_release = -round12(F.col("s_order_amt") * F.col("s_f"))
    seller_credit = round12(F.col("s_order_amt") * F.col("s_price_rate"))

    def posting(kind: str, acct: str, bal, frozen) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(acct).alias("account_id"),
                        bal.cast(BALANCE_TYPE).alias("balance_delta"), frozen.cast(BALANCE_TYPE).alias("frozen_delta"))

    postings = F.array(
        posting("buyer_release", "b_account_id", zero(), buyer_release),
        posting("buyer_credit", "b_recv", F.col("b_order_amt"), zero()),
        posting("seller_release", "s_account_id", zero(), seller_release),
        posting("seller_credit", "s_recv", seller_credit, zero()))
    out = s.select("transaction_id", F.inline(postings))
    return out.filter(F.col("account_id").isNotNull() & F.col("balance_delta").isNotNull()
                      & F.col("frozen_delta").isNotNull()).select(*POSTING_COLUMNS)


def settlement_violations(trades: DataFrame, counted: DataFrame, decisions: DataFrame,
                          account: DataFrame, fees: DataFrame) -> DataFrame:
    """(transaction_id, rule) for every rule a recorded trade breaks."""
    t = distinct_trades(trades)
    ids = counted.select("order_id")
    known = t.join(ids.withColumnRenamed("order_id", "order_a_id"), "order_a_id", "left_semi").join(
        ids.withColumnRenamed("order_id", "order_b_id"), "order_b_id", "left_semi")
    missing = t.join(known.select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", F.lit("missing_order").alias("rule"))

    s = _with_settlement_inputs(trade_sides(trades, counted), account, fees)
    dec = decisions.select("order_id", "decision")
    s = s.join(dec.select(F.col("order_id").alias("order_a_id"), F.col("decision").alias("b_decision")),
               "order_a_id", "left").join(
        dec.select(F.col("order_id").alias("order_b_id"), F.col("decision").alias("s_decision")),
        "order_b_id", "left")
    first = named_in_trades(trades).groupBy("order_id").agg(F.min("transaction_id").alias("first_tx"))
    s = s.join(first.select(F.col("order_id").alias("order_a_id"), F.col("first_tx").alias("b_first")),
               "order_a_id", "left").join(
        first.select(F.col("order_id").alias("order_b_id"), F.col("first_tx").alias("s_first")),
        "order_b_id", "left")
    rules = [
        ("wrong_side", (F.col("b_order_type_code") != "BUY") | (F.col("s_order_type_code") != "SELL")),
        ("pair_mismatch", ~F.col("b_base_currency_id").eqNullSafe(F.col("s_base_currency_id"))
         | ~F.col("b_quote_currency_id").eqNullSafe(F.col("s_quote_currency_id"))),
        ("amount_mismatch", F.col("b_order_amt") != F.col("s_order_amt")),
        ("price_not_crossing", F.col("b_price_rate") < F.col("s_price_rate")),
        ("not_active", (F.col("b_decision") == "DENIED") | (F.col("s_decision") == "DENIED")),
        ("traded_twice", (F.col("b_first") < F.col("transaction_id")) | (F.col("s_first") < F.col("transaction_id"))),
        ("time_before_order", (F.col("transaction_dttm") < F.col("b_order_dttm"))
         | (F.col("transaction_dttm") < F.col("s_order_dttm"))),
        ("no_receiving_account", F.col("b_recv").isNull() | F.col("s_recv").isNull()),
        ("no_fee_tier", F.col("b_f").isNull() | F.col("s_f").isNull()),
    ]
    flagged = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    broken = s.select("transaction_id", F.explode(flagged).alias("rule"))
    return missing.unionByName(broken)


def frozen_residue(decisions: DataFrame, postings: DataFrame, trades: DataFrame) -> DataFrame:
    """ACTIVE orders whose settled releases differ from their reserve."""
    t = distinct_trades(trades).select("transaction_id", "order_a_id", "order_b_id")
    p = postings.join(t, "transaction_id")
    order_id = F.when(F.col("kind").startswith("buyer"), F.col("order_a_id")).otherwise(F.col("order_b_id"))
    release = F.when(F.col("kind").isin("buyer_release", "seller_release"), F.col("frozen_delta"))
    per_order = p.select(order_id.alias("order_id"), release.alias("_rel")).groupBy("order_id").agg(
        F.coalesce(-F.sum("_rel"), zero()).alias("released_amt"))
    active = decisions.filter(F.col("decision") == "ACTIVE").select("order_id", "account_id", "reserve_amt")
    out = active.join(per_order, "order_id").select(
        "order_id", "account_id", "reserve_amt", F.col("released_amt").cast(BALANCE_TYPE).alias("released_amt"),
        (F.col("reserve_amt") - F.col("released_amt")).cast(BALANCE_TYPE).alias("residue"))
    return out.filter(F.col("residue") != 0)


def _order_clients(orders: DataFrame, account: DataFrame) -> DataFrame:
    acc = account.select("account_id", "client_id", F.col("currency_id").alias("account_currency_id"))
    return with_pair(orders.dropDuplicates(["order_id"]).join(acc, "account_id", "left"))


def trade_side_rows(trades: DataFrame, orders: DataFrame, account: DataFrame) -> DataFrame:
    """One row per trade and side ('buy' = order_a_id, 'sell' = order_b_id) whose order exists."""
    t = distinct_trades(trades)
    sides = t.select("transaction_id", "transaction_dttm", F.inline(F.array(
        F.struct(F.lit("buy").alias("side"), F.col("order_a_id").alias("order_id")),
        F.struct(F.lit("sell").alias("side"), F.col("order_b_id").alias("order_id")))))
    return sides.join(_order_clients(orders, account), "order_id")


def self_trades(trades: DataFrame, orders: DataFrame, account: DataFrame) -> DataFrame:
    """Trades whose two existing orders belong to the same non-NULL client."""
    oc = _order_clients(orders, account).select("order_id", "client_id")
    t = distinct_trades(trades)
    j = t.join(oc.select(F.col("order_id").alias("order_a_id"), F.col("client_id").alias("a_client")), "order_a_id") \
         .join(oc.select(F.col("order_id").alias("order_b_id"), F.col("client_id").alias("b_client")), "order_b_id")
    return j.filter(F.col("a_client") == F.col("b_client")).select(
        "transaction_id", F.col("a_client").alias("client_id"), "order_a_id", "order_b_id", "transaction_dttm")


def versions_in_force(events: DataFrame, history: DataFrame, client_col: str = "client_id",
                      ts_col: str = "transaction_dttm") -> DataFrame:
    """Add the client's status version in force at ``ts_col`` (highest client_status_id if several).

    Rows of ``events`` must be distinct. A client holds few versions, so this
    interval join (equi-join on the client, range test on time) stays small
    per event; the choice among overlapping versions is one aggregate.
    """
    h = history.select(F.col("client_id").alias("_h_client"), F.col("client_status_id").alias("_h_id"),
                       F.col("status_code").alias("_h_status"), F.col("valid_from").alias("_h_from"),
                       F.col("valid_to").alias("_h_to"))
    cond = ((F.col(client_col) == F.col("_h_client")) & (F.col("_h_from") <= F.col(ts_col))
            & (F.col("_h_to").isNull() | (F.col(ts_col) < F.col("_h_to"))))
    j = events.join(h, cond, "left")
    best = j.groupBy(*events.columns).agg(F.max_by(F.struct("_h_id", "_h_status"), "_h_id").alias("_v"))
    return best.select(*events.columns, F.col("_v._h_id").alias("client_status_id"),
                       F.col("_v._h_status").alias("status_code"))


def trade_fee_tiers(trades: DataFrame, orders: DataFrame, account: DataFrame, history: DataFrame,
                    fee_rate: DataFrame) -> DataFrame:
    """Fee tier in force for each side of each trade at its time."""
    sides = trade_side_rows(trades, orders, account).select(
        "transaction_id", "side", "client_id", "transaction_dttm")
    v = versions_in_force(sides, history)
    fees = F.broadcast(fee_rate.select("status_code", "fee_rate"))
    # The tier is reported as stored; its rate is NULL when the tier is unknown.
    return v.join(fees, "status_code", "left").select("transaction_id", "side", "client_id", "status_code", "fee_rate")
