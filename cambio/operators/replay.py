"""The whole ledger: statuses, transfers, admission and settlement, in phases.

A run applies one batch of facts on top of a previous state:

1. client status rows are merged into the status history;
2. transfers move balances;
3. the batch's orders are admitted against those balances;
4. the batch's trades settle against every counted order known so far.

``replay`` with no previous state replays the whole input; with the state of
an earlier run it applies a later batch without reading earlier facts again.
The counted orders and the admission decisions, which every later step and
report reuses, are cut from their lineage with a reliable checkpoint when the
session names a checkpoint folder, so the Python fold runs once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, zero
from cambio.operators.admission import balances_after_admission, decide_ready_orders, ready_orders, with_funds
from cambio.operators.counting import client_fees
from cambio.operators.history import (
    changed_client_versions, client_status_history, close_versions, merge_client_history, order_status_events)
from cambio.operators.ledger import apply_transfers, order_reserve
from cambio.operators.settlement import settle_trades
from cambio.session import cut_lineage

BALANCE_COLUMNS = ["account_id", "balance_amt", "frozen_balance_amt"]

# Columns of the counted-order snapshot that later batches settle against.
ORDER_COLUMNS = ["order_id", "client_id", "account_id", "order_type_code", "order_amt", "price_rate",
                 "order_dttm", "expiration_dttm", "order_currency_id", "account_currency_id",
                 "base_currency_id", "quote_currency_id", "fee_rate", "reserve_amt"]

DECIDED_COLUMNS = ["order_id", "account_id", "reserve_amt", "decision"]


@dataclass
class LedgerState:
    """Everything a later batch needs: balances, histories, orders and decisions."""

    balances: DataFrame          # account_id, balance_amt, frozen_balance_amt after settlement
    client_history: DataFrame    # client status versions
    orders: DataFrame            # counted orders (ORDER_COLUMNS)
    decided: DataFrame           # order_id, account_id, reserve_amt, decision
    decisions: DataFrame         # the same with the reason of a denial and the funds left
    order_events: DataFrame      # order status versions before closing
    postings: DataFrame          # settlement postings of this run
    admitted: DataFrame          # balances right after admission
    changes: LedgerState | None = None   # only what this batch added or changed

    @property
    def order_history(self) -> DataFrame:
        return close_versions(self.order_events)


def apply_postings(balances: DataFrame, postings: DataFrame) -> DataFrame:
    """Add summed posting deltas to balances (partial aggregate before the join)."""
    sums = postings.groupBy("account_id").agg(
        F.sum("balance_delta").alias("_db"), F.sum("frozen_delta").alias("_df"))
    return balances.join(sums, "account_id", "left").select(
        "account_id",
        (F.col("balance_amt") + F.coalesce(F.col("_db"), zero())).cast(BALANCE_TYPE).alias("balance_amt"),
        (F.col("frozen_balance_amt") + F.coalesce(F.col("_df"), zero())).cast(BALANCE_TYPE).alias(
            "frozen_balance_amt"))


def replay(account: DataFrame, fee_rate: DataFrame, client_status: DataFrame, transfers: DataFrame,
           orders: DataFrame, trades: DataFrame, previous: LedgerState | None = None,
           keep_postings: bool = False) -> LedgerState:
    """Apply one batch of facts in the ledger's phases, on top of ``previous`` if given.

    ``keep_postings`` stores the postings, for callers that need both them and the balances.
    """
    if previous is None:
        history = client_status_history(client_status)
        start = account.select(*BALANCE_COLUMNS)
    else:
        versions = changed_client_versions(previous.client_history, client_status)
        history = merge_client_history(previous.client_history, client_status)
        start = previous.balances
    after_transfers = apply_transfers(start, transfers)
    if previous is not None:
        orders = orders.join(previous.orders.select("order_id"), "order_id", "left_anti")
    # orders meet their accounts once, for the reserve and for the funds they are decided on
    reserved = order_reserve(orders, account, history, fee_rate).select(*ORDER_COLUMNS)
    ready = cut_lineage(ready_orders(reserved, account, after_transfers))
    reserved, decided = ready.select(*ORDER_COLUMNS), decide_ready_orders(ready)
    decisions = with_funds(decided)
    decided = decided.select(*DECIDED_COLUMNS)
    admitted = balances_after_admission(after_transfers, decided)
    known = reserved if previous is None else previous.orders.unionByName(reserved)
    fees = client_fees(history, fee_rate)
    settled_before = None if previous is None else previous.postings.select("transaction_id").distinct()
    batch_trades = trades if settled_before is None else trades.join(settled_before, "transaction_id", "left_anti")
    postings = settle_trades(batch_trades, known, account, fees)
    if keep_postings:
        postings = cut_lineage(postings)
    balances = apply_postings(admitted, postings)
    events = order_status_events(reserved, decided, batch_trades)
    state = LedgerState(balances=balances, client_history=history, orders=reserved, decided=decided, decisions=decisions,
                        order_events=events, postings=postings, admitted=admitted)
    if previous is None:
        return state
    state.order_events = _continued_events(previous.order_events, events, batch_trades, known)
    added = {name: getattr(previous, name).unionByName(getattr(state, name))
             for name in ("orders", "decided", "decisions", "order_events", "postings")}
    moved = balances.join(previous.balances, BALANCE_COLUMNS, "left_anti")
    return replace(state, **added, changes=replace(state, balances=moved, client_history=versions))


def _continued_events(old: DataFrame, new: DataFrame, batch_trades: DataFrame, known: DataFrame) -> DataFrame:
    """The versions that a later batch adds: COMPLETED versions of earlier orders continue their seq."""
    from cambio.operators.counting import named_in_trades

    last_seq = old.groupBy("order_id").agg(F.max("seq").alias("_last"))
    new_orders = new.filter(F.col("seq") <= 2)
    named = named_in_trades(batch_trades).join(known.select("order_id"), "order_id", "left_semi")
    earlier = named.join(last_seq, "order_id")
    from pyspark.sql import Window

    w = Window.partitionBy("order_id").orderBy("transaction_id")
    continued = earlier.select(
        "order_id", (F.row_number().over(w) + F.col("_last")).cast("int").alias("seq"),
        F.lit("COMPLETED").alias("order_status_code"), F.col("transaction_dttm").alias("valid_from"))
    fresh_completed = new.filter(F.col("seq") > 2).join(last_seq, "order_id", "left_anti")
    return new_orders.unionByName(fresh_completed).unionByName(continued)


def replay_ledger(account: DataFrame, fee_rate: DataFrame, client_status: DataFrame, transfers: DataFrame,
                  orders: DataFrame, trades: DataFrame) -> DataFrame:
    """account_id, balance_amt, frozen_balance_amt after the whole ledger."""
    return replay(account, fee_rate, client_status, transfers, orders, trades).balances


def currency_totals(balances: DataFrame, account: DataFrame, currency: DataFrame) -> DataFrame:
    """Accounts, total balance and total frozen funds per currency after the replay."""
    per = balances.join(account.select("account_id", "currency_id"), "account_id").groupBy("currency_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_amt").alias("_b"),
        F.sum("frozen_balance_amt").alias("_f"))
    cur = F.broadcast(currency.select("currency_id", "currency_cd"))
    return cur.join(per, "currency_id", "left").select(
        "currency_cd", F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce(F.col("_b"), F.lit(0)).cast("decimal(32,12)").alias("total_balance"),
        F.coalesce(F.col("_f"), F.lit(0)).cast("decimal(32,12)").alias("total_frozen"))


MONEY_FLOWS = ["opening", "deposits", "withdrawals", "credited", "released", "closing"]


def ledger_reconciliation(account: DataFrame, currency: DataFrame, net_transfers: DataFrame, postings: DataFrame,
                          balances: DataFrame) -> DataFrame:
    """Where each currency's money came from and went; accounts without a known currency share a NULL row.

    ``retained`` is what settlement released from frozen funds and credited to
    no account. Every flow is summed per account before the one join.
    """
    def flows(df: DataFrame, **given: Column) -> DataFrame:
        return df.select("account_id", *[given.get(c, zero()).cast("decimal(32,12)").alias(c) for c in MONEY_FLOWS])

    funds = F.col("balance_amt") + F.col("frozen_balance_amt")
    settled = postings.groupBy("account_id").agg(F.sum("balance_delta").alias("_in"), F.sum("frozen_delta").alias("_out"))
    per_account = flows(account, opening=funds).unionByName(
        flows(net_transfers, deposits=F.col("deposits"), withdrawals=F.col("withdrawals"))).unionByName(
        flows(settled, credited=F.col("_in"), released=-F.col("_out"))).unionByName(flows(balances, closing=funds))
    codes = currency.select("currency_id", "currency_cd")
    owners = account.select("account_id", "currency_id").join(F.broadcast(codes), "currency_id", "left")
    rows = per_account.join(owners, "account_id").select("currency_cd", *MONEY_FLOWS)
    unused = codes.select("currency_cd", *[zero().cast("decimal(32,12)").alias(c) for c in MONEY_FLOWS])
    totals = rows.unionByName(unused).groupBy("currency_cd").agg(
        *[F.sum(c).cast("decimal(32,12)").alias(c) for c in MONEY_FLOWS])
    return totals.withColumn("retained", (F.col("released") - F.col("credited")).cast("decimal(32,12)"))
