"""Order admission: decide orders one at a time against running balances.

An order is ACTIVE when its reserve is known, its client has an account in the
order currency (the receiving account), and the reserve is at most the current
balance of the tested account (receiving for a BUY, own for a SELL) and of the
own account. The reserve then moves from the own account's balance to its
frozen balance. Otherwise the order is DENIED and nothing moves, so a later,
smaller order can still pass. This is a fold, not a running sum.

Most orders need no fold. Balances only fall during admission, so an order is
surely denied if its reserve exceeds what the orders that surely passed before
it leave, and surely active if it fits even when every undecided order before
it passes as well. Both are running sums per account, which spread a busy
account over many tasks. Passes repeat that while they decide most of what is
open. Only undecided orders go on to the next pass, with the funds left to them;
what others froze goes along once, as a sum where no undecided order of the
account is near. The few orders left are folded by client in order_id order by a
grouped Arrow function that streams record batches; the fold fails if order ids
do not arrive increasing.
"""

from __future__ import annotations

import decimal
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, zero
from cambio.operators.counting import receiving_accounts
from cambio.operators.scans import id_bucket, prefix_scan
from cambio.session import cut_lineage, ship_library

DECISION_SCHEMA = (
    "order_id long, client_id long, account_id long, order_type_code string, "
    "reserve_amt decimal(22,12), decision string, reason string, "
    "own_balance_after decimal(22,12), own_frozen_after decimal(22,12)")

#: What a pass knows of an undecided order; funds are what the orders that passed before it leave.
OPEN_COLUMNS = ["order_id", "client_id", "account_id", "tested_account_id", "reserve_amt", "own_funds", "tested_funds"]
#: What is known of a decided order.
DECIDED_COLUMNS = ["order_id", "client_id", "account_id", "order_type_code", "reserve_amt", "receiving_account_id",
                   "tested_account_id", "own_balance0", "own_frozen0", "tested_balance0", "decision"]
_MOST_PASSES = 6


def _fold_client(key: tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide one client's undecided orders in order_id order.

    ``own_funds`` and ``tested_funds`` are the balances that sure reserves
    leave; what this fold freezes itself comes off them.
    """
    ctx = decimal.Context(prec=60)
    frozen: dict[int, decimal.Decimal] = defaultdict(decimal.Decimal)
    last_id = None
    for batch in batches:
        cols = [batch.column(name).to_pylist() for name in _FOLD_COLUMNS]
        ids, decisions = [], []
        for order_id, own, tested, reserve, own_funds, tested_funds in zip(*cols):
            if last_id is not None and order_id <= last_id:
                raise RuntimeError(f"orders of client {key} arrived out of order at {order_id}")
            last_id = order_id
            active = (ctx.add(reserve, frozen[tested]) <= tested_funds and ctx.add(reserve, frozen[own]) <= own_funds)
            if active:
                frozen[own] = ctx.add(frozen[own], reserve)
            ids.append(order_id)
            decisions.append("ACTIVE" if active else "DENIED")
        yield pa.RecordBatch.from_pydict({"order_id": ids, "decision": decisions}, schema=_FOLDED)


_FOLD_COLUMNS = [c for c in OPEN_COLUMNS if c != "client_id"]
_FOLDED = pa.schema([("order_id", pa.int64()), ("decision", pa.string())])


def _frozen_near(passed: DataFrame, undecided: DataFrame) -> DataFrame:
    """What passed orders froze on the accounts that undecided orders touch: account_id, order_id, reserve_amt.

    Orders in a range of ids that holds no undecided order of the account are summed up.
    """
    touched = undecided.select("order_id", F.explode(F.array("account_id", "tested_account_id")).alias("account_id"))
    near = touched.select("account_id", id_bucket("order_id").alias("_bucket"), F.lit(True).alias("_near")).distinct()
    kept = passed.join(touched.select("account_id").distinct(), "account_id", "left_semi").withColumn(
        "_bucket", id_bucket("order_id")).join(near, ["account_id", "_bucket"], "left")
    alone = F.when(F.col("_near"), F.col("order_id"))
    return kept.groupBy("account_id", "_bucket", alone.alias("_alone")).agg(
        F.min("order_id").alias("order_id"), F.sum("reserve_amt").cast(BALANCE_TYPE).alias("reserve_amt")).select(
        "account_id", "order_id", "reserve_amt")


def with_funds_left(undecided: DataFrame, passed: DataFrame | None) -> DataFrame:
    """Take what ``passed`` orders froze before each undecided order off its funds.

    Adds own_open and tested_open, the reserves of the undecided orders before it on either account.
    """
    own, tested = F.col("account_id"), F.col("tested_account_id")

    def row(account: Column, side: str, waiting: Column) -> Column:
        return F.struct(account.alias("_on"), F.lit(side).alias("_side"), zero().cast(BALANCE_TYPE).alias("_sure"),
                        waiting.cast(BALANCE_TYPE).alias("_open"))

    pays, looks = row(own, "own", F.col("reserve_amt")), row(tested, "tested", zero())
    rows = undecided.select(*OPEN_COLUMNS, F.inline(F.when(tested != own, F.array(pays, looks)).otherwise(F.array(pays))))
    if passed is not None:
        frozen = _frozen_near(passed, undecided).select(
            "order_id", F.col("account_id").alias("_on"), F.col("reserve_amt").alias("_sure"), zero().cast(BALANCE_TYPE).alias("_open"))
        rows = rows.unionByName(frozen, allowMissingColumns=True)
    scanned = prefix_scan(rows, ["_on"], "order_id", ["_sure", "_open"], ["_sure_before", "_open_before"], inclusive=False)
    scanned = scanned.filter(F.col("_side").isNotNull()).fillna(0, ["_sure_before", "_open_before"])
    on = lambda side, value: F.max(F.when(F.col("_side") == side, F.col(value)))
    sums = scanned.groupBy(*OPEN_COLUMNS).agg(
        *[on(side, f"_{what}_before").alias(f"{side}_{what}") for side in ("own", "tested") for what in ("sure", "open")])
    left = lambda side: (F.col(f"{side}_funds") - F.coalesce(f"{side}_sure", "own_sure")).cast(BALANCE_TYPE)
    return sums.select(*OPEN_COLUMNS[:5], left("own").alias("own_funds"), left("tested").alias("tested_funds"), "own_open",
                       F.coalesce("tested_open", "own_open").alias("tested_open"))


def decide_sure_orders(undecided: DataFrame, passed: DataFrame | None = None) -> DataFrame:
    """Decide the orders whose outcome no other undecided order can change; ``decision`` stays NULL for the rest."""
    need = F.col("reserve_amt")
    decided = F.when((need > F.col("own_funds")) | (need > F.col("tested_funds")), "DENIED").when(
        (need <= F.col("own_funds") - F.col("own_open")) & (need <= F.col("tested_funds") - F.col("tested_open")), "ACTIVE")
    return with_funds_left(undecided, passed).select(*OPEN_COLUMNS, decided.alias("decision"))


def decide_by_totals(undecided: DataFrame) -> DataFrame:
    """Decide the orders that fit even if every order on the accounts they touch passes; no order in time is needed.

    Accounts learn the totals of the accounts their client's orders look at first, so that orders are shuffled once.
    """
    totals = undecided.groupBy("account_id", "client_id").agg(F.sum("reserve_amt").alias("_total"))
    looked_at = undecided.filter(F.col("tested_account_id") != F.col("account_id")).select(
        F.col("client_id").alias("_client"), F.col("tested_account_id").alias("_on")).distinct()
    elsewhere = looked_at.join(totals.select(F.col("account_id").alias("_on"), F.col("_total").alias("_there")), "_on", "left")
    elsewhere = elsewhere.groupBy(F.col("_client").alias("client_id")).agg(F.collect_list(F.struct("_on", "_there")).alias("_elsewhere"))
    totals = totals.join(elsewhere, "client_id", "left").drop("client_id")
    there = F.get(F.filter("_elsewhere", lambda t: t["_on"] == F.col("tested_account_id")), F.lit(0))["_there"]
    tested = F.when(F.col("tested_account_id") != F.col("account_id"), F.coalesce(there, zero()) + F.col("reserve_amt"))
    fits = (F.col("_total") <= F.col("own_funds")) & (F.coalesce(tested, "_total") <= F.col("tested_funds"))
    return undecided.join(totals, "account_id").select(*undecided.columns, F.when(fits, "ACTIVE").alias("decision"))


def admission_input(reserved: DataFrame, account: DataFrame, balances: DataFrame,
                    own_funds_only: bool = False) -> DataFrame:
    """Counted orders with reserve, receiving and tested account and both opening balances.

    With ``own_funds_only`` a BUY, too, is tested on the account that pays.
    """
    funds = balances.select("account_id", F.col("balance_amt").alias("own_balance0"), F.col("frozen_balance_amt").alias("own_frozen0"))
    # a client has one receiving account per currency, so these lists are short and orders are shuffled once
    received = receiving_accounts(account).join(
        funds.select(F.col("account_id").alias("receiving_account_id"), "own_balance0"), "receiving_account_id", "left")
    received = received.groupBy("client_id").agg(
        F.collect_list(F.struct("currency_id", "receiving_account_id", "own_balance0")).alias("_received"))
    payers = account.select("account_id", "client_id").join(received, "client_id", "left").drop("client_id").join(
        funds, "account_id", "left")
    receiving = F.get(F.filter("_received", lambda r: r["currency_id"] == F.col("order_currency_id")), F.lit(0))
    o = reserved.join(payers, "account_id", "left").withColumn("_receiving", receiving)
    looks_there = F.lit(False) if own_funds_only else F.col("order_type_code") == "BUY"
    return o.withColumns({
        "receiving_account_id": F.col("_receiving.receiving_account_id"),
        "tested_account_id": F.when(looks_there, F.col("_receiving.receiving_account_id")).otherwise(F.col("account_id")),
        "tested_balance0": F.when(looks_there, F.col("_receiving.own_balance0")).otherwise(F.col("own_balance0")),
    }).drop("_received", "_receiving")


def ready_orders(reserved: DataFrame, account: DataFrame, balances: DataFrame, own_funds_only: bool = False) -> DataFrame:
    """``admission_input`` with ``decision``: DENIED where the opening funds don't suffice, NULL where other orders matter."""
    need = F.col("reserve_amt")
    hopeless = (need.isNull() | F.col("receiving_account_id").isNull() | F.col("tested_balance0").isNull()
                | (need > F.col("tested_balance0")) | (need > F.col("own_balance0")))
    return admission_input(reserved, account, balances, own_funds_only).withColumn("decision", F.when(hopeless, "DENIED"))


def decide_orders(reserved: DataFrame, account: DataFrame, balances: DataFrame, partitions: int | None = None,
                  own_funds_only: bool = False, fold_rows: int = 100_000) -> DataFrame:
    """Counted orders with their decision, the accounts they touch and the funds these opened with.

    ``reserved`` comes from order_reserve; ``balances`` are the balances to
    start from (after transfers).
    """
    ready = ready_orders(reserved, account, balances, own_funds_only).select(*DECIDED_COLUMNS)
    return decide_ready_orders(cut_lineage(ready), partitions, fold_rows)


def decide_ready_orders(ready: DataFrame, partitions: int | None = None, fold_rows: int = 100_000) -> DataFrame:
    """Decide stored ``ready_orders``; the result is stored as well.

    Once no client has more than ``fold_rows`` open orders, they are folded, since another pass would cost more.
    Orders that totals decide are written once and not joined again.
    """
    spark = ready.sparkSession
    ship_library(spark)
    ready = ready.select(*DECIDED_COLUMNS)
    funds = {"own_balance0": "own_funds", "tested_balance0": "tested_funds"}
    first = cut_lineage(decide_by_totals(ready.filter(F.col("decision").isNull()).drop("decision").withColumnsRenamed(funds)))
    done, decisions, before = first.select(*OPEN_COLUMNS, "decision"), [], None
    for _ in range(_MOST_PASSES):
        rest, passed = done.filter(F.col("decision").isNull()).drop("decision"), done.filter(F.col("decision") == "ACTIVE")
        waiting = rest.groupBy("client_id").count().agg(F.max("count")).first()[0] or 0
        if waiting <= fold_rows or (before and 2 * waiting > before):
            break
        done, before = cut_lineage(decide_sure_orders(rest, passed)), waiting
        decisions.append(done.filter(F.col("decision").isNotNull()).select("order_id", "decision"))
    else:
        rest, passed = done.filter(F.col("decision").isNull()).drop("decision"), done.filter(F.col("decision") == "ACTIVE")
    if waiting:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        decisions.append(with_funds_left(rest, passed).select(*OPEN_COLUMNS).repartition(n, "client_id").sortWithinPartitions(
            "client_id", "order_id").groupBy("client_id").applyInArrow(_fold_client, "order_id long, decision string"))
    first = first.withColumnsRenamed({new: old for old, new in funds.items()})
    sure = ready.filter(F.col("decision").isNotNull()).unionByName(first.filter(F.col("decision").isNotNull()))
    if not decisions:
        return sure
    late = first.filter(F.col("decision").isNull()).drop("decision").join(reduce(DataFrame.unionByName, decisions), "order_id", "left")
    return sure.unionByName(cut_lineage(late))


def admit_orders(reserved: DataFrame, account: DataFrame, balances: DataFrame,
                 partitions: int | None = None, own_funds_only: bool = False) -> DataFrame:
    """One decision row per counted order, with the funds it leaves (see DECISION_SCHEMA)."""
    return with_funds(decide_orders(reserved, account, balances, partitions, own_funds_only))


def with_funds(decided: DataFrame) -> DataFrame:
    """Add to decided orders the reason of a denial and the own account's funds after each.

    One running sum of what passed orders froze; only orders denied for want of funds also look at the tested account.
    """
    need, active = F.col("reserve_amt"), F.col("decision") == "ACTIVE"
    own, tested = F.col("account_id"), F.col("tested_account_id")
    paid = F.when(active, need).otherwise(zero()).cast(BALANCE_TYPE)
    unsure = ~active & (need <= F.col("tested_balance0")) & (tested != own) & F.col("receiving_account_id").isNotNull()
    row = lambda account, amount, looks: F.struct(account.alias("_on"), amount.alias("_paid"), F.lit(looks).alias("_looks"))
    rows = decided.select("*", F.inline(F.when(unsure, F.array(
        row(own, paid, False), row(tested, zero().cast(BALANCE_TYPE), True))).otherwise(F.array(row(own, paid, False)))))
    scanned = prefix_scan(rows, ["_on"], "order_id", "_paid", "_before", inclusive=False).fillna(0, ["_before"])
    looked = scanned.filter("_looks").select("order_id", F.col("_before").alias("_tested"))
    left = F.col("tested_balance0") - F.coalesce("_tested", F.when(tested == own, F.col("_before")).otherwise(zero()))
    reason = F.when(active, None).when(need.isNull(), "no_status").when(
        F.col("receiving_account_id").isNull(), "no_receiving_account").when(
        F.col("tested_balance0").isNull() | (need > left), "insufficient").otherwise("overdraft")
    moved = F.col("_before") + paid
    payments, asks = scanned.filter("NOT _looks"), F.coalesce(unsure, F.lit(False))
    payments = payments.filter(asks).join(looked, "order_id", "left").unionByName(
        payments.filter(~asks), allowMissingColumns=True)
    return payments.select(
        "order_id", "client_id", "account_id", "order_type_code", need.cast(BALANCE_TYPE).alias("reserve_amt"),
        "decision", reason.alias("reason"), (F.col("own_balance0") - moved).cast(BALANCE_TYPE).alias("own_balance_after"),
        (F.col("own_frozen0") + moved).cast(BALANCE_TYPE).alias("own_frozen_after"))


def balances_after_admission(balances: DataFrame, decisions: DataFrame) -> DataFrame:
    """Move every ACTIVE reserve from its own account's balance to its frozen balance."""
    frozen = decisions.filter(F.col("decision") == "ACTIVE").groupBy("account_id").agg(
        F.sum("reserve_amt").alias("_reserved"))
    moved = F.coalesce(F.col("_reserved"), zero())
    return balances.join(frozen, "account_id", "left").select(
        "account_id",
        (F.col("balance_amt") - moved).cast(BALANCE_TYPE).alias("balance_amt"),
        (F.col("frozen_balance_amt") + moved).cast(BALANCE_TYPE).alias("frozen_balance_amt"))


def compare_funds_checks(decisions: DataFrame, own_decisions: DataFrame) -> DataFrame:
    """Each order's decision under the venue's check beside the one that tests only the paying account.

    ``balance_after`` and ``frozen_after`` are the paying account's funds in the second run.
    """
    venue = decisions.select("order_id", F.col("decision").alias("source_decision"))
    own = own_decisions.select(
        "order_id", "order_type_code", "reserve_amt", F.col("decision").alias("own_decision"),
        F.col("own_balance_after").alias("balance_after"), F.col("own_frozen_after").alias("frozen_after"))
    return venue.join(own, "order_id").select(
        "order_id", "order_type_code", "reserve_amt", "source_decision", "own_decision", "balance_after",
        "frozen_after")


def denied_orders(decisions: DataFrame) -> DataFrame:
    """order_id, client_id, order_type_code and the first reason that applied."""
    return decisions.filter(F.col("decision") == "DENIED").select(
        "order_id", "client_id", "order_type_code", "reason")
