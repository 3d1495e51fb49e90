"""Price priority against a look at all open orders, and proofs of liabilities checked as a client would."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cambio.operators import liabilities
from cambio.operators.price_priority import covering_blocks
from cambio.plans import jobs, queries as q
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def test_blocks_cover_a_stretch_once(spark):
    pairs = [(a, b) for a in range(17) for b in range(17)]
    rows = spark.createDataFrame(pairs, "a long, b long").select("a", "b", covering_blocks(F.col("a"), F.col("b"), 4).alias("blocks"))
    for r in rows.collect():
        seconds = [s for b in r.blocks for s in range(b.number << b.length, (b.number + 1) << b.length)]
        assert sorted(seconds) == list(range(r.a, r.b))


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_priority(spark, folder):
    venue = q.venue(spark, data_dir(folder))
    orders = {r.order_id: r for r in venue.counted.collect()}
    group = lambda o: (o.base_currency_id, o.quote_currency_id, o.order_amt)
    active = defaultdict(list)
    for v in venue.order_history.filter("order_status_code = 'ACTIVE'").collect():
        order = orders[v.order_id]
        active[group(order), order.order_type_code].append((v.valid_from, v.valid_to, order.price_rate))
    want = {}
    for t in venue.t.raw("trade").collect():
        buy, sell = orders.get(t.order_a_id), orders.get(t.order_b_id)
        if buy and sell and (buy.order_type_code, sell.order_type_code) == ("BUY", "SELL") and group(buy) == group(sell) and None not in group(buy):
            bids, asks = ([p for a, b, p in active[group(buy), side] if a <= t.transaction_dttm and (b is None or t.transaction_dttm < b)]
                          for side in ("BUY", "SELL"))
            bid, ask = max(bids, default=None), min(asks, default=None)
            passed = bool(bid and bid > buy.price_rate or ask and ask < sell.price_rate)
            want[t.transaction_id] = (buy.price_rate, sell.price_rate, bid, ask, passed)
    got = q.price_priority_audit(spark, data_dir(folder)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert {w[4] for w in want.values()} == {True, False}


def digest(*parts):
    return sha256(":".join(map(str, parts)).encode()).hexdigest()


def root(nodes):
    while len(nodes) > 1:
        joined = [(a[0] + b[0], digest(f"{a[0] + b[0]:.12f}", a[1], b[1])) for a, b in zip(nodes[::2], nodes[1::2])]
        nodes = joined + nodes[len(joined) * 2:]
    return nodes[0]


@pytest.mark.parametrize("folder, levels", [("sf0.001", 10), ("sf0.001", 3), ("odd", 2)])
def test_clients_can_check_their_funds(spark, scratch, monkeypatch, folder, levels):
    monkeypatch.setattr(liabilities, "BLOCK_LEVELS", levels)
    venue, out = q.venue(spark, data_dir(folder)), os.path.join(scratch, f"liabilities-{uuid.uuid4().hex[:8]}")
    roots = {r.currency_cd: tuple(r[1:]) for r in jobs.liabilities_job(venue, out).collect()}
    codes = {r.currency_id: r.currency_cd for r in venue.t.currency.collect()}
    owed = {r.account_id: max(Decimal(0), r.balance_amt + r.frozen_balance_amt) for r in venue.state.balances.collect()}
    leaf, trees = {}, defaultdict(list)
    for r in sorted(venue.t.account.collect(), key=lambda r: r.account_id):
        if r.currency_id in codes:
            leaf[r.account_id] = owed[r.account_id], digest(r.account_id, r.wallet_no, f"{owed[r.account_id]:.12f}")
            trees[codes[r.currency_id]].append(r.account_id)
    assert roots == {code: (len(ids), *root([leaf[i] for i in ids])) for code, ids in trees.items()}

    nodes = spark.read.parquet(f"{out}/nodes_*")
    asked = {i: code for code, ids in trees.items() for i in (ids[0], ids[len(ids) // 3], ids[-1])}
    proofs = defaultdict(list)
    for r in liabilities.account_proofs(nodes, spark.createDataFrame([(i,) for i in asked], "account_id long")).orderBy("level").collect():
        proofs[r.account_id].append((r.side, (r.owed, r.hash)))
    for i, code in asked.items():
        at = leaf[i]
        for side, beside in proofs[i]:
            at = root([beside, at] if side == "left" else [at, beside])
        assert at == roots[code][1:]


def test_roots_are_found_without_shuffling_the_trees(spark):
    """Only what each currency's nodes add up to is shuffled, however many accounts there are."""
    schema = "currency_id long, level int, position long, account_id long, owed decimal(32,12), hash string"
    nodes = spark.createDataFrame([(1, 0, 0, 7, Decimal(2), "a"), (1, 0, 1, 8, Decimal(3), "b"), (1, 1, 0, None, Decimal(5), "c"),
                                   (2, 0, 0, 9, Decimal(4), "d")], schema)
    roots = liabilities.published_roots(nodes, spark.createDataFrame([(1, "x"), (2, "y")], "currency_id long, currency_cd string"))
    assert sorted(map(tuple, roots.collect())) == [("x", 2, Decimal(5), "c"), ("y", 1, Decimal(4), "d")]
    shuffles = [line for line in roots._jdf.queryExecution().sparkPlan().toString().splitlines() if "SortMergeJoin" in line]
    assert not shuffles
