"""Reports without oracle SQL, checked against the sequential model and plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cambio.plans import queries as q
from tests.brute import Ledger, rows
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _codes(path):
    return {r["currency_id"]: r for r in rows(path, "currency")}


def _last_status(spark, path):
    return {r["order_id"]: r["order_status_code"] for r in q.order_status_view(spark, path).collect()}


def _pair(o, acc_cur):
    return (o["order_currency_id"], acc_cur) if o["order_type_code"] == "BUY" else (acc_cur, o["order_currency_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quartiles_exact(spark, folder):
    path = data_dir(folder)
    led, cur, last = Ledger(path), _codes(path), _last_status(spark, path)
    groups = defaultdict(list)
    for o in led.orders.values():
        acc = led.accounts[o["account_id"]]["currency_id"]
        if o["order_type_code"] == "BUY" and last[o["order_id"]] != "DENIED" and acc in cur and o["order_currency_id"] in cur:
            groups[cur[acc]["currency_nm"] + "/" + cur[o["order_currency_id"]]["currency_nm"]].append(float(o["price_rate"]))
    got = {r[0]: r[1:] for r in q.price_quartiles(spark, path).collect()}
    assert set(got) == set(groups)
    for pair, prices in groups.items():
        want = np.percentile(np.array(prices), [25, 50, 75], method="linear")
        assert np.allclose(got[pair], want, rtol=1e-12)
    approx = {r[0]: r[1:] for r in q.price_quartiles_approx(spark, path).collect()}
    for pair, prices in groups.items():
        s = sorted(prices)
        n = len(s)
        vals = approx[pair]
        assert list(vals) == sorted(vals)
        for p, v in zip((0.25, 0.5, 0.75), vals):
            target = 1 + p * (n - 1)
            if n <= 100:
                assert np.isclose(v, np.percentile(s, 100 * p), rtol=1e-12)
                continue
            positions = [i + 1 for i, x in enumerate(s) if x == v]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_prices_and_portfolios(spark, folder):
    path = data_dir(folder)
    led, cur, last = Ledger(path), _codes(path), _last_status(spark, path)
    num = next(cid for cid, r in cur.items() if r["currency_cd"] == "vxc")
    cands = defaultdict(list)
    for o in led.orders.values():
        acc = led.accounts[o["account_id"]]["currency_id"]
        if o["order_type_code"] == "BUY" and last[o["order_id"]] != "DENIED" and o["order_currency_id"] == num and acc is not None:
            cands[acc].append(o)
    want_prices = set()
    for acc, os_ in cands.items():
        top = max(o["order_dttm"] for o in os_)
        want_prices |= {(acc, o["order_id"], o["price_rate"]) for o in os_ if o["order_dttm"] == top}
    got_prices = {tuple(r) for r in q.latest_prices(spark, path).collect()}
    assert got_prices == want_prices

    final = Ledger(path).replay()
    clients = {r["client_id"]: r for r in rows(path, "client")}
    for ties, fn in (("all", q.portfolio_value), ("last", q.portfolio_value_last_tie)):
        price_list = defaultdict(list)
        for acc, oid, p in want_prices:
            price_list[acc].append((oid, p))
        if ties == "last":
            price_list = {k: [max(v)] for k, v in price_list.items()}
        want = {}
        for aid, a in led.accounts.items():
            if a["client_id"] not in clients:
                continue
            terms = want.setdefault(a["client_id"], [])
            bal = final[aid][0]
            if a["currency_id"] == num:
                terms.append(bal)
            else:
                terms += [bal * p for _, p in price_list.get(a["currency_id"], [])]
        got = {r["client_id"]: r["portfolio"] for r in fn(spark, path).collect()}
        assert set(got) == set(want)
        for cid, terms in want.items():
            w = sum(terms).quantize(Decimal("1e-12"), ROUND_HALF_UP) if terms else None
            assert got[cid] == w, (ties, cid)
    top = q.top_portfolios(spark, path, 5).collect()
    ranked = sorted(((r["portfolio"], r["client_id"]) for r in q.portfolio_value_last_tie(spark, path).collect()
                     if r["portfolio"] is not None), key=lambda x: (-x[0], x[1]))[:5]
    assert [(r["portfolio"], r["client_id"]) for r in top] == ranked
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trader_profit(spark, folder):
    path = data_dir(folder)
    led = Ledger(path)
    final = Ledger(path).replay()
    cur = _codes(path)
    status = {}
    for r in sorted(rows(path, "client_status"), key=lambda r: r["client_status_id"]):
        if r["client_id"] is not None:
            status[r["client_id"]] = r
    net = {r["account_id"]: r["net"] for r in q.net_transfers(spark, path).collect()}
    want = defaultdict(dict)
    for aid, a in led.accounts.items():
        s = status.get(a["client_id"])
        code = cur.get(a["currency_id"], {}).get("currency_cd")
        if s and s["verified_flg"] is True and s["frozen_flg"] is False and aid in net and code:
            want[a["client_id"]][code] = want[a["client_id"]].get(code, 0) + final[aid][0] - net[aid]
    got = {r["client_id"]: {c: r[c] for c in ("vxc", "nmb", "olx", "trq", "pzl") if r[c] is not None}
           for r in q.trader_profit(spark, path).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_book_reports(spark, folder):
    path = data_dir(folder)
    led, cur, last = Ledger(path), _codes(path), _last_status(spark, path)
    book = [o for o in led.orders.values() if last[o["order_id"]] == "ACTIVE"]
    for o in book:
        o["pair"] = _pair(o, led.accounts[o["account_id"]]["currency_id"])
    base = next(c for c, r in cur.items() if r["currency_cd"] == "trq")
    quote = next(c for c, r in cur.items() if r["currency_cd"] == "vxc")
    want = sorted((o for o in book if o["pair"] == (base, quote)), key=lambda o: (o["order_dttm"], o["order_id"]),
                  reverse=True)[:10]
    assert [r["order_id"] for r in q.order_book(spark, path).collect()] == [o["order_id"] for o in want]
    tob = {(r["base_cd"], r["quote_cd"]): r for r in q.top_of_book(spark, path).collect()}
    for (b, qq), r in tob.items():
        bids = [o["price_rate"] for o in book if o["pair"] == (_id(cur, b), _id(cur, qq)) and o["order_type_code"] == "BUY"]
        asks = [o["price_rate"] for o in book if o["pair"] == (_id(cur, b), _id(cur, qq)) and o["order_type_code"] == "SELL"]
        assert (r["bids"], r["asks"]) == (len(bids), len(asks))
        assert r["best_bid"] == (max(bids) if bids else None) and r["best_ask"] == (min(asks) if asks else None)
    pairs = {(r["buy_order_id"], r["sell_order_id"]) for r in q.crossing_order_pairs(spark, path).collect()}
    want_pairs = {(b["order_id"], s["order_id"]) for b in book for s in book
                  if b["order_type_code"] == "BUY" and s["order_type_code"] == "SELL" and b["pair"] == s["pair"]
                  and None not in b["pair"] and b["order_amt"] == s["order_amt"] and b["price_rate"] >= s["price_rate"]}
    assert pairs == want_pairs
    expired = {r["order_id"] for r in q.expired_open_orders(spark, path).collect()}
    import datetime as dt
    assert expired == {o["order_id"] for o in book if o["expiration_dttm"] is not None
                       and o["expiration_dttm"] < dt.datetime(2024, 7, 1)}


def _id(cur, code):
    return next(c for c, r in cur.items() if r["currency_cd"] == code)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcomes_and_traders(spark, folder):
    path = data_dir(folder)
    led, cur, last = Ledger(path), _codes(path), _last_status(spark, path)
    want, clients = defaultdict(int), defaultdict(set)
    for o in led.orders.values():
        pair = _pair(o, led.accounts[o["account_id"]]["currency_id"])
        if pair[0] in cur and pair[1] in cur:
            codes = (cur[pair[0]]["currency_cd"], cur[pair[1]]["currency_cd"])
            want[codes + (last[o["order_id"]],)] += 1
            if o["client_id"] is not None:
                clients[codes + (o["order_dttm"].date(),)].add(o["client_id"])
    got = {(r[0], r[1], r[2]): r[3] for r in q.order_outcomes_by_pair(spark, path).collect()}
    assert got == dict(want)
    approx = {(r[0], r[1], r[2]): r[3] for r in q.approx_active_traders(spark, path).collect()}
    assert set(approx) == set(clients)
    for k, ids in clients.items():
        n = len(ids)
        assert approx[k] > 0 and abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_currency_totals_and_account_view(spark, folder):
    path = data_dir(folder)
    final = Ledger(path).replay()
    led, cur = Ledger(path), _codes(path)
    got = {r["currency_cd"]: (r["accounts"], r["total_balance"], r["total_frozen"])
           for r in q.currency_totals(spark, path).collect()}
    for cid, c in cur.items():
        accs = [aid for aid, a in led.accounts.items() if a["currency_id"] == cid]
        assert got[c["currency_cd"]] == (len(accs), sum((final[a][0] for a in accs), Decimal(0)),
                                         sum((final[a][1] for a in accs), Decimal(0)))
    view = {r["account_id"]: r["balance_amt"] for r in q.account_view(spark, path).collect()}
    for aid, bal in view.items():
        assert bal == final[aid][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_settlement_violation_rules(spark, folder):
    path = data_dir(folder)
    v = q.settlement_violations(spark, path)
    allowed = {"missing_order", "wrong_side", "pair_mismatch", "amount_mismatch", "price_not_crossing", "not_active",
               "traded_twice", "time_before_order", "no_receiving_account", "no_fee_tier"}
    assert {r[0] for r in v.select("rule").distinct().collect()} <= allowed
    assert v.count() == v.distinct().count()
    missing = {r[0] for r in v.filter(F.col("rule") == "missing_order").collect()}
    others = {r[0] for r in v.filter(F.col("rule") != "missing_order").collect()}
    assert not (missing & others)
    settled = {r[0] for r in q.settle_trades(spark, path).select("transaction_id").distinct().collect()}
    assert not (missing & settled)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_balances_end_at_the_replay(spark, folder):
    path = data_dir(folder)
    daily = q.account_daily_balances(spark, path)
    last = daily.groupBy("account_id").agg(F.max_by(F.struct("balance_amt", "frozen_balance_amt"), "day").alias("v"))
    got = {r["account_id"]: [r["v"]["balance_amt"], r["v"]["frozen_balance_amt"]] for r in last.collect()}
    final = Ledger(path).replay()
    for aid, vals in got.items():
        assert vals == final[aid]
    assert daily.count() == daily.select("account_id", "day").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_latency_and_exposure(spark, folder):
    path = data_dir(folder)
    lat = q.order_fill_latency(spark, path)
    assert lat.filter(F.col("min_seconds") > F.col("max_seconds")).count() == 0
    completed = q.order_status_history(spark, path).filter(F.col("order_status_code") == "COMPLETED")
    active = q.order_status_history(spark, path).filter(F.col("order_status_code") == "ACTIVE").select("order_id")
    filled = completed.select("order_id").distinct().join(active, "order_id").count()
    assert lat.agg(F.sum("filled")).first()[0] <= filled
    exp = q.client_exposure(spark, path)
    book_reserves = q.venue(spark, path).book.agg(F.sum("reserve_amt")).first()[0]
    assert exp.agg(F.sum("open_reserves")).first()[0] <= book_reserves
    assert exp.count() == exp.select("client_id", "currency_cd").distinct().count()
