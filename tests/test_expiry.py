"""Expired orders against the sequential model, and price quartiles from stored sketches."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from datetime import date, datetime

import pytest

from cambio.operators.matching import open_book
from cambio.plans import jobs, queries as q, reports
from tests.brute import Ledger
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reserves_of_expired_orders_come_back_once(spark, scratch, folder):
    path, as_of, out = data_dir(folder), "2024-07-01 00:00:00", os.path.join(scratch, f"expiry-{uuid.uuid4().hex[:8]}")
    model = Ledger(path)
    final = model.replay()
    decided = Ledger(path).admit()
    traded = {t[side] for t in model.trades for side in ("order_a_id", "order_b_id")}
    want = {i: [*amounts, 0, 0] for i, amounts in final.items()}
    for i, o in model.orders.items():
        if decided[i]["decision"] == "ACTIVE" and i not in traded and o["expiration_dttm"] and o["expiration_dttm"] < datetime(2024, 7, 1):
            row, reserve = want[o["account_id"]], decided[i]["reserve_amt"]
            row[:] = [row[0] + reserve, row[1] - reserve, row[2] + 1, row[3] + reserve]
    venue = q.venue(spark, path)
    run = lambda: {r[0]: list(r[1:]) for r in jobs.release_expired_job(venue, out, as_of).collect()}
    assert run() == want and sum(row[2] for row in want.values()) > 0
    assert run() == want
    # with the new versions in the history, the same orders can't be matched or end again
    changed = spark.read.parquet(f"{out}/order_status_changes")
    history = venue.order_history.join(changed, "order_status_id", "left_anti").unionByName(changed)
    assert reports.expired_open_orders(open_book(venue.counted, history), as_of).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_quartiles_of_days_come_from_sketches(spark, scratch, folder):
    venue = q.venue(spark, data_dir(folder))
    sketches = jobs.price_sketches_job(venue, os.path.join(scratch, f"sketches-{uuid.uuid4().hex[:8]}"))
    prices = defaultdict(list)
    for r in reports._quartile_rows(venue.counted, venue.order_history, venue.t.currency, "order_dttm").collect():
        if date(2024, 2, 10) <= r.order_dttm.date() <= date(2024, 5, 20):
            prices[r.trading_pair].append(r.price)
    got = {r.trading_pair: r for r in reports.quartiles_of_days(sketches, "2024-02-10", "2024-05-20").collect()}
    assert set(got) == set(prices) and prices
    for pair, known in prices.items():
        known.sort()
        n = len(known)
        assert got[pair].orders == n
        for p, value in zip((0.25, 0.5, 0.75), got[pair][2:]):
            places = [i for i, x in enumerate(known) if x == value]
            assert places and min(abs(i - p * (n - 1)) for i in places) <= 1 + 0.01 * n
