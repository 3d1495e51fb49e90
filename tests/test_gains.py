"""Gains on sales against lots that are used up one by one."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from cambio.operators.gains import realised_gains
from cambio.plans import queries as q
from tests.conftest import data_dir

SCHEMA = ("transaction_id long, side string, client_id long, order_id long, order_type_code string, base_cd string, "
          "quote_cd string, order_amt decimal(15,12), price_rate decimal(15,12), transaction_dttm timestamp_ntz")


def one_by_one(rows):
    out, lots = {}, defaultdict(deque)
    rows = [r for r in rows if None not in (r.client_id, r.base_cd, r.quote_cd) and r.order_amt > 0]
    with localcontext(prec=60):
        whole = lambda x: x.quantize(Decimal("1e-12"), ROUND_HALF_UP)
        for r in sorted(rows, key=lambda r: (r.transaction_dttm, r.transaction_id, r.order_type_code, r.side)):
            held = lots[r.client_id, r.base_cd, r.quote_cd]
            if r.order_type_code == "BUY":
                held.append([r.order_amt, r.price_rate])
            elif r.order_type_code == "SELL":
                left, cost = r.order_amt, Decimal(0)
                while left and held:
                    part = min(left, held[0][0])
                    cost, left, held[0][0] = cost + part * held[0][1], left - part, held[0][0] - part
                    if not held[0][0]:
                        held.popleft()
                covered = r.order_amt - left
                proceeds, cost = whole(covered * r.price_rate), whole(cost)
                out[r.transaction_id, r.side] = (r.client_id, r.base_cd, r.quote_cd, r.order_amt, covered, proceeds, cost, proceeds - cost)
    return out


def check(trades):
    want = one_by_one(trades.collect())
    got = realised_gains(trades).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    return want


def test_made_up_trades(spark):
    rng = random.Random(8)
    amount = lambda: Decimal(rng.choice([rng.randrange(1, 10**15), 10**12, 5 * 10**11])).scaleb(-12)
    rows = [(i, side, rng.choice([1, 1, 1, 2, None]), i, rng.choice(["BUY", "SELL", "SELL", "BUY", "buy"]), rng.choice(["BTC", "ETH"]),
             rng.choice(["USD", "USD", "USD", None]), amount(), amount(), datetime(2024, 1, 1) + timedelta(hours=rng.randrange(200)))
            for i in range(400) for side in ("buy", "sell")]
    want = check(spark.createDataFrame(rows, SCHEMA))
    assert any(0 < w[4] < w[3] for w in want.values()) and any(w[4] == 0 for w in want.values())
    assert realised_gains(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_client_trades(spark, folder):
    assert check(q.client_trades(spark, data_dir(folder)))
