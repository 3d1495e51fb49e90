"""Crossing orders of one busy group against a comparison of all pairs."""

from __future__ import annotations

import random
from decimal import Decimal

from cambio.operators import matching

SCHEMA = ("order_id long, order_type_code string, base_currency_id long, quote_currency_id long, order_amt decimal(15,12), "
          "price_rate decimal(15,12), order_dttm timestamp_ntz")


def test_pairs_of_a_busy_group(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_ASKS", 7)
    rng = random.Random(3)
    rows = [(i, rng.choice(["BUY", "SELL"]), rng.choice([1, 1, 1, 1, 2, None]), 3, Decimal(rng.choice([1, 1, 1, 2])),
             Decimal(rng.randrange(90, 110)) / 10, None) for i in range(500)]
    pairs = matching.crossing_order_pairs(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {(b[0], a[0], b[4], b[5], a[5]) for b in rows for a in rows
            if (b[1], a[1]) == ("BUY", "SELL") and b[2] is not None and b[2:5] == a[2:5] and b[5] >= a[5]}
    assert {tuple(r) for r in pairs} == want and len(pairs) == len(want) > 1000
    assert matching.crossing_order_pairs(spark.createDataFrame([], SCHEMA)).count() == 0
