"""Admission, settlement, replay and matching against the sequential model."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cambio.operators.admission import decide_by_totals, decide_orders, decide_sure_orders
from cambio.operators.history import VERSION_COLUMNS
from cambio.plans import queries as q
from tests.brute import Ledger, match
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_admission_matches_sequential_model(spark, folder):
    path = data_dir(folder)
    want = Ledger(path).admit()
    got = {r["order_id"]: r for r in q.admit_orders(spark, path).collect()}
    assert set(got) == set(want)
    for oid, w in want.items():
        g = got[oid]
        assert g["decision"] == w["decision"], oid
        assert g["reserve_amt"] == w["reserve_amt"], oid
        assert g["own_balance_after"] == w["own_balance_after"], oid
        assert g["own_frozen_after"] == w["own_frozen_after"], oid
    reasons = {r["order_id"]: r["reason"] for r in q.denied_orders(spark, path).collect()}
    assert reasons == {oid: w["reason"] for oid, w in want.items() if w["decision"] == "DENIED"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_decisions_do_not_depend_on_the_number_of_passes(spark, folder):
    """Running sums decide the same as the fold of all open orders."""
    v = q.venue(spark, data_dir(folder))
    funds = q.apply_transfers(spark, data_dir(folder))
    passes = decide_orders(v.counted, v.t.account, funds, fold_rows=0).select("order_id", "decision")
    want = {k: w["decision"] for k, w in Ledger(data_dir(folder)).admit().items()}
    assert {r["order_id"]: r["decision"] for r in passes.collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_settlement_matches_sequential_model(spark, folder):
    path = data_dir(folder)
    want = sorted(Ledger(path).settle())
    got = sorted(tuple(r) for r in q.settle_trades(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_matches_sequential_model(spark, folder):
    path = data_dir(folder)
    want = Ledger(path).replay()
    got = {r["account_id"]: [r["balance_amt"], r["frozen_balance_amt"]] for r in q.replay_ledger(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_conserves_balance_plus_frozen_through_admission(spark, folder):
    """Admission only moves funds from balance to frozen: their sum per account is unchanged."""
    path = data_dir(folder)
    led = Ledger(path)
    led.admit()
    for aid, (bal, frozen) in led.balance.items():
        b0, f0 = led.after_transfers[aid]
        assert bal + frozen == b0 + f0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("rounds", [10, None, 1])
def test_matching_matches_sequential_model(spark, folder, rounds):
    path = data_dir(folder)
    v = q.venue(spark, path)
    book = [r.asDict() for r in v.book.collect()]
    want = match(book, rounds)
    got_df = q.match_orders(spark, path, rounds)
    got = {(r["order_a_id"], r["order_b_id"], r["round"]) for r in got_df.collect()}
    assert got == want
    ids = [r["order_a_id"] for r in got_df.collect()] + [r["order_b_id"] for r in got_df.collect()]
    assert len(ids) == len(set(ids)), "an order traded twice"


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleared_book_leaves_no_crossing_pair(spark, folder):
    path = data_dir(folder)
    v = q.venue(spark, path)
    traded = q.clear_order_book(spark, path)
    ids = traded.select(F.col("order_a_id").alias("order_id")).union(traded.select("order_b_id"))
    rest = v.book.join(ids, "order_id", "left_anti")
    best = rest.groupBy("base_currency_id", "quote_currency_id", "order_amt").agg(
        F.max(F.when(F.col("order_type_code") == "BUY", F.col("price_rate"))).alias("bid"),
        F.min(F.when(F.col("order_type_code") == "SELL", F.col("price_rate"))).alias("ask"))
    assert best.filter(F.col("bid") >= F.col("ask")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_status_history_shape(spark, folder):
    path = data_dir(folder)
    h = q.order_status_history(spark, path)
    counted = q.order_reserve(spark, path).count()
    assert h.filter(F.col("valid_to").isNull()).count() == counted
    assert h.select("order_status_id").distinct().count() == h.count()
    assert h.filter(F.col("seq") == 1).filter(F.col("order_status_code") != "PENDING").count() == 0
    views = q.order_status_view(spark, path)
    assert views.count() == counted == views.select("order_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_versions_equal_the_sequential_model(spark, folder):
    path = data_dir(folder)
    want = Ledger(path).order_versions()
    assert {tuple(r) for r in q.order_status_history(spark, path).select(*VERSION_COLUMNS).collect()} == set(want)
    inverted = {(*v, int((v[3] - v[4]).total_seconds())) for v in want if v[3] and v[4] and v[4] < v[3]}
    assert {tuple(r) for r in q.inverted_status_intervals(spark, path).collect()} == inverted


@pytest.mark.parametrize("folder", FOLDERS)
def test_frozen_residue_is_reserve_minus_release(spark, folder):
    path = data_dir(folder)
    for r in q.frozen_residue(spark, path).collect():
        assert r["residue"] == r["reserve_amt"] - r["released_amt"]
        assert r["residue"] != Decimal(0)


def test_a_busy_client_leaves_few_orders_to_the_fold(spark):
    """One client places every order: running sums decide all but those that hang on one another."""
    n = 2000
    orders = spark.range(n).select(
        F.col("id").alias("order_id"), F.lit(1).cast("bigint").alias("account_id"),
        F.lit(1).cast("bigint").alias("tested_account_id"), F.lit(1).cast("bigint").alias("client_id"),
        ((F.col("id") % 7) + 1).cast("decimal(22,12)").alias("reserve_amt"),
        F.lit(1000).cast("decimal(22,12)").alias("own_funds"), F.lit(1000).cast("decimal(22,12)").alias("tested_funds"))
    once = decide_sure_orders(orders)
    assert once.filter("decision = 'ACTIVE'").count() == 250  # 35 rounds of 28 and 1 + 2 + 3 + 4 + 5 pass within 1000
    left, want, got = 1000, {}, {r["order_id"]: r["decision"] for r in once.collect()}
    rest, passed = once.filter("decision IS NULL").drop("decision"), once.filter("decision = 'ACTIVE'")
    again = {r["order_id"]: r["decision"] for r in decide_sure_orders(rest, passed).collect()}
    got |= again
    for i in range(n):
        want[i] = "ACTIVE" if i % 7 + 1 <= left else "DENIED"
        left -= i % 7 + 1 if want[i] == "ACTIVE" else 0
    assert all(got[i] in (None, want[i]) for i in want)


def test_orders_are_decided_without_settling_trades(spark):
    """Decisions and the open book need no postings, so none are written for them."""
    from cambio.plans.queries import Venue
    from cambio.sources.tables import load

    venue = Venue(load(spark, data_dir("sf0.001")))
    assert venue.decisions.count() and venue.book.count()
    assert not {"postings", "state", "order_history"} & set(vars(venue))


def test_the_open_book_needs_no_status_history(spark):
    """Orders are open while admitted and not traded; a trade closes the ACTIVE version as in the full history."""
    v = q.venue(spark, data_dir("odd"))
    columns = ["order_id", "valid_from", "valid_to"]
    want = v.order_history.filter("order_status_code = 'ACTIVE'").select(*columns)
    assert sorted(v.active_versions.select(*columns).collect(), key=str) == sorted(want.collect(), key=str)


def test_orders_decided_by_totals_are_shuffled_once(spark):
    """Each order meets the totals of both accounts that it touches in one join."""
    money = lambda n: F.lit(n).cast("decimal(22,12)")
    orders = spark.createDataFrame(
        [(1, 1, 10, 20, 5, 100, 100), (2, 1, 20, 20, 96, 100, 100), (3, 2, 30, 40, 1, 10, 1), (4, 3, 50, 50, 7, 7, 7)],
        "order_id long, client_id long, account_id long, tested_account_id long, r int, o int, t int").select(
        "order_id", "client_id", "account_id", "tested_account_id", (F.col("r") + money(0)).cast("decimal(22,12)").alias("reserve_amt"),
        (F.col("o") + money(0)).cast("decimal(22,12)").alias("own_funds"), (F.col("t") + money(0)).cast("decimal(22,12)").alias("tested_funds"))
    decided = decide_by_totals(orders)
    assert {r.order_id: r.decision for r in decided.collect()} == {1: None, 2: "ACTIVE", 3: "ACTIVE", 4: "ACTIVE"}
    assert "hashpartitioning(tested_account_id" not in decided._jdf.queryExecution().executedPlan().toString()
