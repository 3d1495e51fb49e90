"""Funds checks side by side, money per currency, account repair and matching sessions."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cambio.operators.accounts import repair_accounts
from cambio.operators.replay import replay_ledger
from cambio.plans import jobs, queries as q
from tests.brute import Ledger, once, rows
from tests.conftest import data_dir
from tests.helpers import rows_of_spark

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_funds_checks_match_the_sequential_model(spark, folder):
    path = data_dir(folder)
    venue, own = Ledger(path).admit(), Ledger(path).admit(own_funds_only=True)
    got = {r["order_id"]: (r["source_decision"], r["own_decision"], r["reserve_amt"], r["balance_after"], r["frozen_after"])
           for r in q.compare_funds_checks(spark, path).collect()}
    assert got == {i: (venue[i]["decision"], o["decision"], o["reserve_amt"], o["own_balance_after"], o["own_frozen_after"])
                   for i, o in own.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_money_per_currency(spark, folder):
    path = data_dir(folder)
    model = Ledger(path)
    opening = {i: a["balance_amt"] + a["frozen_balance_amt"] for i, a in model.accounts.items()}
    final, codes = model.replay(), {r["currency_id"]: r["currency_cd"] for r in rows(path, "currency")}
    want = {code: [0, 0] for code in codes.values()}
    for i, a in model.accounts.items():
        total = want.setdefault(codes.get(a["currency_id"]), [0, 0])
        total[0] += opening[i]
        total[1] += sum(final[i])
    got = q.ledger_reconciliation(spark, path).collect()
    assert {r["currency_cd"]: [r["opening"], r["closing"]] for r in got} == want and len(got) == len(want)
    for r in got:
        assert r["closing"] == r["opening"] + r["deposits"] - r["withdrawals"] - r["retained"]
        assert r["retained"] == r["released"] - r["credited"]


def _repaired(path: str) -> dict[int, tuple]:
    """One account per known client and currency, row by row."""
    clients, coins = ({r[k] for r in rows(path, t)} for t, k in (("client", "client_id"), ("currency", "currency_id")))
    owned, out = defaultdict(list), {}
    accounts = sorted(rows(path, "account"), key=lambda a: a["account_id"])
    for a in accounts:
        key = (a["client_id"], a["currency_id"])
        if (key[0] is not None and key[0] not in clients) or (key[1] is not None and key[1] not in coins):
            continue
        if None in key:
            out[a["account_id"]] = (*key, a["balance_amt"], a["frozen_balance_amt"], "kept")
        else:
            owned[key].append(a)
    for key, group in owned.items():
        out[group[0]["account_id"]] = (*key, sum(a["balance_amt"] for a in group),
                                       sum(a["frozen_balance_amt"] for a in group), "merged" if len(group) > 1 else "kept")
    new_id = accounts[-1]["account_id"]
    for key in sorted((c, m) for c in clients for m in coins if (c, m) not in owned):
        new_id += 1
        out[new_id] = (*key, 0, 0, "opened")
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_repair(spark, scratch, folder):
    path, out = data_dir(folder), os.path.join(scratch, f"accounts-{uuid.uuid4().hex[:8]}")
    got = jobs.repair_accounts_job(spark, path, out).collect()
    assert {r["account_id"]: (r["client_id"], r["currency_id"], r["balance_amt"], r["frozen_balance_amt"], r["change"])
            for r in got} == _repaired(path)
    wallets = [r["wallet_no"] for r in got if r["change"] == "opened"]
    assert len(set(wallets)) == len(wallets) and all(len(w) == 32 and w.isalnum() for w in wallets)
    t = q.load(spark, path)
    again, replaced, invalid = repair_accounts(jobs.read_table(spark, out, "account"), t.client, t.currency)
    assert again.filter("change <> 'kept'").count() == replaced.count() == invalid.count() == 0
    ids = {r["account_id"] for r in got}
    before = {r["operation_id"]: r["account_id"] for r in rows(path, "transfer_operation")}
    lost = {(r["row_id"]) for r in jobs.read_table(spark, out, "orphaned_rows").filter(
        "table_name = 'transfer_operation'").collect()}
    existing = {a["account_id"] for a in rows(path, "account")}
    for r in jobs.read_table(spark, out, "transfer_operation").collect():
        if before[r["operation_id"]] in existing:
            assert (r["account_id"] in ids) != (r["operation_id"] in lost)
        else:
            assert r["account_id"] == before[r["operation_id"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_matching_session_equals_a_replay_with_its_trades(spark, scratch, folder):
    path, out = data_dir(folder), os.path.join(scratch, f"session-{uuid.uuid4().hex[:8]}")
    v = q.venue(spark, path)
    got = jobs.matching_session_job(v, out)
    new = jobs.read_table(spark, out, "trade")
    t, recorded = v.t, once(rows(path, "trade"), "transaction_id")
    ids = sorted(r["transaction_id"] for r in new.collect())
    top = max(r["transaction_id"] for r in recorded)
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert len(ids) == q.match_orders(spark, path).count()
    want = replay_ledger(t.account, t.fee_rate, t.raw("client_status"), t.raw("transfer_operation"),
                         t.raw("trade_order"), t.raw("trade").unionByName(new))
    assert rows_of_spark(got.drop("orders_filled")) == rows_of_spark(want)
    assert got.agg(F.sum("orders_filled")).first()[0] == 2 * len(ids)
    changes = jobs.read_table(spark, out, "order_status_changes")
    assert changes.filter("valid_to IS NULL AND order_status_code = 'COMPLETED'").count() == 2 * len(ids)
    assert changes.filter("valid_to IS NOT NULL AND order_status_code = 'ACTIVE'").count() == 2 * len(ids)
