"""Changes that keep the tables valid, on a few rows and on whole tables."""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cambio.operators import quality
from cambio.operators.constraints import Delete, Insert, Update, refused
from cambio.plans import jobs
from cambio.sources.schemas import SCHEMAS
from cambio.sources.tables import read_table
from tests.conftest import data_dir

#: A few made-up rows: two clients, two tiers, one currency and one account.
ROWS = {
    "currency": [(1, "Bitcoin", "BTC")],
    "fee_rate": [(1, "BASIC", 0.1), (2, "GOLD", 0.05)],
    "client": [(1, "Ann", "Bee", None, "a@b.example", "USA", "1", "2"), (2, "Cid", "Dee", None, "c@d.example", "USA", "3", "4")],
    "client_status": [(1, 1, True, False, 1, datetime(2024, 1, 1), None)],
    "account": [(1, 1, "w1", 1, Decimal(0), Decimal(0))],
}


@pytest.fixture
def frames(spark):
    return {name: spark.createDataFrame(ROWS.get(name, []), schema) for name, schema in SCHEMAS.items()}


def outcome(change, frames):
    judged = change.judge(frames)
    broken = sorted((r.row_id, r.rule) for r in refused(change, judged).collect())
    return broken, sorted(tuple(r) for r in change.apply(frames[change.table], judged).collect())


def test_insert_refuses_taken_keys_and_bad_rows(spark, frames):
    rows = spark.createDataFrame(
        [(1, "Ether", "ETH"), (2, "Ether", "ETH"), (2, "Ether", "ETH"), (3, "One", "AAA"), (3, "Two", "BBB"),
         (4, None, "LONG"), (None, "None", "NNN")], "currency_id long, currency_nm string, currency_cd string")
    judged = Insert("currency", rows).judge(frames)
    assert {(r.row_id, r.rule) for r in refused(Insert("currency", rows), judged).collect()} == {
        (1, "primary_key"), (3, "primary_key"), (4, "not_null:currency_nm"), (4, "width:currency_cd"),
        (None, "not_null:currency_id")}
    assert sorted(tuple(r) for r in Insert("currency", rows).apply(frames["currency"], judged).collect()) == [
        (1, "Bitcoin", "BTC"), (2, "Ether", "ETH")]


def test_update_refuses_missing_parents_and_keeps_the_old_row(frames):
    up = lambda by: Update("client_status", F.lit(True), {"status_code": F.col("status_code") + by})
    assert outcome(up(1), frames)[1][0][4] == 2
    broken, after = outcome(up(5), frames)
    assert broken == [(1, "foreign_key:status_code")] and after[0][4] == 1
    with pytest.raises(ValueError, match="can't be updated"):
        Update("client", F.lit(True), {"client_id": F.lit(5)}).judge(frames)


def test_delete_refuses_rows_in_use(frames):
    assert outcome(Delete("client", F.lit(True)), frames)[0] == [(1, "referenced")]
    assert [r[0] for r in outcome(Delete("fee_rate", F.lit(True)), frames)[1]] == [1]
    assert outcome(Delete("client", F.col("phone_no") == "1"), frames)[0] == []


def model(source):
    """The refused changes when every row is inserted, tiers rise by one and all accounts are deleted, one row at a time."""
    tables, out = {t: {} for t in SCHEMAS}, set()

    def judge(action, t, row):
        key, bad = row[SCHEMAS[t].names[0]], set()
        bad |= {f"not_null:{c}" for c in [SCHEMAS[t].names[0], *quality.NOT_NULL[t]] if row[c] is None}
        bad |= {f"range:{c}" for name, c, holds in quality.RANGES if name == t and row[c] is not None and not holds(row[c])}
        bad |= {f"allowed:{c}" for name, c, among in quality.ALLOWED if name == t and row[c] is not None and row[c] not in among}
        bad |= {f"width:{c}" for c, n in quality.WIDTHS.get(t, {}).items() if row[c] is not None and len(row[c]) > n}
        bad |= {f"foreign_key:{c}" for name, c, parent, _ in quality.FOREIGN_KEYS
                if name == t and row[c] is not None and row[c] not in tables[parent]}
        out.update((action, t, key, rule) for rule in bad)
        if not bad:
            tables[t][key] = row

    for t in SCHEMAS:
        for row in source[t].distinct().collect():
            judge("insert", t, row.asDict())
    for row in list(tables["client_status"].values()):
        judge("update", "client_status", row | {"status_code": None if row["status_code"] is None else row["status_code"] + 1})
    used = {row["account_id"] for t in ("transfer_operation", "trade_order") for row in tables[t].values()}
    for key in list(tables["account"]):
        if key in used:
            out.add(("delete", "account", key, "referenced"))
        else:
            del tables["account"][key]
    return out, tables


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables_equal_changes_made_row_by_row(spark, scratch, name):
    """Whatever was accepted also passes every check, and a rerun changes nothing."""
    folder = os.path.join(scratch, f"checked-{uuid.uuid4().hex[:8]}")
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/in/{table}")
    source = {t: spark.read.parquet(f"{data_dir(name)}/{t}.parquet") for t in SCHEMAS}
    changes = [Insert(t, df) for t, df in source.items()] + [
        Update("client_status", F.lit(True), {"status_code": F.col("status_code") + 1}), Delete("account", F.lit(True))]
    run = lambda: sorted(map(tuple, jobs.checked_changes_job(spark, f"{folder}/in", f"{folder}/out", changes).collect()), key=repr)
    broken, (want, tables) = run(), model(source)
    assert broken == sorted(want, key=repr)
    after = {t: read_table(spark, f"{folder}/out", t) for t in SCHEMAS}
    assert {t: {r[0]: r.asDict() for r in df.collect()} for t, df in after.items()} == tables
    assert quality.validate_tables(after).count() == 0
    assert run() == broken
