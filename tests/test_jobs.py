"""Jobs that write snapshots: loading, validation, fee-table changes, incremental replay, catalog."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from cambio.plans import jobs, ledger_store, queries as q
from cambio.sources import catalog, outputs
from cambio.sources.outputs import OtherRun
from cambio.sources.schemas import SCHEMAS
from tests.brute import replay_batches
from tests.conftest import data_dir
from tests.helpers import rows_of_spark


def _out(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_load_raw_tables_counts_and_rerun(spark, scratch):
    src = data_dir("odd")
    out = _out(scratch, "typed")
    first = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in jobs.load_raw_tables(spark, src, out).collect()}
    for name, (read, written) in first.items():
        raw = spark.read.parquet(f"{src}/{name}.parquet")
        key = raw.columns[0]
        assert read == raw.count()
        assert written == raw.dropDuplicates([key]).count()
        typed = jobs.read_table(spark, out, name)
        assert typed.count() == written
        assert [(f.name, f.dataType) for f in typed.schema.fields] == [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    hist = jobs.read_table(spark, out, "client_status")
    assert hist.filter(F.col("valid_to") == F.lit("9999-01-01 00:00:00").cast("timestamp_ntz")).count() == 0
    files = sorted(spark.read.parquet(f"{out}/trade").inputFiles())
    assert {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in jobs.load_raw_tables(spark, src, out).collect()} == first
    assert sorted(spark.read.parquet(f"{out}/trade").inputFiles()) == files
    with pytest.raises(OtherRun):
        jobs.load_raw_tables(spark, data_dir("sf0.001"), out)
    rerun = _out(scratch, "typed")
    again = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in jobs.load_raw_tables(spark, src, rerun).collect()}
    assert again == first
    for name in SCHEMAS:
        assert rows_of_spark(jobs.read_table(spark, rerun, name)) == rows_of_spark(jobs.read_table(spark, out, name))


@pytest.mark.parametrize("job", [jobs.load_raw_tables, jobs.replay_job])
def test_a_job_that_stopped_goes_on(spark, scratch, monkeypatch, job):
    """A write fails after three tables; the same call then keeps these and gives the full result."""
    src, out = data_dir("sf0.001"), _out(scratch, "stopped")
    written = []

    def stopping(df, folder, name, *rest):
        if len(written) == 3:
            raise InterruptedError
        written.append(name)
        return outputs.write_table(df, folder, name, *rest)

    for module in (jobs, ledger_store):
        monkeypatch.setattr(module, "write_table", stopping)
    with pytest.raises(InterruptedError):
        job(spark, src, out)
    monkeypatch.undo()
    marks = {f: os.path.getmtime(f) for f in glob.glob(f"{out}/**/*.parquet", recursive=True)}
    got = rows_of_spark(job(spark, src, out))
    assert got == rows_of_spark(job(spark, src, _out(scratch, "whole")))
    assert len(marks) > 3 and all(os.path.getmtime(f) == t for f, t in marks.items())


def test_a_repeated_stream_batch_adds_no_row(spark, scratch):
    from cambio.streaming import jobs as streams

    sink = _out(scratch, "sink")
    for _ in range(2):
        streams.write_batch(spark.range(3), sink, "rows", 0)
    assert streams.read_batches(spark, sink, "rows").count() == 3
    os.makedirs(f"{sink}/rows/batch_id=1")
    with open(f"{sink}/rows/batch_id=1/part-0.parquet", "w") as f:
        f.write("")  # made up: a write that stopped while it committed
    with pytest.raises(RuntimeError, match="half written"):
        streams.write_batch(spark.range(3), sink, "rows", 1)


def test_jobs_refuse_to_write_over_input(spark):
    src = data_dir("odd")
    with pytest.raises(jobs.OverlappingFolders):
        jobs.load_raw_tables(spark, src, os.path.join(src, "typed"))


def test_validate_strict_fails_before_writing(spark, scratch):
    out = _out(scratch, "strict")
    with pytest.raises(jobs.ValidationFailed):
        jobs.validate_job(spark, data_dir("odd"), out, strict=True)
    assert not os.path.exists(out)


def test_validate_writes_clean_and_quarantine(spark, scratch):
    out = _out(scratch, "quality")
    violations = jobs.validate_job(spark, data_dir("odd"), out)
    assert violations.count() == q.validate_tables(spark, data_dir("odd")).count() > 0
    bad_orders = violations.filter(F.col("table_name") == "trade_order").select("row_id").distinct().count()
    assert jobs.read_table(spark, out, "quarantine/trade_order").select("order_id").distinct().count() == bad_orders
    clean = jobs.read_table(spark, out, "clean/trade_order")
    assert clean.count() == clean.select("order_id").distinct().count()


def test_fee_tier_round_trip(spark):
    src = data_dir("sf0.001")
    original = rows_of_spark(spark.read.parquet(f"{src}/fee_rate.parquet"))
    inserted = jobs.insert_fee_tier_query(spark, src)
    top = max(r[0] for r in original)
    assert rows_of_spark(inserted) == sorted(original + [(top + 1, "PLATINUM", 0.01)], key=repr)
    updated = jobs.update_fee_tier_query(spark, src)
    assert updated.filter(F.col("status_nm") == "PLATINUM").first()["fee_rate"] == 0.02
    assert updated.count() == inserted.count()
    deleted = jobs.delete_fee_tier_query(spark, src)
    assert rows_of_spark(deleted) == original


def test_insert_several_tiers_in_order(spark):
    fee = spark.createDataFrame([(1, "A", 0.2), (4, "B", 0.1)], "status_code long, status_nm string, fee_rate double")
    out = jobs.insert_fee_tiers(fee, [("X", 0.5), ("Y", 0.6)]).orderBy("status_code").collect()
    assert [(r[0], r[1]) for r in out] == [(1, "A"), (4, "B"), (5, "X"), (6, "Y")]


def test_delete_keeps_rows_where_the_test_is_null(spark):
    fee = spark.createDataFrame([(1, None, 0.2), (2, "P", 0.1)], "status_code long, status_nm string, fee_rate double")
    assert [r[0] for r in jobs.delete_fee_tier(fee, "P").collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_batches_equal_one_replay(spark, scratch, folder):
    src = data_dir(folder)
    cutoffs = jobs.middle_cutoffs(spark, src)
    model = replay_batches(src, cutoffs)
    got = {r["account_id"]: [r["balance_amt"], r["frozen_balance_amt"]]
           for r in jobs.incremental_ledger_batch(spark, src, _out(scratch, "inc"), cutoffs).collect()}
    assert got == model
    want = rows_of_spark(q.replay_ledger(spark, src))
    above = {"client_status": 10 ** 15, "transfer_operation": 10 ** 15, "trade_order": 10 ** 15, "trade": 10 ** 15}
    assert rows_of_spark(jobs.incremental_ledger_batch(spark, src, _out(scratch, "inc"), above)) == want


def test_register_catalog(spark):
    src = data_dir("sf0.001")
    out = {r["name"]: (r["kind"], r["row_count"]) for r in catalog.register_catalog(spark, src).collect()}
    assert out["trade"] == ("table", spark.read.parquet(f"{src}/trade.parquet").count())
    assert out["client_view"][0] == "view"
    assert spark.sql("SELECT count(*) FROM portfolio_value").first()[0] == out["portfolio_value"][1]
    assert spark.sql("SELECT mask_email('abcdef@x.org'), mask_text('abc')").first() == ("ab**ef@x.org", "***")


def test_replay_job_then_later_batch(spark, scratch):
    """Two folders cut from one table set by id: replay the first, apply the second on its snapshot."""
    src = data_dir("sf0.001")
    cutoffs = jobs.middle_cutoffs(spark, src)
    first, second = _out(scratch, "b1"), _out(scratch, "b2")
    for name in SCHEMAS:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name in cutoffs:
            key = F.col(df.columns[0])
            df.filter(key <= cutoffs[name]).write.parquet(f"{first}/{name}.parquet")
            # The later folder repeats a slice of the earlier rows: they must not count twice.
            df.filter(key > cutoffs[name] - 5).write.parquet(f"{second}/{name}.parquet")
        else:
            df.write.parquet(f"{first}/{name}.parquet")
            df.write.parquet(f"{second}/{name}.parquet")
    state = _out(scratch, "state")
    jobs.replay_job(spark, first, state)
    after, again = _out(scratch, "after"), _out(scratch, "again")
    got = rows_of_spark(jobs.apply_batch_job(spark, state, second, after))
    want = rows_of_spark(jobs.incremental_ledger_batch(spark, src, _out(scratch, "inc"), cutoffs))
    assert got == want
    assert rows_of_spark(jobs.apply_batch_job(spark, state, second, after)) == want
    # the same rows once more change nothing and write nothing
    assert rows_of_spark(jobs.apply_batch_job(spark, after, second, again)) == want
    for name in (*ledger_store.ADDED, *ledger_store.REPLACED, "seen_ids"):
        assert jobs.read_table(spark, again, name).count() == 0, name
    new_orders = jobs.read_table(spark, second, "trade_order.parquet").filter(f"order_id > {cutoffs['trade_order']}")
    assert 0 < jobs.read_table(spark, after, "orders").count() <= new_orders.count()
    ledger_store.compact(spark, again, _out(scratch, "base"))


def test_seen_ids_are_exact(spark):
    """Ids around the ends of bitmaps, missing and negative ones."""
    ids = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, 10 ** 12, -1, -32768, None]
    table = lambda values: spark.createDataFrame([(i,) for i in values], "id long")
    seen = ledger_store.seen_ids({"t": table(ids[::2])})
    left = [r.id for r in ledger_store.unseen(table(ids), "id", seen).collect()]
    assert sorted(left, key=str) == sorted(ids[1::2], key=str)


def test_loaded_tables_serve_the_queries(spark, scratch):
    out = _out(scratch, "loaded")
    jobs.load_raw_tables(spark, data_dir("sf0.001"), out)
    for query in (q.replay_ledger, q.venue_revenue):
        assert rows_of_spark(query(spark, out)) == rows_of_spark(query(spark, data_dir("sf0.001")))
    days = q.load(spark, out).raw("trade").select(F.to_date("transaction_dttm")).distinct().count()
    assert len(spark.read.parquet(f"{out}/trade").inputFiles()) <= 2 * days


def test_empty_table_counts_as_zero(spark, scratch):
    source = _out(scratch, "empty")
    for name in SCHEMAS:
        df = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (df.limit(0) if name == "trade" else df).write.parquet(f"{source}/{name}.parquet")
    rows = {r.table_name: r.rows_written for r in jobs.load_raw_tables(spark, source, _out(scratch, "none")).collect()}
    assert rows["trade"] == 0


def test_rows_added_to_a_folder_count_at_once(spark, scratch):
    source = _out(scratch, "grows")
    for name in SCHEMAS:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    before = q.net_transfers(spark, source).count(), q.replay_ledger(spark, source).agg(F.sum("balance_amt")).first()[0]
    new = spark.read.parquet(f"{source}/transfer_operation.parquet").filter(
        "account_id = 1 AND operation_code = 'REPLENISHMENT'").limit(1).withColumn("operation_id", F.lit(10 ** 9).cast("bigint"))
    amount = new.first()["operation_amt"]
    new.write.mode("append").parquet(f"{source}/transfer_operation.parquet")
    assert q.replay_ledger(spark, source).agg(F.sum("balance_amt")).first()[0] == before[1] + amount


def test_unreadable_history_fails_and_a_missing_one_is_empty(spark, scratch):
    from cambio.streaming import jobs as streams

    sink = _out(scratch, "history")
    assert streams.history_as_of(spark, sink).count() == 0
    os.makedirs(f"{sink}/history/batch_id=0/_temporary/0")  # what a stop in the first write leaves
    assert streams.history_as_of(spark, sink).count() == 0
    assert streams.history_as_of(spark, sink, before=0).count() == 0
    with open(f"{sink}/history/batch_id=0/part-0.parquet", "w") as f:
        f.write("not a table")  # made up: a damaged file
    with pytest.raises(Exception):
        streams.history_as_of(spark, sink).count()


def test_a_batch_settles_its_trades_once(spark):
    """What is written as postings is also what balances are made from, so trades aren't joined with orders again."""
    postings = jobs._replay(q.venue(spark, data_dir("sf0.001")).frames).postings
    assert "Join" not in postings._jdf.queryExecution().optimizedPlan().toString()
