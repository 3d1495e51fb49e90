"""Streams in small files, stopped and started again, against the batch results."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cambio.operators.history import VERSION_COLUMNS, admission_versions, completed_versions
from cambio.plans import queries as q
from cambio.streaming import jobs as streams
from cambio.sources.schemas import SCHEMAS
from tests.conftest import data_dir
from tests.helpers import rows_of_spark


def _deliver(spark, rows, into: str) -> None:
    """Two files cut by id; the second repeats the end of the first."""
    key = rows.columns[0]
    middle = rows.approxQuantile(key, [0.5], 0.01)[0]
    rows.filter(F.col(key) <= middle).coalesce(1).write.parquet(f"{into}/a")
    rows.filter(F.col(key) > middle - 5).coalesce(1).write.parquet(f"{into}/b")


def _stream(start, spark, rows, scratch: str) -> str:
    """Run a stream over the first file, start it again for the second, and return its output folder."""
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    _deliver(spark, rows, f"{base}/all")
    for name in ("a", "b"):
        spark.read.parquet(f"{base}/all/{name}").coalesce(1).write.parquet(f"{base}/in/{name}")
        start(f"{base}/in/*", f"{base}/out", f"{base}/progress").awaitTermination()
    return f"{base}/out"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_and_trades_streamed_give_the_batch_history(spark, scratch, folder):
    venue = q.venue(spark, data_dir(folder))
    t = venue.t
    funds = q.apply_transfers(spark, data_dir(folder))
    admitted = _stream(lambda *to: streams.stream_order_admission(
        spark, to[0], t.account, t.raw("client_status"), t.fee_rate, funds, *to[1:]), spark, t.raw("trade_order"), scratch)
    decisions = streams.read_batches(spark, admitted, "decisions").drop("batch_id")
    assert rows_of_spark(decisions) == rows_of_spark(venue.state.decisions.select(*decisions.columns))
    versions = streams.read_batches(spark, admitted, "order_versions").select(*VERSION_COLUMNS)
    settled = _stream(lambda *to: streams.stream_settlement(
        spark, to[0], venue.counted, t.account, venue.fees, versions, *to[1:]), spark, t.raw("trade"), scratch)
    assert rows_of_spark(streams.settled_order_versions(spark, settled, versions)) == rows_of_spark(
        venue.order_history.select(*VERSION_COLUMNS))
    postings = streams.read_batches(spark, settled, "postings").drop("batch_id")
    assert rows_of_spark(postings) == rows_of_spark(venue.state.postings.select(*postings.columns))


def test_a_batch_writes_only_the_client_it_touches(spark, scratch):
    rows = q.load(spark, data_dir("sf0.001")).raw("client_status")
    last = rows.agg(F.max("client_status_id")).first()[0]
    out = os.path.join(scratch, f"history-{uuid.uuid4().hex[:8]}")
    start = lambda: streams.stream_client_history(spark, f"{out}/in/*", f"{out}/out", f"{out}/progress")
    rows.filter(F.col("client_status_id") < last).coalesce(1).write.parquet(f"{out}/in/a")
    start().awaitTermination()
    rows.filter(F.col("client_status_id") == last).coalesce(1).write.parquet(f"{out}/in/b")
    start().awaitTermination()
    written = streams.read_batches(spark, f"{out}/out", "history").filter("batch_id = 1")
    client = rows.filter(F.col("client_status_id") == last).first()["client_id"]
    assert {r["client_id"] for r in written.collect()} == {client}
    assert written.count() <= 2
    assert rows_of_spark(streams.history_as_of(spark, f"{out}/out")) == rows_of_spark(
        q.client_status_history(spark, data_dir("sf0.001")))


def test_a_keyed_table_is_written_whole_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "WHOLE_EVERY", 2)
    sink, schema = os.path.join(scratch, f"keyed-{uuid.uuid4().hex[:8]}"), "id bigint, v bigint"
    for batch_id, row in enumerate([(1, 10), (2, 20), (1, 11), (3, 30)]):
        streams.upsert_batch(spark.createDataFrame([row], schema), sink, "t", batch_id, schema, ["id"])
    assert rows_of_spark(streams.read_batches(spark, sink, "t").filter("batch_id = 2").select("id", "v")) == [(1, 11), (2, 20)]
    assert rows_of_spark(streams.current_rows(spark, sink, "t", schema, ["id"])) == [(1, 11), (2, 20), (3, 30)]
    assert rows_of_spark(streams.current_rows(spark, sink, "t", schema, ["id"], before=2)) == [(1, 10), (2, 20)]


def test_rows_without_an_id_are_all_checked(spark, tmp_path):
    """Two made-up transfers without an id: the second one's unknown code is reported as well."""
    from cambio.streaming import jobs as streams

    schema = SCHEMAS["transfer_operation"]
    rows = [(None, 1, code, 1, "w", None) for code in ("REPLENISHMENT", "REFUND")] + [(5, 1, "REFUND", 1, "w", None)] * 2
    names = ["operation_id", "account_id", "operation_code", "operation_amt", "external_wallet_no", "operation_dttm"]
    df = spark.createDataFrame(rows, "operation_id long, account_id long, operation_code string, operation_amt int, "
                                     "external_wallet_no string, operation_dttm timestamp_ntz").toDF(*names)
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{tmp_path}/in")
    accounts = spark.createDataFrame([(1, 1)], "account_id long, currency_id long")
    streams.stream_quarantine(spark, f"{tmp_path}/in", "transfer_operation", accounts, accounts.select("currency_id"),
                              f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    found = streams.read_batches(spark, f"{tmp_path}/out", "violations").filter("rule LIKE '%code%'")
    assert sorted((r.row_id or 0 for r in found.collect())) == [0, 5]
    kept = streams.read_batches(spark, f"{tmp_path}/out", "quarantine_transfer_operation")
    assert kept.count() == 3


def test_versions_of_several_sources_are_completed(spark, tmp_path):
    """Stored versions and those of an earlier batch, joined by shuffles as large tables are."""
    time = F.timestamp_seconds(F.col("id")).cast("timestamp_ntz")

    def stored(n: int, **columns):
        path = f"{tmp_path}/{uuid.uuid4().hex}"
        spark.range(n).select(*[c.alias(name) for name, c in columns.items()]).write.parquet(path)
        return spark.read.parquet(path)

    i, nothing = F.col("id"), F.lit(None).cast("timestamp_ntz")
    orders, decisions = stored(2000, order_id=i, order_dttm=time), stored(2000, order_id=i, decision=F.lit("ACTIVE"))
    earlier = stored(3, order_id=i, seq=F.lit(3), order_status_code=F.lit("COMPLETED"), valid_from=time, valid_to=nothing)
    trades = stored(1000, transaction_id=i, order_a_id=i, order_b_id=i + 999, transaction_dttm=time)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = completed_versions(admission_versions(orders, decisions).unionByName(earlier), trades).collect()
    finally:
        spark.conf.set(name, before)
    rows = {}
    for r in sorted(found):
        rows.setdefault(r["order_id"], []).append((r["seq"], r["order_status_code"], r["valid_to"] is None))
    once = [(2, "ACTIVE", False), (3, "COMPLETED", True)]
    again = [(3, "COMPLETED", False), (4, "COMPLETED", True)]
    twice = [(2, "ACTIVE", False), (3, "COMPLETED", False), (4, "COMPLETED", True)]
    assert rows == {i: again if i < 3 else twice if i == 999 else once for i in range(1999)}
