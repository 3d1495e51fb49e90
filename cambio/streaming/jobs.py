"""Structured Streaming jobs that keep the ledger current as fact files arrive.

Each job reads a folder of Parquet files as a stream with the table's declared
schema, keeps its progress in a checkpoint folder and never sets a watermark:
a late ledger row must never be dropped. Repeated deliveries are removed with
a streaming dropDuplicates on the row id, whose state is restored with the
checkpoint, so a row delivered again in a later file counts once.

Outputs are written per micro-batch into ``<sink>/<table>/batch_id=<n>``. A
batch that is run again after a failure keeps the folders it had completed and
writes the missing ones, so it adds no row twice. Keyed tables (balances, status
versions) are upserted: a batch writes the rows it changes, and now and then the
whole table, so that readers merge a bounded number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambio.functions.money import BALANCE_TYPE, round12
from cambio.operators import quality
from cambio.operators.admission import admit_orders
from cambio.operators.counting import TRANSFER_CODES, valid_orders
from cambio.operators.history import (
    CLIENT_STATUS_COLUMNS, admission_versions, changed_client_versions, completed_versions)
from cambio.operators.ledger import order_reserve
from cambio.operators.settlement import settle_trades
from cambio.session import has_files, path_state
from cambio.sources.schemas import SCHEMAS

# Every so many batches an upserted table is written whole.
WHOLE_EVERY = 50


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_path(sink: str, table: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, sink: str, table: str, batch_id: int) -> None:
    """Write one output of a batch unless an earlier attempt completed it.

    Files appear when a write commits. A stop within that moment leaves files
    without the success marker; they are never deleted here, so it fails.
    """
    spark, path = df.sparkSession, batch_path(sink, table, batch_id)
    if path_state(spark, f"{path}/_SUCCESS") is not None:
        return
    if has_files(spark, f"{path}/part-*"):
        raise RuntimeError(f"{path} is half written: move it away, then start the stream again")
    df.write.mode("append").parquet(path)


def read_batches(spark: SparkSession, sink: str, table: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame:
    """All batch folders of one output (with their batch_id), optionally only earlier batches.

    With a schema, an output that no batch has written yet is empty. Any other
    fault in reading it is raised, so that a batch never builds on missing rows.
    """
    path = f"{sink.rstrip('/')}/{table}"
    if schema is not None and path_state(spark, path) is None:
        return spark.createDataFrame([], f"{schema}, batch_id int")
    # with its schema, a folder in which a first write stopped is empty
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, batch_id int")
    df = reader.parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def upsert_batch(changed: DataFrame, sink: str, table: str, batch_id: int, schema: str, keys: list[str]) -> None:
    """Write the rows a batch adds to or changes in a keyed table; every WHOLE_EVERY batches, all its rows."""
    if batch_id and batch_id % WHOLE_EVERY == 0:
        rest = current_rows(changed.sparkSession, sink, table, schema, keys, before=batch_id)
        changed = changed.unionByName(rest.join(changed.select(*keys), keys, "left_anti"))
    write_batch(changed, sink, table, batch_id)


def current_rows(spark: SparkSession, sink: str, table: str, schema: str, keys: list[str],
                 before: int | None = None) -> DataFrame:
    """An upserted table as it stands: for every key, its row from the latest batch (before ``before``, if given)."""
    rows = read_batches(spark, sink, table, schema, before)
    last = rows.agg(F.max("batch_id")).scalar() if before is None else F.lit(before - 1)
    recent = rows.filter(F.col("batch_id") >= last - last % WHOLE_EVERY)
    columns = [c for c in rows.columns if c != "batch_id"]
    return recent.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.max_by(F.struct(*columns), "batch_id").alias("_row")).select("_row.*")


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# Balances -------------------------------------------------------------------

def stream_balances(spark: SparkSession, source: str, account: DataFrame, sink: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Balance of every account that counted transfers moved, upserted after each batch.

    A stateful streaming aggregation in update mode: only accounts that moved
    in a batch are written, and the state holds one row per account.
    """
    tr = read_stream(spark, source, "transfer_operation", files_per_batch)
    counted = tr.filter(F.col("operation_code").isin(*TRANSFER_CODES)).dropDuplicates(["operation_id"])
    counted = counted.join(account.select("account_id"), "account_id", "left_semi")
    signed = F.when(F.col("operation_code") == "REPLENISHMENT", F.col("operation_amt")).otherwise(
        -F.col("operation_amt")).cast(BALANCE_TYPE)
    sums = counted.groupBy("account_id").agg(F.sum(signed).alias("moved"))
    opening = account.select("account_id", "balance_amt")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        balances = batch.join(opening, "account_id").select(
            "account_id", (F.col("balance_amt") + F.col("moved")).cast(BALANCE_TYPE).alias("balance_amt"))
        upsert_batch(balances, sink, "balances", batch_id, MOVED_SCHEMA, ["account_id"])

    return _start(sums, upsert, checkpoint, "update", available_now)


MOVED_SCHEMA = "account_id bigint, balance_amt decimal(22,12)"


def current_balances(spark: SparkSession, sink: str) -> DataFrame:
    """account_id, balance_amt of every account moved so far."""
    return current_rows(spark, sink, "balances", MOVED_SCHEMA, ["account_id"])


# Client status history --------------------------------------------------------

HISTORY_SCHEMA = ("client_status_id bigint, client_id bigint, verified_flg boolean, frozen_flg boolean, "
                  "status_code bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")


def history_as_of(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The merged history, after all batches or after those before ``before``."""
    return current_rows(spark, sink, "history", HISTORY_SCHEMA, ["client_status_id"], before).select(
        *CLIENT_STATUS_COLUMNS)


def stream_client_history(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge arriving status rows: each closes its client's open version and becomes the open one.

    A batch writes only new rows and the versions they close.
    """
    rows = read_stream(spark, source, "client_status", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = changed_client_versions(history_as_of(spark, sink, before=batch_id), batch)
        upsert_batch(changed, sink, "history", batch_id, HISTORY_SCHEMA, ["client_status_id"])

    return _start(rows, merge, checkpoint, "append", available_now)


# Order admission ---------------------------------------------------------------

FUNDS_SCHEMA = "account_id bigint, balance_amt decimal(22,12), frozen_balance_amt decimal(22,12)"
VERSION_SCHEMA = ("order_id bigint, seq int, order_status_code string, valid_from timestamp_ntz, "
                  "valid_to timestamp_ntz")


def stream_order_admission(spark: SparkSession, source: str, account: DataFrame, client_status: DataFrame,
                           fee_rate: DataFrame, balances: DataFrame, sink: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Admit arriving orders against balances carried from batch to batch.

    ``balances`` are the balances after transfers (static). Each batch stores
    its new orders, decides them as ``admit_orders`` does, so that a busy client
    is spread over many tasks, and writes their decisions, their PENDING and
    ACTIVE or DENIED versions, and the funds of the accounts they were paid from.
    """
    orders = valid_orders(read_stream(spark, source, "trade_order", files_per_batch))

    def admit(batch: DataFrame, batch_id: int) -> None:
        # Stored rows are read in the caller's session: a micro-batch's own can't adapt its plans.
        write_batch(batch, sink, "orders", batch_id)
        new = spark.read.schema(SCHEMAS["trade_order"]).parquet(batch_path(sink, "orders", batch_id))
        moved = current_rows(spark, sink, "funds", FUNDS_SCHEMA, ["account_id"], before=batch_id)
        funds = balances.join(moved, "account_id", "left_anti").unionByName(moved)
        write_batch(admit_orders(order_reserve(new, account, client_status, fee_rate), account, funds),
                    sink, "decisions", batch_id)
        decided = spark.read.parquet(batch_path(sink, "decisions", batch_id))
        write_batch(admission_versions(new, decided), sink, "order_versions", batch_id)
        after = decided.groupBy("account_id").agg(F.max_by(F.struct(
            F.col("own_balance_after").alias("balance_amt"),
            F.col("own_frozen_after").alias("frozen_balance_amt")), "order_id").alias("_f"))
        upsert_batch(after.select("account_id", "_f.*"), sink, "funds", batch_id, FUNDS_SCHEMA, ["account_id"])

    return _start(orders, admit, checkpoint, "append", available_now)


# Settlement -----------------------------------------------------------------

def stream_settlement(spark: SparkSession, source: str, counted: DataFrame, account: DataFrame, fees: DataFrame,
                      order_versions: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Postings of arriving trades, and the status versions that they close and open.

    ``order_versions`` are the versions that admission wrote (static); a batch
    continues them and those of earlier batches.
    """
    trades = read_stream(spark, source, "trade", files_per_batch).dropDuplicates(["transaction_id"])

    def settle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, "trades", batch_id)
        new = spark.read.schema(SCHEMAS["trade"]).parquet(batch_path(sink, "trades", batch_id))
        write_batch(settle_trades(new, counted, account, fees), sink, "postings", batch_id)
        earlier = current_rows(spark, sink, "order_versions", VERSION_SCHEMA, ["order_id", "seq"], before=batch_id)
        upsert_batch(completed_versions(order_versions.unionByName(earlier), new), sink, "order_versions", batch_id,
                     VERSION_SCHEMA, ["order_id", "seq"])

    return _start(trades, settle, checkpoint, "append", available_now)


def settled_order_versions(spark: SparkSession, sink: str, order_versions: DataFrame) -> DataFrame:
    """All status versions after settlement: those that admission wrote, as the streamed trades changed them."""
    changed = current_rows(spark, sink, "order_versions", VERSION_SCHEMA, ["order_id", "seq"])
    return order_versions.join(changed, ["order_id", "seq"], "left_anti").unionByName(changed)


# Revenue --------------------------------------------------------------------

def stream_venue_revenue(spark: SparkSession, source: str, orders: DataFrame, account: DataFrame,
                         client: DataFrame, history: DataFrame, fee_rate: DataFrame, currency: DataFrame,
                         sink: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Unrounded spread and fee sums per coin of each batch, and the running totals after it."""
    from cambio.plans import reports

    trades = read_stream(spark, source, "trade", files_per_batch).dropDuplicates(["transaction_id"])

    def add(batch: DataFrame, batch_id: int) -> None:
        base = reports._revenue_base(batch, orders, account, client, currency)
        terms = reports._revenue_terms(reports._as_of_rates(base, history, fee_rate))
        part = terms.groupBy("coin").agg(F.sum("_spread").cast("decimal(38,16)").alias("spread"),
                                         F.sum("_fee").cast("decimal(38,16)").alias("fee"))
        write_batch(part, sink, "partials", batch_id)
        totals = read_batches(spark, sink, "partials").filter(F.col("batch_id") <= batch_id)
        write_batch(revenue_totals(totals), sink, "totals", batch_id)

    return _start(trades, add, checkpoint, "append", available_now)


def revenue_totals(partials: DataFrame) -> DataFrame:
    """Sum per-batch partials per coin and round to 12 places on output."""
    agg = partials.groupBy("coin").agg(round12(F.sum("spread")).cast(BALANCE_TYPE).alias("spread"),
                                       round12(F.sum("fee")).cast(BALANCE_TYPE).alias("fee"))
    return agg.select("coin", "spread", "fee", (F.col("spread") + F.col("fee")).cast(BALANCE_TYPE).alias("total"))


# Quarantine -------------------------------------------------------------------

def stream_quarantine(spark: SparkSession, source: str, table: str, account: DataFrame, currency: DataFrame,
                      sink: str, checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Route each arriving row of transfer_operation or trade_order to clean or quarantine."""
    key = SCHEMAS[table].fields[0].name
    rows = read_stream(spark, source, table, files_per_batch)
    # rows without an id are no repeats of one another
    rows = rows.filter(F.col(key).isNotNull()).dropDuplicates([key]).union(rows.filter(F.col(key).isNull()))
    refs = [r for r in quality.FOREIGN_KEYS if r[0] == table]
    parents = {"account": account, "currency": currency}

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rules = (quality.not_null_rules(batch, table) + quality.range_rules(table) + quality.allowed_rules(table)
                 + quality.width_rules(table))
        found = [quality._row_rules(batch, table, rules)]
        frames = {table: batch, **parents}
        found.append(quality.check_foreign_key(frames, refs))
        violations = found[0].unionByName(found[1]).distinct()
        write_batch(violations, sink, "violations", batch_id)
        bad = violations.select("row_id").distinct()
        reported = F.col(key).eqNullSafe(F.col("row_id"))
        write_batch(batch.join(bad, reported, "left_anti"), sink, f"clean_{table}", batch_id)
        write_batch(batch.join(bad, reported, "left_semi"), sink, f"quarantine_{table}", batch_id)
        batch.unpersist()

    return _start(rows, route, checkpoint, "append", available_now)

