"""Type-2 status histories, and checks on the arrival order of facts.

Versions are ordered by arrival (the row id, or the stage of an order), never
by time: a row that arrives later closes the version open before it even when
its own time is earlier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.operators.counting import named_in_trades
from cambio.operators.scans import prefix_scan

ACTIVATION_DELAY = "INTERVAL 5 SECONDS"

CLIENT_STATUS_COLUMNS = ["client_status_id", "client_id", "verified_flg", "frozen_flg", "status_code",
                         "valid_from", "valid_to"]


def client_status_history(client_status: DataFrame) -> DataFrame:
    """Each new row closes the client's open version at its own valid_from.

    A client holds a handful of versions, so the per-client window is small.
    The input valid_to (marker or NULL) is ignored.
    """
    rows = client_status.filter(F.col("client_id").isNotNull()).dropDuplicates(["client_status_id"])
    w = Window.partitionBy("client_id").orderBy("client_status_id")
    return rows.withColumn("valid_to", F.lead("valid_from").over(w)).select(*CLIENT_STATUS_COLUMNS)


def changed_client_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The versions that new status rows add to a history, and the open ones that they close."""
    new = changes.filter(F.col("client_id").isNotNull()).dropDuplicates(["client_status_id"]).join(
        history.select("client_status_id"), "client_status_id", "left_anti")
    open_rows = history.filter(F.col("valid_to").isNull()).join(new.select("client_id"), "client_id", "left_semi")
    return client_status_history(open_rows.select(*CLIENT_STATUS_COLUMNS).unionByName(
        new.select(*CLIENT_STATUS_COLUMNS)))


def merge_client_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """A history with new status rows merged in; closed versions pass through untouched."""
    changed = changed_client_versions(history, changes)
    kept = history.join(changed.select("client_status_id"), "client_status_id", "left_anti")
    return kept.select(*CLIENT_STATUS_COLUMNS).unionByName(changed)


def order_status_events(orders: DataFrame, decisions: DataFrame, trades: DataFrame) -> DataFrame:
    """(order_id, seq, order_status_code, valid_from) of every version, before closing.

    ``orders`` are the counted orders (order_id, order_dttm); ``decisions`` give
    each its ACTIVE or DENIED outcome; every trade naming an order, whatever its
    side or status, adds a COMPLETED version in transaction_id order.
    """
    o = orders.select("order_id", "order_dttm")
    pending = o.select("order_id", F.lit(1).alias("seq"), F.lit("PENDING").alias("order_status_code"),
                       F.col("order_dttm").alias("valid_from"))
    decided = o.join(decisions.select("order_id", "decision"), "order_id").select(
        "order_id", F.lit(2).alias("seq"), F.col("decision").alias("order_status_code"),
        (F.col("order_dttm") + F.expr(ACTIVATION_DELAY)).alias("valid_from"))
    named = named_in_trades(trades).join(o.select("order_id"), "order_id", "left_semi")
    w = Window.partitionBy("order_id").orderBy("transaction_id")
    completed = named.select(
        "order_id", (F.row_number().over(w) + 2).cast("int").alias("seq"),
        F.lit("COMPLETED").alias("order_status_code"), F.col("transaction_dttm").alias("valid_from"))
    return pending.unionByName(decided).unionByName(completed)


def active_versions(orders: DataFrame, decisions: DataFrame, trades: DataFrame) -> DataFrame:
    """The ACTIVE version of every admitted order, which its first trade closes; ``traded`` tells whether one did.

    The same versions as in order_status_history, without numbering all others.
    """
    active = decisions.filter(F.col("decision") == "ACTIVE").select("order_id")
    first = named_in_trades(trades).groupBy("order_id").agg(F.min_by("transaction_dttm", "transaction_id").alias("valid_to"))
    return orders.join(active, "order_id", "left_semi").join(first.withColumn("traded", F.lit(True)), "order_id", "left").withColumns({
        "order_status_code": F.lit("ACTIVE"), "valid_from": F.col("order_dttm") + F.expr(ACTIVATION_DELAY),
        "traded": F.coalesce("traded", F.lit(False))})


VERSION_COLUMNS = ["order_id", "seq", "order_status_code", "valid_from", "valid_to"]


def admission_versions(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """The PENDING version of every decided order and its ACTIVE or DENIED one, which is open."""
    placed, decided = F.col("order_dttm"), F.col("order_dttm") + F.expr(ACTIVATION_DELAY)

    def version(seq: int, code: Column, start: Column, end: Column) -> Column:
        return F.struct(F.lit(seq).alias("seq"), code.alias("order_status_code"), start.alias("valid_from"),
                        end.cast("timestamp_ntz").alias("valid_to"))

    return orders.select("order_id", "order_dttm").join(decisions.select("order_id", "decision"), "order_id").select(
        "order_id", F.inline(F.array(version(1, F.lit("PENDING"), placed, decided),
                                     version(2, F.col("decision"), decided, F.lit(None)))))


def completed_versions(history: DataFrame, trades: DataFrame) -> DataFrame:
    """The versions that later trades change: each named order's last one, now closed, and one COMPLETED per trade.

    Orders without a version in ``history`` are left out.
    """
    named = named_in_trades(trades)
    # a history may be a union of joins; its rows are dealt out anew, since adaptive plans can cut the parts of a union differently
    last = history.join(named.select("order_id"), "order_id", "left_semi").repartition("order_id").groupBy("order_id").agg(
        F.max(F.struct("seq", "order_status_code", "valid_from")).alias("_last"))
    w = Window.partitionBy("order_id").orderBy("transaction_id")
    rows = named.join(last, "order_id").withColumns(
        {"_nth": F.row_number().over(w), "_next": F.lead("transaction_dttm").over(w)})

    def version(seq: Column, code: Column, start: str, end: str) -> Column:
        return F.struct(seq.cast("int").alias("seq"), code.alias("order_status_code"), F.col(start).alias("valid_from"),
                        F.col(end).alias("valid_to"))

    closed = version(F.col("_last.seq"), F.col("_last.order_status_code"), "_last.valid_from", "transaction_dttm")
    completed = version(F.col("_last.seq") + F.col("_nth"), F.lit("COMPLETED"), "transaction_dttm", "_next")
    return rows.select("order_id", F.inline(F.when(F.col("_nth") == 1, F.array(closed, completed)).otherwise(
        F.array(completed)))).select(*VERSION_COLUMNS)


def close_versions(events: DataFrame, first_status_id: int = 0) -> DataFrame:
    """Close each version at the next one's valid_from and number the versions.

    order_status_id is unique and increases with seq within an order: the
    number of versions of all orders with a smaller order_id (a bucketed prefix
    sum, so no single task sees the whole table) plus seq, plus
    ``first_status_id`` for ids continuing a previous history.
    """
    w = Window.partitionBy("order_id").orderBy("seq")
    closed = events.withColumn("valid_to", F.lead("valid_from").over(w))
    counts = events.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = prefix_scan(counts, None, "order_id", "_n", "_before", inclusive=False)
    numbered = closed.join(offsets.select("order_id", "_before"), "order_id")
    status_id = F.coalesce(F.col("_before"), F.lit(0)) + F.col("seq") + F.lit(first_status_id)
    return numbered.select(status_id.cast("bigint").alias("order_status_id"), "order_id",
                           F.col("seq").cast("int").alias("seq"), "order_status_code", "valid_from", "valid_to")


def order_status_history(orders: DataFrame, decisions: DataFrame, trades: DataFrame) -> DataFrame:
    """Pending, then active or denied 5 s later, then completed at each trade."""
    return close_versions(order_status_events(orders, decisions, trades))


def last_status(history: DataFrame) -> DataFrame:
    """order_id and the order_status_code of its last version (highest seq)."""
    return history.groupBy("order_id").agg(
        F.max_by("order_status_code", "seq").alias("order_status_code"))


def inverted_status_intervals(history: DataFrame) -> DataFrame:
    """Versions whose valid_to is strictly before their valid_from, with the gap in seconds."""
    inv = history.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from")))
    gap = F.timestamp_diff("SECOND", F.col("valid_to"), F.col("valid_from"))
    return inv.select("order_id", "seq", "order_status_code", "valid_from", "valid_to",
                      gap.cast("bigint").alias("gap_seconds"))


# Per fact table: id column, time column, and the column within which times compare (None: whole table).
ARRIVAL_RULES = {
    "client_status": ("client_status_id", "valid_from", "client_id"),
    "transfer_operation": ("operation_id", "operation_dttm", None),
    "trade_order": ("order_id", "order_dttm", None),
    "trade": ("transaction_id", "transaction_dttm", None),
}


def late_rows(df: DataFrame, table: str, id_col: str, ts_col: str, within: str | None) -> DataFrame:
    """Rows whose time is earlier than the latest time of any row with a smaller id."""
    rows = df.dropDuplicates([id_col])
    keys = None
    if within:
        rows = rows.filter(F.col(within).isNotNull())
        keys = [within]
    rows = rows.select(*([within] if within else []), id_col, ts_col)
    scanned = prefix_scan(rows, keys, id_col, ts_col, "_prev_max", how="max", inclusive=False)
    late = scanned.filter(F.col(ts_col) < F.col("_prev_max"))
    lag = F.timestamp_diff("SECOND", F.col(ts_col), F.col("_prev_max"))
    return late.select(F.lit(table).alias("table_name"), F.col(id_col).alias("id"),
                       F.col(ts_col).alias("event_time"), F.col("_prev_max").alias("previous_max_time"),
                       lag.cast("bigint").alias("lag_seconds"))


def late_arrivals(frames: dict[str, DataFrame]) -> DataFrame:
    """Late rows of the four fact tables."""
    parts = [late_rows(frames[name], name, *rule) for name, rule in ARRIVAL_RULES.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_deliveries(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, copies) for ids that occur on two or more rows of a table."""
    parts = []
    for name, df in frames.items():
        key = df.columns[0]
        parts.append(df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(
            F.col("copies") >= 2).select(F.lit(name).alias("table_name"),
                                         F.col(key).cast("bigint").alias("id"), "copies"))
    return reduce(DataFrame.unionByName, parts)
