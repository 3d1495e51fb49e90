"""Batch jobs that read an input folder and write snapshots to an output folder.

Jobs never write into the folder they read and never replace a table. A job that
stopped half way is run again with the same folders: it keeps the tables it had
finished and writes the missing ones; once all are there, a rerun changes nothing.
An output folder notes what it was written from and refuses other input. Fact
tables are partitioned by day. Query-style wrappers taking ``(spark, folder)``
write into a fresh folder under the session's checkpoint folder, the shared
location a cluster names in spark.checkpoint.dir.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators import accounts, expiry, liabilities, matching, quality, session
from cambio.operators.changes import delete_where, insert_rows, update_where
from cambio.operators.constraints import Change, refused
from cambio.operators.replay import LedgerState, replay
from cambio.operators.settlement import settle_trades
from cambio.plans import reports
from cambio.plans.ledger_store import read_ledger, seen_ids, unseen, write_ledger
from cambio.plans.queries import Venue, venue as open_venue
from cambio.session import checkpoint_dir
from cambio.sources import text_files
from cambio.sources.outputs import claim_folder, read_table, write_table
from cambio.sources.schemas import EVENT_TIME, FACT_TABLES, KEYS, SCHEMAS, TABLE_NAMES
from cambio.sources.tables import open_as_null, read_table as read_delivered


#: Tables whose rows arrive in batches.
FACTS = ("client_status", "transfer_operation", "trade_order", "trade")


class OverlappingFolders(ValueError):
    """The output folder is the input folder, or inside it, or contains it."""


class ValidationFailed(RuntimeError):
    """Strict validation found violations; nothing was written."""


def _norm(path: str) -> str:
    return os.path.abspath(path.replace("file://", "")).rstrip("/") + "/"


def ensure_separate(input_folder: str, output_folder: str) -> None:
    a, b = _norm(input_folder), _norm(output_folder)
    if a.startswith(b) or b.startswith(a):
        raise OverlappingFolders(f"refusing to write {output_folder} over input {input_folder}")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder for a job's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cambio-{name}-{uuid.uuid4().hex[:12]}"


# Loading -------------------------------------------------------------------

def load_raw_tables(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Check schemas, keep one row per id, mark open versions NULL, write typed tables.

    Every schema is checked before anything is written. Returns (table_name,
    rows_read, rows_written), the latter counted in the tables just written.
    """
    ensure_separate(input_folder, output_folder)
    tables = {name: read_delivered(spark, input_folder, name) for name in TABLE_NAMES}
    claim_folder(spark, "load", output_folder, input_folder)
    return _write_typed(tables, output_folder)


def _write_typed(raw: dict[str, DataFrame], output_folder: str) -> DataFrame:
    """Write every table with one row per id and open versions as NULL; count what was read and written."""
    spark, counts = raw["account"].sparkSession, []
    for name in TABLE_NAMES:
        df, key = raw[name], KEYS[name]
        kept = df.dropDuplicates([key])
        if name == "client_status":
            kept = open_as_null(kept)
        write_table(kept, output_folder, name, EVENT_TIME.get(name) if name in FACT_TABLES else None)
        count = lambda rows, what: rows.agg(F.count(F.lit(1)).alias(what))
        counts.append(count(df, "rows_read").crossJoin(count(read_table(spark, output_folder, name), "rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def load_text_tables(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Load all tables from text files as ``load_raw_tables`` does from typed ones; return the loaded orders.

    Every value is checked before anything is written.
    """
    ensure_separate(input_folder, output_folder)
    texts = {name: text_files.read_text(spark, input_folder, name) for name in TABLE_NAMES}
    text_files.check_readable(texts)
    claim_folder(spark, "text", output_folder, input_folder)
    _write_typed({name: text_files.typed(text, name) for name, text in texts.items()}, output_folder)
    return read_delivered(spark, output_folder, "trade_order")


def load_raw_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    return load_raw_tables(spark, folder, scratch_folder(spark, "typed"))


# Validation ---------------------------------------------------------------

def validate_job(spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False) -> DataFrame:
    """Run every rule; in strict mode fail before writing; else write violations, clean and quarantined rows."""
    ensure_separate(input_folder, output_folder)
    frames = {name: read_delivered(spark, input_folder, name) for name in TABLE_NAMES}
    violations = quality.validate_tables(frames)
    if strict and violations.limit(1).count() > 0:
        raise ValidationFailed("violations found; nothing written")
    claim_folder(spark, "validate", output_folder, input_folder)
    write_table(violations, output_folder, "violations")
    violations = read_table(spark, output_folder, "violations")
    for name, df in frames.items():
        key = KEYS[name]
        bad = violations.filter(F.col("table_name") == name).groupBy("row_id").agg(
            F.sort_array(F.collect_set("rule")).alias("rules"))
        tagged = df.join(bad, df[key].eqNullSafe(bad["row_id"]), "left").drop("row_id")
        write_table(tagged.filter(F.col("rules").isNull()).drop("rules").dropDuplicates([key]),
                    output_folder, f"clean/{name}")
        write_table(tagged.filter(F.col("rules").isNotNull()), output_folder, f"quarantine/{name}")
    return violations


# Ledger replay -------------------------------------------------------------

def _replay(frames: dict[str, DataFrame], previous: LedgerState | None = None) -> LedgerState:
    return replay(frames["account"], frames["fee_rate"], frames["client_status"], frames["transfer_operation"],
                  frames["trade_order"], frames["trade"], previous=previous, keep_postings=True)


def _delivered(frames: dict[str, DataFrame], state: LedgerState) -> DataFrame:
    """The ids that a later batch must not count again."""
    return seen_ids({"client_status": state.client_history.select("client_status_id"), "trade_order": state.orders.select("order_id"),
                     "transfer_operation": frames["transfer_operation"].select("operation_id"),
                     "trade": frames["trade"].select("transaction_id")})


def _write_base(frames: dict[str, DataFrame], folder: str) -> LedgerState:
    """Replay the whole ledger and write it as a base snapshot."""
    state = _replay(frames)
    write_ledger(state, _delivered(frames, state), folder)
    return state


def _write_batch(spark: SparkSession, frames: dict[str, DataFrame], previous_folder: str, folder: str) -> DataFrame:
    """Apply the facts not seen before on top of a ledger and write what they add or change; return all balances."""
    previous, seen = read_ledger(spark, previous_folder)
    new = {name: unseen(df, KEYS[name], seen.filter(F.col("table_name") == name)) if name in FACTS else df
           for name, df in frames.items()}
    changes = _replay(new, previous).changes
    write_ledger(changes, _delivered(new, changes), folder, previous_folder)
    return read_ledger(spark, folder)[0].balances


def replay_job(spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False) -> DataFrame:
    """Validate, replay the whole ledger and write balances, histories, decisions and postings."""
    ensure_separate(input_folder, output_folder)
    validate_job(spark, input_folder, f"{output_folder.rstrip('/')}/quality", strict)
    frames = {name: read_delivered(spark, input_folder, name) for name in TABLE_NAMES}
    state = _write_base(frames, output_folder)
    write_table(state.order_history, output_folder, "order_history")
    return read_table(spark, output_folder, "balances")


def _batch(frames: dict[str, DataFrame], cutoffs: dict[str, int], later: bool) -> dict[str, DataFrame]:
    out = dict(frames)
    for name, cut in cutoffs.items():
        key = F.col(KEYS[name])
        out[name] = frames[name].filter(key > cut if later else key <= cut)
    return out


def incremental_ledger_batch(spark: SparkSession, input_folder: str, output_folder: str,
                             cutoffs: dict[str, int]) -> DataFrame:
    """Run 1 replays ids up to the cutoffs and writes its ledger; run 2 reads that and the later rows and writes what changes."""
    ensure_separate(input_folder, output_folder)
    frames = {name: read_delivered(spark, input_folder, name) for name in TABLE_NAMES}
    base = f"{output_folder.rstrip('/')}/run1"
    _write_base(_batch(frames, cutoffs, later=False), base)
    return _write_batch(spark, _batch(frames, cutoffs, later=True), base, f"{output_folder.rstrip('/')}/run2")


def middle_cutoffs(spark: SparkSession, folder: str) -> dict[str, int]:
    """Cutoffs halfway through each fact table's id range (one small aggregate per table)."""
    out = {}
    for name in FACTS:
        key = KEYS[name]
        row = read_delivered(spark, folder, name).agg(F.min(key), F.max(key)).first()
        out[name] = int((row[0] + row[1]) // 2)
    return out


def incremental_ledger_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_ledger_batch(spark, folder, scratch_folder(spark, "incremental"),
                                    middle_cutoffs(spark, folder))


# Accounts --------------------------------------------------------------------

def repair_accounts_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Give every client one account per currency and carry transfers and orders over to it.

    Writes ``account``, ``transfer_operation`` and ``trade_order`` as new
    snapshots, ``account_changes``, and in ``orphaned_rows`` the transfers and
    orders that still name a deleted account. Returns the accounts with their change.
    """
    ensure_separate(input_folder, output_folder)
    account, client, currency = (read_delivered(spark, input_folder, n) for n in ("account", "client", "currency"))
    repaired, replaced, invalid = accounts.repair_accounts(account, client, currency)
    write_table(repaired, output_folder, "account_changes")
    changes = read_table(spark, output_folder, "account_changes")
    write_table(changes.drop("change"), output_folder, "account")
    orphans = []
    for name in ("transfer_operation", "trade_order"):
        rows = read_delivered(spark, input_folder, name)
        write_table(accounts.with_merged_accounts(rows, replaced), output_folder, name, EVENT_TIME[name])
        orphans.append(rows.join(invalid, "account_id", "left_semi").select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"), "account_id").distinct())
    write_table(orphans[0].unionByName(orphans[1]), output_folder, "orphaned_rows")
    return changes


def repair_accounts_query(spark: SparkSession, folder: str) -> DataFrame:
    return repair_accounts_job(spark, folder, scratch_folder(spark, "accounts"))


# Matching session --------------------------------------------------------------

def matching_session_job(venue: Venue, output_folder: str, max_rounds: int | None = 10) -> DataFrame:
    """Match the venue's open book, settle the new trades and return every account's balances.

    Writes the new trades, their postings, the order status versions they
    change and the account snapshot. Each step reads the trades just written.
    """
    spark, t = venue.t.spark, venue.t
    proposed = matching.match_orders(venue.book, max_rounds)
    write_table(session.number_trades(proposed, t.raw("trade")), output_folder, "trade")
    trades = read_table(spark, output_folder, "trade")
    write_table(settle_trades(trades, venue.book, t.account, venue.fees), output_folder, "postings")
    write_table(session.complete_orders(venue.order_history, trades), output_folder, "order_status_changes")
    write_table(session.balances_after_session(venue.state.balances, read_table(spark, output_folder, "postings"),
                                               trades, venue.book), output_folder, "balances")
    return read_table(spark, output_folder, "balances")


def run_matching_session_query(spark: SparkSession, folder: str) -> DataFrame:
    return matching_session_job(open_venue(spark, folder), scratch_folder(spark, "session"))


def release_expired_job(venue: Venue, output_folder: str, as_of: str) -> DataFrame:
    """End the open orders that expired before ``as_of``, give their reserves back and return every account's balances.

    Writes the ended orders with their reserves, the status versions they
    change and the account snapshot. Decisions made earlier stay as they are.
    """
    spark = venue.t.spark
    claim_folder(spark, f"expiry as of {as_of}", output_folder)
    expired = reports.expired_open_orders(venue.book, as_of)
    write_table(expiry.expired_reserves(expired, venue.decisions), output_folder, "expired_orders")
    expired = read_table(spark, output_folder, "expired_orders")
    write_table(expiry.expire_orders(venue.order_history, expired, as_of), output_folder, "order_status_changes")
    write_table(expiry.balances_after_release(venue.state.balances, expired), output_folder, "balances")
    return read_table(spark, output_folder, "balances")


def release_expired_orders_query(spark: SparkSession, folder: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    return release_expired_job(open_venue(spark, folder), scratch_folder(spark, "expiry"), as_of)


# Proof of liabilities ------------------------------------------------------------

def liabilities_job(venue: Venue, output_folder: str) -> DataFrame:
    """Write every node of the trees over all accounts (``nodes_*``) and return the roots to publish.

    ``operators.liabilities.account_proofs`` answers from the nodes what a client
    needs to check an account.
    """
    spark = venue.t.spark
    claim_folder(spark, "proof of liabilities", output_folder)

    def store(df: DataFrame, name: str) -> DataFrame:
        write_table(df, output_folder, name)
        return read_table(spark, output_folder, name)

    nodes = liabilities.build_trees(liabilities.leaves(venue.state.balances, venue.t.account, venue.t.currency), store)
    write_table(liabilities.published_roots(nodes, venue.t.currency), output_folder, "roots")
    return read_table(spark, output_folder, "roots")


def proof_of_liabilities_query(spark: SparkSession, folder: str) -> DataFrame:
    return liabilities_job(open_venue(spark, folder), scratch_folder(spark, "liabilities"))


# Price sketches ------------------------------------------------------------------

def price_sketches_job(venue: Venue, output_folder: str) -> DataFrame:
    """Write a sketch of the prices of each trading pair and day; ``reports.quartiles_of_days`` answers from them."""
    write_table(reports.daily_price_sketches(venue.counted, venue.order_history, venue.t.currency), output_folder,
                "price_sketches")
    return venue.t.spark.read.parquet(f"{output_folder.rstrip('/')}/price_sketches")


def price_quartiles_of_days_query(spark: SparkSession, folder: str, first_day: str = "2024-03-01",
                                  last_day: str = "2024-03-31") -> DataFrame:
    sketches = price_sketches_job(open_venue(spark, folder), scratch_folder(spark, "sketches"))
    return reports.quartiles_of_days(sketches, first_day, last_day)


# Changes to tables (insert, update, delete as new snapshots) ------------------

def change_table_job(spark: SparkSession, input_folder: str, output_folder: str, name: str,
                     change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a change (see ``operators.changes``) to one table and write the result as a new snapshot."""
    ensure_separate(input_folder, output_folder)
    write_table(change(read_delivered(spark, input_folder, name)), output_folder, name, EVENT_TIME.get(name))
    return read_table(spark, output_folder, name)


def checked_changes_job(spark: SparkSession, input_folder: str, output_folder: str, changes: list[Change]) -> DataFrame:
    """Apply changes to any tables in the order given and refuse each that breaks a key, reference, range or other rule.

    Writes what every change did (``changes``), the refused ones with the rules
    they break (``refused_changes``, which is returned), and the changed tables
    as new snapshots. Each change sees the tables as the earlier ones left them.
    """
    ensure_separate(input_folder, output_folder)
    frames = {name: read_delivered(spark, input_folder, name) for name in TABLE_NAMES}
    claim_folder(spark, " ".join(f"{c.action}:{c.table}" for c in changes), output_folder, input_folder)
    parts = []
    for i, change in enumerate(changes):
        name = f"changes/{i:03}_{change.action}_{change.table}"
        write_table(change.judge(frames), output_folder, name)
        judged = read_table(spark, output_folder, name)
        frames[change.table] = change.apply(frames[change.table], judged)
        parts.append(refused(change, judged))
    for name in sorted({change.table for change in changes}):
        write_table(frames[name], output_folder, name, EVENT_TIME.get(name))
    write_table(reduce(DataFrame.unionByName, parts), output_folder, "refused_changes")
    return read_table(spark, output_folder, "refused_changes")


def insert_fee_tiers(fee_rate: DataFrame, tiers: list[tuple[str, float]]) -> DataFrame:
    """Append tiers with consecutive codes after the largest existing one, in the order given."""
    return insert_rows(fee_rate, [{"status_nm": name, "fee_rate": float(rate)} for name, rate in tiers])


def update_fee_tier(fee_rate: DataFrame, name: str, rate: float) -> DataFrame:
    """Set fee_rate on rows whose status_nm equals name exactly; other rows unchanged."""
    return update_where(fee_rate, F.col("status_nm") == name, {"fee_rate": F.lit(float(rate))})


def delete_fee_tier(fee_rate: DataFrame, name: str) -> DataFrame:
    """Drop rows whose status_nm equals name; rows where the test is NULL stay."""
    return delete_where(fee_rate, F.col("status_nm") == name)


def orphaned_status_rows(client_status: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Client status rows whose tier existed before a delete and not after."""
    gone = before.select("status_code").join(after.select("status_code"), "status_code", "left_anti")
    return client_status.join(gone, "status_code", "left_semi")


def fee_tier_job(spark: SparkSession, input_folder: str, output_folder: str, action: str, name: str,
                 rate: float | None = None, fee_rate: DataFrame | None = None) -> DataFrame:
    """Apply one change to the fee table and write the result as a new snapshot."""
    ensure_separate(input_folder, output_folder)
    before = fee_rate if fee_rate is not None else read_delivered(spark, input_folder, "fee_rate")
    if action == "insert":
        after = insert_fee_tiers(before, [(name, rate)])
    elif action == "update":
        after = update_fee_tier(before, name, rate)
    elif action == "delete":
        after = delete_fee_tier(before, name)
        status = read_delivered(spark, input_folder, "client_status")
        write_table(orphaned_status_rows(status, before, after), output_folder, "orphaned_client_status")
    else:
        raise ValueError(action)
    write_table(after, output_folder, "fee_rate")
    return read_table(spark, output_folder, "fee_rate")


def insert_fee_tier_query(spark: SparkSession, folder: str, name: str = "PLATINUM", rate: float = 0.01) -> DataFrame:
    return fee_tier_job(spark, folder, scratch_folder(spark, "fee-insert"), "insert", name, rate)


def update_fee_tier_query(spark: SparkSession, folder: str, name: str = "PLATINUM", rate: float = 0.02) -> DataFrame:
    inserted = insert_fee_tier_query(spark, folder)
    return fee_tier_job(spark, folder, scratch_folder(spark, "fee-update"), "update", name, rate, inserted)


def delete_fee_tier_query(spark: SparkSession, folder: str, name: str = "PLATINUM") -> DataFrame:
    updated = update_fee_tier_query(spark, folder)
    return fee_tier_job(spark, folder, scratch_folder(spark, "fee-delete"), "delete", name, None, updated)


def apply_batch_job(spark: SparkSession, previous_folder: str, input_folder: str, output_folder: str) -> DataFrame:
    """Apply the fact rows of ``input_folder`` on top of the ledger that a replay or an earlier batch wrote.

    Status rows, transfers, orders and trades that were already seen are
    skipped, so a batch that overlaps an earlier one changes nothing twice.
    Writes only what the batch adds or changes (see ``ledger_store``), and
    returns the balances of all accounts.
    """
    ensure_separate(input_folder, output_folder)
    ensure_separate(previous_folder, output_folder)
    frames = {name: read_delivered(spark, input_folder, name) for name in TABLE_NAMES}
    claim_folder(spark, f"batch on {previous_folder}", output_folder, input_folder)
    return _write_batch(spark, frames, previous_folder, output_folder)
