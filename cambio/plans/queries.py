"""Named queries over a folder of venue tables.

Every function here takes ``(spark, folder)`` and returns a DataFrame, with the
defaults the venue's reports use. They share one ``Venue`` per session and
folder, so the ledger replay (and its admission fold) is planned once and
every report built on it reuses the same checkpointed decisions.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cambio.operators import admission, gains, history, ledger, matching, price_priority, quality, replay, settlement
from cambio.operators.counting import client_fees, counted_orders
from cambio.plans import reports, views
from cambio.session import cut_lineage, path_state
from cambio.sources.schemas import TABLE_NAMES
from cambio.sources.tables import Tables, load, table_path


class Venue:
    """The tables of one folder and the ledger derived from them, built lazily."""

    def __init__(self, tables: Tables):
        self.t = tables

    @property
    def frames(self) -> dict[str, DataFrame]:
        return {name: self.t.raw(name) for name in self.t.frames}

    @cached_property
    def replayed(self) -> replay.LedgerState:
        """The replayed ledger, of which only counted orders and decisions are materialised."""
        t = self.t
        return replay.replay(t.account, t.fee_rate, t.raw("client_status"), t.raw("transfer_operation"),
                             t.raw("trade_order"), t.raw("trade"))

    @cached_property
    def postings(self) -> DataFrame:
        return cut_lineage(self.replayed.postings)

    @cached_property
    def state(self) -> replay.LedgerState:
        """The replayed ledger; the results most reports share are materialised once."""
        balances = replay.apply_postings(self.replayed.admitted, self.postings)
        return replace(self.replayed, postings=self.postings, balances=cut_lineage(balances))

    @cached_property
    def client_history(self) -> DataFrame:
        return history.client_status_history(self.t.raw("client_status"))

    @cached_property
    def decisions(self) -> DataFrame:
        return cut_lineage(self.replayed.decisions)

    @cached_property
    def order_history(self) -> DataFrame:
        return cut_lineage(self.replayed.order_history)

    @property
    def counted(self) -> DataFrame:
        return self.replayed.orders

    @cached_property
    def counted_only(self) -> DataFrame:
        """The counted orders for reports that need no balances: no replay is started."""
        return counted_orders(self.t.raw("trade_order"), self.t.account)

    @property
    def active_versions(self) -> DataFrame:
        return history.active_versions(self.counted, self.replayed.decided, self.t.raw("trade"))

    @cached_property
    def book(self) -> DataFrame:
        return cut_lineage(self.active_versions.filter("NOT traded").select(*matching.BOOK_COLUMNS))

    @property
    def fees(self) -> DataFrame:
        return client_fees(self.client_history, self.t.fee_rate)

    def prices(self, numeraire: str = "vxc") -> DataFrame:
        return reports.latest_prices(self.counted, self.order_history, self.t.currency, numeraire)

    def portfolios(self, numeraire: str = "vxc", ties: str = "all") -> DataFrame:
        prices = self.prices(numeraire)
        if ties == "last":
            prices = reports.last_tie(prices)
        return reports.portfolio_value(self.state.balances, self.t.account, self.t.client, prices,
                                       self.t.currency, numeraire)


_VENUES: dict[tuple[str, str], tuple[list, Venue]] = {}


def venue(spark: SparkSession, folder: str) -> Venue:
    """The shared Venue of a session and folder, opened anew when a table's files have changed."""
    key = (spark.sparkContext.applicationId, folder)
    files = [path_state(spark, table_path(spark, folder, name)) for name in TABLE_NAMES]
    if key not in _VENUES or _VENUES[key][0] != files:
        _VENUES[key] = files, Venue(load(spark, folder))
    return _VENUES[key][1]


# Ledger -------------------------------------------------------------------

def apply_transfers(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return ledger.apply_transfers(t.account.select(*replay.BALANCE_COLUMNS), t.raw("transfer_operation"))


def net_transfers(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return ledger.net_transfers(t.account, t.raw("transfer_operation"))


def overdraft_check(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return ledger.overdraft_check(t.account, t.raw("transfer_operation"))


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return ledger.account_statement(t.account, t.raw("transfer_operation"))


def client_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return venue(spark, folder).client_history


def order_reserve(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return ledger.order_reserve_report(t.raw("trade_order"), t.account, t.raw("client_status"), t.fee_rate)


def admit_orders(spark: SparkSession, folder: str) -> DataFrame:
    return venue(spark, folder).decisions.select(
        "order_id", "decision", "reserve_amt", "own_balance_after", "own_frozen_after")


def compare_funds_checks(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    own = admission.admit_orders(v.counted, v.t.account, apply_transfers(spark, folder), own_funds_only=True)
    return admission.compare_funds_checks(v.replayed.decided, own)


def denied_orders(spark: SparkSession, folder: str) -> DataFrame:
    return admission.denied_orders(venue(spark, folder).decisions)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return venue(spark, folder).order_history


def inverted_status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return history.inverted_status_intervals(venue(spark, folder).order_history)


def top_of_book(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return matching.top_of_book(v.book, v.t.currency)


def crossing_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return matching.crossing_order_pairs(venue(spark, folder).book)


def match_orders(spark: SparkSession, folder: str, max_rounds: int | None = 10) -> DataFrame:
    return matching.match_orders(venue(spark, folder).book, max_rounds)


def clear_order_book(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_orders(venue(spark, folder).book, None)


def price_priority_audit(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return price_priority.price_priority_audit(v.t.raw("trade"), v.counted, v.active_versions)


def settle_trades(spark: SparkSession, folder: str) -> DataFrame:
    return venue(spark, folder).postings


def settlement_violations(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return settlement.settlement_violations(v.t.raw("trade"), v.counted, v.replayed.decided, v.t.account, v.fees)


def replay_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return venue(spark, folder).state.balances


def frozen_residue(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return settlement.frozen_residue(v.replayed.decided, v.postings, v.t.raw("trade"))


def self_trades(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return settlement.self_trades(t.raw("trade"), t.raw("trade_order"), t.account)


def trade_fee_tiers(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    t = v.t
    return settlement.trade_fee_tiers(t.raw("trade"), t.raw("trade_order"), t.account, v.client_history, t.fee_rate)


def currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return replay.currency_totals(v.state.balances, v.t.account, v.t.currency)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return replay.ledger_reconciliation(v.t.account, v.t.currency, net_transfers(spark, folder), v.state.postings,
                                        v.state.balances)


# Data quality -------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(venue(spark, folder).frames)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_key(venue(spark, folder).frames)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_key(venue(spark, folder).frames)


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_range(venue(spark, folder).frames)


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_allowed_values(venue(spark, folder).frames)


def check_width(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_width(venue(spark, folder).frames)


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_tables(venue(spark, folder).frames)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_deliveries(venue(spark, folder).frames)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_arrivals(venue(spark, folder).frames)


# Reports ------------------------------------------------------------------

def venue_revenue(spark: SparkSession, folder: str, start: str = reports.DEFAULT_START,
                  end: str = reports.DEFAULT_END) -> DataFrame:
    t = venue(spark, folder).t
    return reports.venue_revenue(t.raw("trade"), t.raw("trade_order"), t.account, t.client,
                                 t.raw("client_status"), t.fee_rate, t.currency, start, end)


def venue_revenue_as_of(spark: SparkSession, folder: str, start: str = reports.DEFAULT_START,
                        end: str = reports.DEFAULT_END) -> DataFrame:
    v = venue(spark, folder)
    t = v.t
    return reports.venue_revenue_as_of(t.raw("trade"), t.raw("trade_order"), t.account, t.client,
                                       v.client_history, t.fee_rate, t.currency, start, end)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    t = v.t
    return reports.daily_revenue(t.raw("trade"), t.raw("trade_order"), t.account, t.client,
                                 v.client_history, t.fee_rate, t.currency)


def pair_daily_stats(spark: SparkSession, folder: str, base_cd: str = "olx", quote_cd: str = "vxc",
                     day: str = "2024-03-01") -> DataFrame:
    t = venue(spark, folder).t
    return reports.pair_daily_stats(t.raw("trade"), t.raw("trade_order"), t.currency, base_cd, quote_cd, day)


def daily_pair_stats_all(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return reports.daily_pair_stats_all(t.raw("trade"), t.raw("trade_order"), t.currency)


def trader_profit(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    t = v.t
    net = ledger.net_transfers(t.account, t.raw("transfer_operation"))
    return reports.trader_profit(v.state.balances, net, t.account, t.client, t.raw("client_status"), t.currency)


def order_book(spark: SparkSession, folder: str, base_cd: str = "trq", quote_cd: str = "vxc",
               k: int = 10) -> DataFrame:
    v = venue(spark, folder)
    return reports.order_book(v.book, v.t.currency, base_cd, quote_cd, k)


def price_correlation(spark: SparkSession, folder: str, cur_a: str = "nmb", cur_b: str = "olx",
                      numeraire: str = "vxc", start: str = reports.DEFAULT_START,
                      end: str = reports.DEFAULT_END) -> DataFrame:
    v = venue(spark, folder)
    return reports.price_correlation(v.counted_only, v.t.currency, cur_a, cur_b, numeraire, start, end)


def price_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_moving_average(venue(spark, folder).counted_only)


def price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.price_quartiles(v.counted, v.order_history, v.t.currency)


def price_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.price_quartiles_approx(v.counted, v.order_history, v.t.currency)


def latest_prices(spark: SparkSession, folder: str, numeraire: str = "vxc") -> DataFrame:
    return venue(spark, folder).prices(numeraire)


def portfolio_value(spark: SparkSession, folder: str, numeraire: str = "vxc") -> DataFrame:
    return venue(spark, folder).portfolios(numeraire, "all")


def portfolio_value_last_tie(spark: SparkSession, folder: str, numeraire: str = "vxc") -> DataFrame:
    return venue(spark, folder).portfolios(numeraire, "last")


def top_portfolios(spark: SparkSession, folder: str, k: int = 100, numeraire: str = "vxc") -> DataFrame:
    return reports.top_portfolios(venue(spark, folder).portfolios(numeraire, "last"), k)


def order_outcomes_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.order_outcomes_by_pair(v.counted, v.order_history, v.t.currency)


def client_trades(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    sides = settlement.trade_side_rows(t.raw("trade"), t.raw("trade_order"), t.account)
    return reports.client_trades(sides, t.currency)


def realised_gains(spark: SparkSession, folder: str) -> DataFrame:
    return gains.realised_gains(client_trades(spark, folder))


def approx_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.approx_active_traders(v.counted_only, v.t.currency)


def expired_open_orders(spark: SparkSession, folder: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    return reports.expired_open_orders(venue(spark, folder).book, as_of)


def account_daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.account_daily_balances(v.t.account, v.t.raw("transfer_operation"), v.replayed.decided,
                                          v.counted, v.postings, v.t.raw("trade"))


def order_fill_latency(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.order_fill_latency(v.counted, v.order_history, v.t.currency)


def client_exposure(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return reports.client_exposure(v.state.balances, v.t.account, v.book, v.t.currency)


# Views --------------------------------------------------------------------

def account_view(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return views.account_view(v.t.account, v.t.client, v.t.currency, v.state.balances)


def client_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.client_view(venue(spark, folder).t.client)


def client_status_view(spark: SparkSession, folder: str) -> DataFrame:
    v = venue(spark, folder)
    return views.client_status_view(v.client_history, v.t.client)


def currency_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.currency_view(venue(spark, folder).t.currency)


def fee_rate_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.fee_rate_view(venue(spark, folder).t.fee_rate)


def order_view(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return views.order_view(t.raw("trade_order"), t.account, t.currency)


def order_status_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.order_status_view(venue(spark, folder).order_history)


def trade_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.trade_view(venue(spark, folder).t.raw("trade"))


def transfer_operation_view(spark: SparkSession, folder: str) -> DataFrame:
    t = venue(spark, folder).t
    return views.transfer_operation_view(t.raw("transfer_operation"), t.account, t.client, t.currency)


def scan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row with all its columns, as stored."""
    return venue(spark, folder).t.raw("account")
