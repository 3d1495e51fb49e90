"""Reports over the ledger: revenue, pair statistics, profit, book, prices, portfolios.

Each function takes DataFrames and parameters and returns a DataFrame. Dates
and currencies are parameters with the venue's usual defaults.
Money stays in exact decimals; statistics (correlation, percentiles) use
doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.money import BALANCE_TYPE, rate_2dp, round12
from cambio.operators.counting import distinct_trades
from cambio.operators.history import last_status
from cambio.operators.scans import group_rank

DEFAULT_START = "2024-03-01 00:00:00"
DEFAULT_END = "2024-03-31 23:59:59"


def ts(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def _codes(currency: DataFrame, id_col: str, out: str, value: str = "currency_cd") -> DataFrame:
    # currency is a fixed table of a handful of rows: broadcast it.
    return F.broadcast(currency.select(F.col("currency_id").alias(id_col), F.col(value).alias(out)))


def _order_sides(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct trades with o1 (order_a) and o2 (order_b) columns; both orders must exist."""
    o = orders.dropDuplicates(["order_id"])
    o1 = o.select(F.col("order_id").alias("order_a_id"), F.col("account_id").alias("a1"),
                  F.col("order_amt").alias("amt1"), F.col("price_rate").alias("p1"),
                  F.col("order_currency_id").alias("cur1"))
    o2 = o.select(F.col("order_id").alias("order_b_id"), F.col("account_id").alias("a2"),
                  F.col("order_amt").alias("amt2"), F.col("price_rate").alias("p2"),
                  F.col("order_currency_id").alias("cur2"))
    return distinct_trades(trades).join(o1, "order_a_id").join(o2, "order_b_id")


def _revenue_base(trades: DataFrame, orders: DataFrame, account: DataFrame, client: DataFrame,
                  currency: DataFrame) -> DataFrame:
    """Trades with both orders, both accounts, both clients (in client) and o1's coin."""
    s = _order_sides(trades, orders)
    clients = client.select("client_id")
    acc = account.select("account_id", "client_id").join(clients, "client_id", "left_semi")
    s = s.join(acc.select(F.col("account_id").alias("a1"), F.col("client_id").alias("c1")), "a1") \
         .join(acc.select(F.col("account_id").alias("a2"), F.col("client_id").alias("c2")), "a2")
    return s.join(_codes(currency, "cur1", "coin", "currency_nm"), "cur1")


def _revenue_terms(df: DataFrame) -> DataFrame:
    """Add the spread and fee terms of each joined row (rates r1, r2 in percent)."""
    fee = (F.col("amt1") * rate_2dp("r1") + F.col("amt2") * rate_2dp("r2")) * F.lit(0.01).cast("decimal(3,2)")
    return df.withColumn("_spread", F.abs(F.col("p1") - F.col("p2"))).withColumn("_fee", fee)


def _revenue_totals(df: DataFrame, keys: list[str], with_count: bool = False) -> DataFrame:
    aggs = [round12(F.sum("_spread")).cast(BALANCE_TYPE).alias("spread"),
            round12(F.sum("_fee")).cast(BALANCE_TYPE).alias("fee")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("trades"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *(["trades"] if with_count else []), "spread", "fee",
            (F.col("spread") + F.col("fee")).cast(BALANCE_TYPE).alias("total")]
    return out.select(*cols)


def venue_revenue(trades: DataFrame, orders: DataFrame, account: DataFrame, client: DataFrame,
                  client_status: DataFrame, fee_rate: DataFrame, currency: DataFrame,
                  start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Spread and fee income per coin, joining every status version of both clients.

    A client with two versions therefore counts each of its trades twice;
    venue_revenue_as_of charges the tier in force instead.
    """
    in_range = trades.filter(F.col("transaction_dttm").between(ts(start), ts(end)))
    base = _revenue_base(in_range, orders, account, client, currency)
    rates = client_status.dropDuplicates(["client_status_id"]).join(
        F.broadcast(fee_rate.select("status_code", "fee_rate")), "status_code").select("client_id", "fee_rate")
    j = base.join(rates.select(F.col("client_id").alias("c1"), F.col("fee_rate").alias("r1")), "c1") \
            .join(rates.select(F.col("client_id").alias("c2"), F.col("fee_rate").alias("r2")), "c2")
    return _revenue_totals(_revenue_terms(j), ["coin"])


def _as_of_rates(base: DataFrame, history: DataFrame, fee_rate: DataFrame) -> DataFrame:
    """Attach r1 and r2, the fee rates in force at trade time; trades missing either drop out.

    Each trade becomes a row for either side, which meets its client's versions
    once; of several in force the one with the highest id counts.
    """
    sides = base.withColumn("_side", F.explode(F.array(*(
        F.struct(F.lit(k).alias("k"), F.col(c).alias("client")) for k, c in ((1, "c1"), (2, "c2"))))))
    h = history.select(F.col("client_id").alias("_client"), F.struct(
        F.col("client_status_id").alias("id"), F.col("status_code").alias("status")).alias("_version"), "valid_from", "valid_to")
    in_force = ((F.col("_side.client") == F.col("_client")) & (F.col("valid_from") <= F.col("transaction_dttm"))
                & (F.col("valid_to").isNull() | (F.col("transaction_dttm") < F.col("valid_to"))))
    out = sides.join(h, in_force).groupBy(*base.columns).agg(
        *(F.max(F.when(F.col("_side.k") == k, F.col("_version"))).alias(f"_v{k}") for k in (1, 2)))
    for k in (1, 2):
        fees = fee_rate.select(F.col("status_code").alias(f"_s{k}"), F.col("fee_rate").alias(f"r{k}"))
        out = out.join(F.broadcast(fees), F.col(f"_v{k}.status") == F.col(f"_s{k}")).drop(f"_v{k}", f"_s{k}")
    return out


def venue_revenue_as_of(trades: DataFrame, orders: DataFrame, account: DataFrame, client: DataFrame,
                        history: DataFrame, fee_rate: DataFrame, currency: DataFrame,
                        start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """Spread and fee income per coin, each side charged the tier in force at trade time."""
    t = trades
    if start is not None:
        t = t.filter(F.col("transaction_dttm").between(ts(start), ts(end)))
    base = _revenue_base(t, orders, account, client, currency)
    return _revenue_totals(_revenue_terms(_as_of_rates(base, history, fee_rate)), ["coin"])


def daily_revenue(trades: DataFrame, orders: DataFrame, account: DataFrame, client: DataFrame,
                  history: DataFrame, fee_rate: DataFrame, currency: DataFrame) -> DataFrame:
    """Revenue per calendar day and coin over the whole history, tier in force at trade time."""
    base = _revenue_base(trades, orders, account, client, currency)
    j = _revenue_terms(_as_of_rates(base, history, fee_rate)).withColumn("day", F.to_date("transaction_dttm"))
    return _revenue_totals(j, ["day", "coin"], with_count=True)


def _pair_stat_rows(trades: DataFrame, orders: DataFrame, currency: DataFrame) -> DataFrame:
    s = _order_sides(trades, orders)
    return s.join(_codes(currency, "cur1", "base_cd"), "cur1").join(_codes(currency, "cur2", "quote_cd"), "cur2")


def pair_daily_stats(trades: DataFrame, orders: DataFrame, currency: DataFrame, base_cd: str = "olx",
                     quote_cd: str = "vxc", day: str = "2024-03-01") -> DataFrame:
    """Volume, high and low of o1 over one day's trades in one pair; always one row."""
    d = dt.date.fromisoformat(str(day))
    lo, hi = ts(f"{d} 00:00:00"), ts(f"{d + dt.timedelta(days=1)} 00:00:00")
    t = trades.filter((F.col("transaction_dttm") >= lo) & (F.col("transaction_dttm") < hi))
    rows = _pair_stat_rows(t, orders, currency).filter(
        (F.col("base_cd") == base_cd) & (F.col("quote_cd") == quote_cd))
    return rows.agg(F.sum("amt1").cast("decimal(25,12)").alias("volume"), F.max("p1").alias("high"),
                    F.min("p1").alias("low"))


def daily_pair_stats_all(trades: DataFrame, orders: DataFrame, currency: DataFrame) -> DataFrame:
    """Trades, volume, high and low per (base_cd, quote_cd, day)."""
    rows = _pair_stat_rows(trades, orders, currency).withColumn("day", F.to_date("transaction_dttm"))
    return rows.groupBy("base_cd", "quote_cd", "day").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("amt1").cast("decimal(25,12)").alias("volume"),
        F.max("p1").alias("high"), F.min("p1").alias("low"))


PROFIT_CURRENCIES = ("vxc", "nmb", "olx", "trq", "pzl")


def trader_profit(balances: DataFrame, net: DataFrame, account: DataFrame, client: DataFrame,
                  client_status: DataFrame, currency: DataFrame,
                  currencies: tuple[str, ...] = PROFIT_CURRENCIES) -> DataFrame:
    """Per verified, unfrozen client: replayed balance minus net transfers, one column per currency."""
    from cambio.operators.counting import open_status

    ok = open_status(client_status).filter(
        (F.col("verified_flg") == F.lit(True)) & (F.col("frozen_flg") == F.lit(False))).select("client_id")
    acc = account.select("account_id", "client_id", "currency_id").join(ok, "client_id", "left_semi")
    acc = acc.join(_codes(currency, "currency_id", "code"), "currency_id").filter(F.col("code").isin(*currencies))
    prof = acc.join(net.select("account_id", "net"), "account_id").join(
        balances.select("account_id", "balance_amt"), "account_id").withColumn(
        "profit", F.col("balance_amt") - F.col("net"))
    pivot = prof.groupBy("client_id").pivot("code", list(currencies)).agg(F.sum("profit"))
    named = pivot.join(client.select("client_id", F.concat(F.col("first_nm"), F.lit(" "), F.col("second_nm")).alias(
        "name")), "client_id", "left")
    return named.select("client_id", "name", *[F.col(c).cast(BALANCE_TYPE).alias(c) for c in currencies])


def _with_codes(df: DataFrame, currency: DataFrame) -> DataFrame:
    return df.join(_codes(currency, "base_currency_id", "base_cd"), "base_currency_id").join(
        _codes(currency, "quote_currency_id", "quote_cd"), "quote_currency_id")


def order_book(book: DataFrame, currency: DataFrame, base_cd: str = "trq", quote_cd: str = "vxc",
               k: int = 10) -> DataFrame:
    """The k newest open ACTIVE orders of one pair; ties by larger order_id."""
    rows = _with_codes(book, currency).filter((F.col("base_cd") == base_cd) & (F.col("quote_cd") == quote_cd))
    return rows.orderBy(F.col("order_dttm").desc(), F.col("order_id").desc()).limit(k).select(
        "order_id", "order_type_code", "order_amt", "order_dttm")


def _moving_average(series: DataFrame, keys: list[str], block: int = 1 << 17) -> DataFrame:
    """Number each series by (order_dttm, order_id) and add the mean of this and two earlier prices.

    Series are few and may be huge, so each is cut into blocks of positions.
    The last two rows of a block go to the next one as well.
    """
    ranked = group_rank(series, keys, [F.col("order_dttm").asc(), F.col("order_id").asc()], "rn")
    own, needed = F.floor(F.col("rn") / block), F.floor((F.col("rn") + 2) / block)
    rows = ranked.withColumn("_block", F.explode(F.array_distinct(F.array(own, needed))))
    three = Window.partitionBy(*keys, "_block").orderBy("rn").rowsBetween(-2, Window.currentRow)
    mean = F.sum("price_rate").over(three) / F.count("price_rate").over(three)
    return rows.withColumn("moving_avg", mean.cast("double")).filter(F.col("_block") == own).drop("_block")


def _buy_series(counted: DataFrame) -> DataFrame:
    return counted.filter((F.col("order_type_code") == "BUY") & F.col("account_currency_id").isNotNull()).select(
        "order_id", "account_currency_id", "order_currency_id", "order_dttm", "price_rate")


def price_moving_average(counted: DataFrame) -> DataFrame:
    """Three-order moving average of buy prices per (account currency, order currency) series."""
    ma = _moving_average(_buy_series(counted), ["account_currency_id", "order_currency_id"])
    return ma.select("order_id", "account_currency_id", "order_currency_id", "rn", "price_rate", "moving_avg")


def price_correlation(counted: DataFrame, currency: DataFrame, cur_a: str = "nmb", cur_b: str = "olx",
                      numeraire: str = "vxc", start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Pearson correlation of the two series' moving averages, paired by position; decimal(5,3)."""
    ids = currency.select("currency_id", "currency_cd")
    num = ids.filter(F.col("currency_cd") == numeraire).select(F.col("currency_id").alias("order_currency_id"))
    sides = ids.filter(F.col("currency_cd").isin(cur_a, cur_b)).select(
        F.col("currency_id").alias("account_currency_id"), F.col("currency_cd").alias("_series"))
    s = _buy_series(counted).filter(F.col("order_dttm").between(ts(start), ts(end)))
    s = s.join(F.broadcast(num), "order_currency_id").join(F.broadcast(sides), "account_currency_id")
    ma = _moving_average(s, ["_series"])
    a = ma.filter(F.col("_series") == cur_a).select("rn", F.col("moving_avg").alias("x"))
    b = ma.filter(F.col("_series") == cur_b).select("rn", F.col("moving_avg").alias("y"))
    pairs = a.join(b, "rn")
    corr = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return pairs.agg(F.round(corr, 3).cast("decimal(5,3)").alias("pearson_corr"))


def _quartile_rows(counted: DataFrame, history: DataFrame, currency: DataFrame, *more: Column) -> DataFrame:
    not_denied = last_status(history).filter(F.col("order_status_code") != "DENIED").select("order_id")
    o = counted.filter(F.col("order_type_code") == "BUY").join(not_denied, "order_id", "left_semi")
    o = o.join(_codes(currency, "account_currency_id", "_acc_nm", "currency_nm"), "account_currency_id").join(
        _codes(currency, "order_currency_id", "_ord_nm", "currency_nm"), "order_currency_id")
    return o.select("order_id", F.concat(F.col("_acc_nm"), F.lit("/"), F.col("_ord_nm")).alias("trading_pair"),
                    F.col("price_rate").cast("double").alias("price"), *more)


#: Orders of a trading pair up to which approximate quartiles are exact.
SMALL_PAIR = 100

QUARTILES = ((0.25, "percentile25"), (0.5, "percentile50"), (0.75, "percentile75"))


def price_quartiles(counted: DataFrame, history: DataFrame, currency: DataFrame) -> DataFrame:
    """Exact continuous quartiles of buy prices per trading pair over orders not denied.

    Prices are ranked per pair with group_rank; for fraction p over n prices the
    values at ranks floor and ceil of 1 + p(n - 1) are picked out and
    interpolated. No task holds a whole pair.
    """
    rows = _quartile_rows(counted, history, currency)
    ranked = group_rank(rows, ["trading_pair"], [F.col("price").asc(), F.col("order_id").asc()], "rn")
    sizes = rows.groupBy("trading_pair").agg(F.count(F.lit(1)).alias("n"))
    targets = sizes.select("trading_pair", F.inline(F.array(*[
        F.struct(F.lit(name).alias("q"), (F.lit(1.0) + F.lit(p) * (F.col("n") - 1)).alias("pos"))
        for p, name in QUARTILES])))
    # six positions for each pair of the few currencies, so they go to the ranked rows
    places = targets.select("trading_pair", "q", (F.col("pos") - F.floor("pos")).alias("part"),
                            F.explode(F.array_distinct(F.array(F.floor("pos"), F.ceil("pos")))).alias("rn"))
    value = F.min("price") + F.first("part") * (F.max("price") - F.min("price"))
    out = ranked.join(F.broadcast(places), ["trading_pair", "rn"]).groupBy("trading_pair").pivot(
        "q", [name for _, name in QUARTILES]).agg(value)
    return out.select("trading_pair", *[name for _, name in QUARTILES])


def price_quartiles_approx(counted: DataFrame, history: DataFrame, currency: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles with a mergeable sketch (rank error about n / accuracy).

    A sketch answers with a price that occurs, up to one position off. Pairs
    with at most SMALL_PAIR orders, where that matters, are interpolated exactly.
    """
    rows = _quartile_rows(counted, history, currency)
    fractions = [p for p, _ in QUARTILES]
    sketched = rows.groupBy("trading_pair").agg(
        F.percentile_approx("price", fractions, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n"))
    small = sketched.filter(F.col("_n") <= SMALL_PAIR).select("trading_pair")
    exact = rows.join(F.broadcast(small), "trading_pair").groupBy("trading_pair").agg(
        F.percentile("price", fractions).alias("_exact"))
    out = sketched.join(exact, "trading_pair", "left").withColumn("_q", F.coalesce("_exact", "_q"))
    return out.select("trading_pair", *[F.col("_q")[i].alias(name) for i, (_, name) in enumerate(QUARTILES)])


#: Size of a price sketch: ranks are within 1 % of the number of prices.
SKETCH_SIZE = 800


def daily_price_sketches(counted: DataFrame, history: DataFrame, currency: DataFrame) -> DataFrame:
    """A mergeable sketch of the buy prices of each trading pair and order day, over orders not denied."""
    rows = _quartile_rows(counted, history, currency, F.to_date("order_dttm").alias("day"))
    return rows.groupBy("trading_pair", "day").agg(
        F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"), F.count(F.lit(1)).alias("orders"))


def quartiles_of_days(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Approximate price quartiles per trading pair over a range of days, merged from daily sketches alone."""
    days = sketches.filter(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = days.groupBy("trading_pair").agg(F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("_all"),
                                              F.sum("orders").alias("orders"))
    return merged.select("trading_pair", "orders", *[
        F.kll_sketch_get_quantile_double("_all", F.lit(p).cast("double")).alias(name) for p, name in QUARTILES])


def latest_prices(counted: DataFrame, history: DataFrame, currency: DataFrame, numeraire: str = "vxc") -> DataFrame:
    """Per account currency, the latest non-denied BUY priced in the numeraire; ties all kept."""
    not_denied = last_status(history).filter(F.col("order_status_code") != "DENIED").select("order_id")
    num = currency.filter(F.col("currency_cd") == numeraire).select(F.col("currency_id").alias("order_currency_id"))
    cand = counted.filter((F.col("order_type_code") == "BUY") & F.col("account_currency_id").isNotNull()).join(
        F.broadcast(num), "order_currency_id").join(not_denied, "order_id", "left_semi").select(
        F.col("account_currency_id").alias("currency_id"), "order_id", "price_rate", "order_dttm")
    latest = cand.groupBy("currency_id").agg(F.max("order_dttm").alias("order_dttm"))
    return cand.join(latest, ["currency_id", "order_dttm"]).select("currency_id", "order_id", "price_rate")


def last_tie(prices: DataFrame) -> DataFrame:
    """Keep the highest order_id per currency of a price list."""
    return prices.groupBy("currency_id").agg(
        F.max_by(F.struct("order_id", "price_rate"), "order_id").alias("v")).select(
        "currency_id", "v.order_id", "v.price_rate")


def portfolio_value(balances: DataFrame, account: DataFrame, client: DataFrame, prices: DataFrame,
                    currency: DataFrame, numeraire: str = "vxc") -> DataFrame:
    """Per client: numeraire balances at face value plus other balances times each listed price."""
    num = currency.filter(F.col("currency_cd") == numeraire).select(F.col("currency_id").alias("_num"))
    acc = account.select("account_id", "client_id", "currency_id").join(
        client.select("client_id"), "client_id", "left_semi").join(
        balances.select("account_id", "balance_amt"), "account_id")
    acc = acc.join(F.broadcast(num), F.col("currency_id") == F.col("_num"), "left")
    value_type = "decimal(38,24)"
    face = acc.filter(F.col("_num").isNotNull()).select(
        "client_id", F.col("balance_amt").cast(value_type).alias("_v"))
    priced = acc.filter(F.col("_num").isNull()).join(
        prices.select("currency_id", "price_rate"), "currency_id", "left").select(
        "client_id", (F.col("balance_amt") * F.col("price_rate")).cast(value_type).alias("_v"))
    total = face.unionByName(priced).groupBy("client_id").agg(F.sum("_v").alias("_sum"))
    names = client.select("client_id", F.concat(F.col("first_nm"), F.lit(" "), F.col("second_nm")).alias("trader"))
    return total.join(names, "client_id").select(
        "client_id", "trader", round12(F.col("_sum")).cast("decimal(38,12)").alias("portfolio"))


def top_portfolios(portfolios: DataFrame, k: int = 100) -> DataFrame:
    """The k largest portfolios, ties by client_id, numbered from 1."""
    top = portfolios.filter(F.col("portfolio").isNotNull()).orderBy(
        F.col("portfolio").desc(), F.col("client_id").asc()).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("portfolio").desc(), F.col("client_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "trader", "portfolio")


def order_outcomes_by_pair(counted: DataFrame, history: DataFrame, currency: DataFrame) -> DataFrame:
    """Orders per (base_cd, quote_cd, last status code)."""
    o = counted.select("order_id", "base_currency_id", "quote_currency_id").join(last_status(history), "order_id")
    return _with_codes(o, currency).groupBy("base_cd", "quote_cd", "order_status_code").agg(
        F.count(F.lit(1)).alias("orders"))


def client_trades(side_rows: DataFrame, currency: DataFrame) -> DataFrame:
    """Each side of each recorded trade with its client, pair, amount and price."""
    s = side_rows.join(_codes(currency, "base_currency_id", "base_cd"), "base_currency_id", "left").join(
        _codes(currency, "quote_currency_id", "quote_cd"), "quote_currency_id", "left")
    return s.select("transaction_id", "side", "client_id", "order_id", "order_type_code", "base_cd", "quote_cd",
                    "order_amt", "price_rate", "transaction_dttm")


def approx_active_traders(counted: DataFrame, currency: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients placing orders per pair and day (mergeable HyperLogLog++)."""
    o = counted.filter(F.col("client_id").isNotNull()).withColumn("day", F.to_date("order_dttm"))
    return _with_codes(o, currency).groupBy("base_cd", "quote_cd", "day").agg(
        F.approx_count_distinct("client_id", rsd).cast("bigint").alias("approx_traders"))


def expired_open_orders(book: DataFrame, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Open ACTIVE orders whose expiration time is before ``as_of``."""
    return book.filter(F.col("expiration_dttm").isNotNull() & (F.col("expiration_dttm") < ts(as_of))).select(
        "order_id", "account_id", "order_type_code", "order_dttm", "expiration_dttm")



def account_daily_balances(account: DataFrame, transfers: DataFrame, decisions: DataFrame,
                           counted: DataFrame, postings: DataFrame, trades: DataFrame) -> DataFrame:
    """End-of-day balance and frozen balance per account and calendar day with activity.

    Changes are dated by event time: transfers at operation_dttm, reserves at
    order_dttm + 5 s (ACTIVE orders), postings at transaction_dttm. Each
    account's changes are summed per day (partial aggregate) and accumulated
    over its days; an account has at most one row per day, so the per-account
    window stays small. The last day's values equal the replayed balances.
    """
    from cambio.operators.counting import counted_transfers, distinct_trades

    tr = counted_transfers(transfers, account).select(
        "account_id", F.to_date("operation_dttm").alias("day"), F.col("signed_amt").alias("d_bal"),
        F.lit(0).cast(BALANCE_TYPE).alias("d_frz"))
    reserved = decisions.filter(F.col("decision") == "ACTIVE").join(
        counted.select("order_id", "order_dttm"), "order_id").select(
        "account_id", F.to_date(F.col("order_dttm") + F.expr("INTERVAL 5 SECONDS")).alias("day"),
        (-F.col("reserve_amt")).alias("d_bal"), F.col("reserve_amt").alias("d_frz"))
    posted = postings.join(distinct_trades(trades).select("transaction_id", "transaction_dttm"), "transaction_id").select(
        "account_id", F.to_date("transaction_dttm").alias("day"), F.col("balance_delta").alias("d_bal"),
        F.col("frozen_delta").alias("d_frz"))
    daily = tr.unionByName(reserved).unionByName(posted).groupBy("account_id", "day").agg(
        F.sum("d_bal").alias("d_bal"), F.sum("d_frz").alias("d_frz"))
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    opening = account.select("account_id", "balance_amt", "frozen_balance_amt")
    return daily.join(opening, "account_id").select(
        "account_id", "day",
        # Running sums are cast down first: adding a decimal(38,12) would cost a digit of scale.
        (F.col("balance_amt") + F.sum("d_bal").over(w).cast("decimal(30,12)")).cast(BALANCE_TYPE).alias("balance_amt"),
        (F.col("frozen_balance_amt") + F.sum("d_frz").over(w).cast("decimal(30,12)")).cast(BALANCE_TYPE).alias(
            "frozen_balance_amt"))


def order_fill_latency(counted: DataFrame, history: DataFrame, currency: DataFrame) -> DataFrame:
    """Seconds from an order's ACTIVE version to its first COMPLETED one, per pair and order day.

    The latency can be negative: a trade recorded 3 s after an order that only
    turns ACTIVE 5 s after placement completes it "before" it became active.
    """
    active = history.filter(F.col("order_status_code") == "ACTIVE").select("order_id", F.col("valid_from").alias("_act"))
    done = history.filter(F.col("order_status_code") == "COMPLETED").groupBy("order_id").agg(
        F.min_by("valid_from", "seq").alias("_done"))
    lat = active.join(done, "order_id").select(
        "order_id", F.timestamp_diff("SECOND", F.col("_act"), F.col("_done")).alias("latency"))
    o = counted.select("order_id", "base_currency_id", "quote_currency_id", F.to_date("order_dttm").alias("day"))
    j = _with_codes(o.join(lat, "order_id"), currency)
    return j.groupBy("base_cd", "quote_cd", "day").agg(
        F.count(F.lit(1)).alias("filled"), F.min("latency").alias("min_seconds"),
        F.avg("latency").alias("avg_seconds"), F.max("latency").alias("max_seconds"),
        F.sum((F.col("latency") < 0).cast("int")).cast("bigint").alias("negative"))


def client_exposure(balances: DataFrame, account: DataFrame, book: DataFrame, currency: DataFrame) -> DataFrame:
    """Per client and currency: live balance, frozen funds and reserves of open ACTIVE orders.

    ``over_frozen`` flags rows whose frozen funds exceed the balance left.
    """
    acc = account.filter(F.col("client_id").isNotNull()).select("account_id", "client_id", "currency_id").join(
        balances, "account_id")
    held = acc.groupBy("client_id", "currency_id").agg(
        F.sum("balance_amt").alias("balance"), F.sum("frozen_balance_amt").alias("frozen"))
    open_res = book.filter(F.col("client_id").isNotNull()).select(
        "client_id", F.col("account_currency_id").alias("currency_id"), "reserve_amt").groupBy(
        "client_id", "currency_id").agg(F.sum("reserve_amt").alias("open_reserves"), F.count(F.lit(1)).alias("open_orders"))
    j = held.join(open_res, ["client_id", "currency_id"], "left").join(
        _codes(currency, "currency_id", "currency_cd"), "currency_id")
    return j.select("client_id", "currency_cd", F.col("balance").cast("decimal(32,12)").alias("balance"),
                    F.col("frozen").cast("decimal(32,12)").alias("frozen"),
                    F.coalesce(F.col("open_reserves"), F.lit(0)).cast("decimal(32,12)").alias("open_reserves"),
                    F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint").alias("open_orders"),
                    (F.col("frozen") > F.col("balance")).alias("over_frozen"))
