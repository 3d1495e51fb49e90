"""Data-quality rules over the raw tables.

Every check returns violations as (table_name, row_id, rule), row_id being the
row's first column. Repeated identical rows give one violation. Row-level rules
(not NULL, range, allowed values, width) of one table share a single scan: each
row yields an array of the rules it breaks, which is exploded and deduplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.operators.counting import ORDER_SIDES, TRANSFER_CODES

VIOLATION_COLUMNS = ["table_name", "row_id", "rule"]

# Mandatory columns besides each table's first column.
NOT_NULL = {
    "currency": ["currency_nm", "currency_cd"],
    "fee_rate": ["status_nm", "fee_rate"],
    "client": ["first_nm", "second_nm", "email", "country_cd", "passport_series", "passport_no"],
    "client_status": ["verified_flg", "frozen_flg", "valid_from"],
    "account": ["wallet_no", "balance_amt", "frozen_balance_amt"],
    "transfer_operation": ["operation_code", "operation_amt", "external_wallet_no", "operation_dttm"],
    "trade_order": ["order_type_code", "order_amt", "price_rate", "order_dttm"],
    "trade": ["transaction_dttm"],
}

# Range rules: (table, column, holds-when). Transfer amounts are not checked.
RANGES = [
    ("account", "balance_amt", lambda c: c >= 0),
    ("account", "frozen_balance_amt", lambda c: c >= 0),
    ("trade_order", "order_amt", lambda c: c > 0),
    ("trade_order", "price_rate", lambda c: c > 0),
]

ALLOWED = [
    ("transfer_operation", "operation_code", TRANSFER_CODES),
    ("trade_order", "order_type_code", ORDER_SIDES),
]

# Declared widths in characters.
WIDTHS = {
    "client": {"first_nm": 50, "second_nm": 50, "phone_no": 15, "email": 50, "country_cd": 3,
               "passport_series": 20, "passport_no": 20},
    "currency": {"currency_nm": 20, "currency_cd": 3},
    "fee_rate": {"status_nm": 20},
    "account": {"wallet_no": 100},
    "transfer_operation": {"operation_code": 13, "external_wallet_no": 100},
    "trade_order": {"order_type_code": 4},
}

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("account", "client_id", "client", "client_id"),
    ("account", "currency_id", "currency", "currency_id"),
    ("client_status", "client_id", "client", "client_id"),
    ("client_status", "status_code", "fee_rate", "status_code"),
    ("transfer_operation", "account_id", "account", "account_id"),
    ("trade_order", "account_id", "account", "account_id"),
    ("trade_order", "order_currency_id", "currency", "currency_id"),
    ("trade", "order_a_id", "trade_order", "order_id"),
    ("trade", "order_b_id", "trade_order", "order_id"),
]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds, as an array."""
    return F.array_compact(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]))


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One violation per row and broken rule, from a single scan of the table."""
    if not rules:
        return _empty(df)
    key, flagged = df.columns[0], broken_rules(rules)
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
                     F.explode(flagged).alias("rule")).distinct()


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, row_id bigint, rule string")


def not_null_rules(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    cols = [df.columns[0], *NOT_NULL.get(table, [])]
    return [(f"not_null:{c}", F.col(c).isNull()) for c in cols]


def range_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"range:{c}", ~holds(F.col(c))) for t, c, holds in RANGES if t == table]


def allowed_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"allowed:{c}", ~F.col(c).isin(*values)) for t, c, values in ALLOWED if t == table]


def width_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"width:{c}", F.char_length(F.col(c)) > n) for c, n in WIDTHS.get(table, {}).items()]


def row_rules(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    """Every rule that a row of the table can break by itself."""
    return not_null_rules(df, table) + range_rules(table) + allowed_rules(table) + width_rules(table)


def check_not_null(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([_row_rules(df, t, not_null_rules(df, t)) for t, df in frames.items()])


def check_range(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([_row_rules(frames[t], t, range_rules(t)) for t in ("account", "trade_order") if t in frames])


def check_allowed_values(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([_row_rules(frames[t], t, allowed_rules(t))
                   for t in ("transfer_operation", "trade_order") if t in frames])


def check_width(frames: dict[str, DataFrame]) -> DataFrame:
    return _union([_row_rules(frames[t], t, width_rules(t)) for t in WIDTHS if t in frames])


def row_checks(frames: dict[str, DataFrame]) -> DataFrame:
    """Not NULL, range, allowed values and width, one scan per table."""
    return _union([_row_rules(df, t, row_rules(df, t)) for t, df in frames.items()])


def check_primary_key(frames: dict[str, DataFrame]) -> DataFrame:
    """Keys on two or more differing rows, and one row per table with NULL keys."""
    parts = []
    for t, df in frames.items():
        key = df.columns[0]
        # Only ids on two or more rows can break the rule, so whole rows are
        # compared (a full-row distinct) just for those ids.
        repeated = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(
            F.col("_n") > 1).select(key)
        candidates = df.join(repeated, key, "left_semi")
        differing = candidates.distinct().groupBy(key).agg(
            F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
            F.lit(t).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
            F.lit("primary_key").alias("rule"))
        nulls = df.filter(F.col(key).isNull()).select(
            F.lit(t).alias("table_name"), F.lit(None).cast("bigint").alias("row_id"),
            F.lit("primary_key_null").alias("rule")).limit(1)
        parts += [differing, nulls]
    return _union(parts)


def check_foreign_key(frames: dict[str, DataFrame], references=None) -> DataFrame:
    """Non-NULL references that match no parent key."""
    parts = []
    for child, col, parent, pcol in references or FOREIGN_KEYS:
        if child not in frames or parent not in frames:
            continue
        c = frames[child]
        keys = frames[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).distinct()
        orphans = c.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.col(c.columns[0]).cast("bigint").alias("row_id"),
                                    F.lit(f"foreign_key:{col}").alias("rule")).distinct())
    return _union(parts)


def validate_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Every rule over every table, without repeats."""
    return _union([row_checks(frames), check_primary_key(frames), check_foreign_key(frames)]).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
