"""Declared schemas of the venue's eight raw tables.

Ids are bigint and a larger id arrived later; amounts and prices are
decimal(15,12), balances decimal(22,12); times are timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(15, 12)
BALANCE = T.DecimalType(22, 12)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "currency": _schema(
        ("currency_id", T.LongType()), ("currency_nm", T.StringType()),
        ("currency_cd", T.StringType())),
    "fee_rate": _schema(
        ("status_code", T.LongType()), ("status_nm", T.StringType()),
        ("fee_rate", T.DoubleType())),
    "client": _schema(
        ("client_id", T.LongType()), ("first_nm", T.StringType()),
        ("second_nm", T.StringType()), ("phone_no", T.StringType()),
        ("email", T.StringType()), ("country_cd", T.StringType()),
        ("passport_series", T.StringType()), ("passport_no", T.StringType())),
    "client_status": _schema(
        ("client_status_id", T.LongType()), ("client_id", T.LongType()),
        ("verified_flg", T.BooleanType()), ("frozen_flg", T.BooleanType()),
        ("status_code", T.LongType()), ("valid_from", TS), ("valid_to", TS)),
    "account": _schema(
        ("account_id", T.LongType()), ("client_id", T.LongType()),
        ("wallet_no", T.StringType()), ("currency_id", T.LongType()),
        ("balance_amt", BALANCE), ("frozen_balance_amt", BALANCE)),
    "transfer_operation": _schema(
        ("operation_id", T.LongType()), ("account_id", T.LongType()),
        ("operation_code", T.StringType()), ("operation_amt", AMOUNT),
        ("external_wallet_no", T.StringType()), ("operation_dttm", TS)),
    "trade_order": _schema(
        ("order_id", T.LongType()), ("account_id", T.LongType()),
        ("order_type_code", T.StringType()), ("order_amt", AMOUNT),
        ("order_currency_id", T.LongType()), ("price_rate", AMOUNT),
        ("order_dttm", TS), ("expiration_dttm", TS)),
    "trade": _schema(
        ("transaction_id", T.LongType()), ("order_a_id", T.LongType()),
        ("order_b_id", T.LongType()), ("transaction_dttm", TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The key of every table is its first column.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Tables whose rows may be delivered more than once (identical copies under one id).
FACT_TABLES: tuple[str, ...] = ("client_status", "transfer_operation", "trade_order", "trade")

# Time column of each fact table, used to partition written snapshots by day.
EVENT_TIME: dict[str, str] = {
    "client_status": "valid_from",
    "transfer_operation": "operation_dttm",
    "trade_order": "order_dttm",
    "trade": "transaction_dttm",
}
