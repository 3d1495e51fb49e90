"""Values and tables read from text files."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.plans import jobs
from cambio.sources.schemas import SCHEMAS
from cambio.sources.text_files import UnreadableValue, parse_value


def _parsed(spark, texts, dtype):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in df.orderBy("i").select(parse_value(F.col("text"), dtype)).collect()]


def test_times(spark):
    texts = ["01-07-2024 12:41:25", "3-7-2024 0:0:0", "17-04-2024", "2024-07-01 12:58:23", "31-02-2024", "2024", "7/1/2024", None]
    assert _parsed(spark, texts, T.TimestampNTZType()) == [
        dt.datetime(2024, 7, 1, 12, 41, 25), dt.datetime(2024, 7, 3), dt.datetime(2024, 4, 17),
        dt.datetime(2024, 7, 1, 12, 58, 23), None, None, None, None]


def test_numbers(spark):
    assert _parsed(spark, ["5e-07", "0.0000000000005", "-0.0000000000005", "12", "1234.5", "x"], T.DecimalType(15, 12)) == [
        Decimal("5e-7"), Decimal("1e-12"), Decimal("-1e-12"), Decimal(12), None, None]
    assert _parsed(spark, ["9007199254740993", "1e3", "1.5", ""], T.LongType()) == [9007199254740993, 1000, None, None]


# Made up for the test: names with separators, quotes and line breaks.
TABLES = {
    "currency": "currency_id,currency_nm,currency_cd\n1,Vexcoin,vxc\n",
    "fee_rate": "status_code,status_nm,fee_rate\n1,BASE,0.25\n",
    "client": "client_id,first_nm,second_nm,phone_no,email,country_cd,passport_series,passport_no\n"
              '1," Ann, ""A"" \n\u0416",\\N,,"",nl,1,2\n',
    "client_status": "client_status_id,client_id,verified_flg,frozen_flg,status_code,valid_from,valid_to\n"
                     "1,1,true,false,1,1-2-2023,01-01-9999\n",
    "account": "account_id,client_id,wallet_no,currency_id,balance_amt,frozen_balance_amt\n1,1,w,1,5e2,0\n",
    "transfer_operation": "operation_id,account_id,operation_code,operation_amt,external_wallet_no,operation_dttm\n",
    "trade_order": "order_id,account_id,order_type_code,order_amt,order_currency_id,price_rate,order_dttm,expiration_dttm\n"
                   "7,1,BUY,5e-07,1,2,01-07-2024 12:41:25,\n7,1,BUY,5e-07,1,2,01-07-2024 12:41:25,\n",
    "trade": "transaction_id,order_a_id,order_b_id,transaction_dttm\n1,7,,2024-07-01 12:58:23\n",
}


def _folder(scratch, **changed):
    folder = os.path.join(scratch, f"text-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    for name, text in (TABLES | changed).items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_tables_from_text(spark, scratch):
    folder = _folder(scratch)
    orders = jobs.load_text_tables(spark, folder, f"{folder}-typed")
    assert [tuple(r) for r in orders.collect()] == [
        (7, 1, "BUY", Decimal("5e-7"), 1, Decimal(2), dt.datetime(2024, 7, 1, 12, 41, 25), None)]
    client = jobs.read_table(spark, f"{folder}-typed", "client").first()
    assert tuple(client)[1:5] == (' Ann, "A" \n\u0416', "\\N", None, "")
    assert jobs.read_table(spark, f"{folder}-typed", "client_status").first()["valid_to"] is None
    for name, schema in SCHEMAS.items():
        assert jobs.read_table(spark, f"{folder}-typed", name).schema.fieldNames() == schema.fieldNames()


def test_an_unreadable_value_stops_the_load_before_any_write(spark, scratch):
    folder = _folder(scratch, trade="transaction_id,order_a_id,order_b_id,transaction_dttm\n1,7,8,31-02-2024\n")
    with pytest.raises(UnreadableValue, match="trade.transaction_dttm: 31-02-2024"):
        jobs.load_text_tables(spark, folder, f"{folder}-typed")
    assert not os.path.exists(f"{folder}-typed")
