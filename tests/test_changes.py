"""Inserts, updates and deletes on small tables, and a changed table as a new snapshot."""

from __future__ import annotations

import os
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cambio.operators.changes import delete_where, insert_rows, update_where
from cambio.plans import jobs
from cambio.session import checkpoint_dir
from tests.conftest import data_dir
from tests.helpers import rows_of_spark

ACCOUNTS = "account_id bigint, client_id bigint, balance_amt decimal(15,12)"


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame([(1, 7, None), (5, None, None), (3, 8, None)], ACCOUNTS)


def test_insert_numbers_rows_without_an_id(accounts):
    out = insert_rows(accounts, [{"client_id": 9}, {"account_id": 20, "client_id": 10}, {"client_id": 11}])
    assert out.schema == accounts.schema
    assert [(r[0], r[1]) for r in out.orderBy("account_id").collect()] == [
        (1, 7), (3, 8), (5, None), (6, 9), (7, 11), (20, 10)]
    assert insert_rows(accounts.limit(0), [{"client_id": 9}]).first()["account_id"] == 1
    with pytest.raises(ValueError, match="no such column: owner"):
        insert_rows(accounts, [{"owner": 1}])


def test_update_reads_old_values_and_skips_null_conditions(accounts):
    out = update_where(accounts, F.col("client_id") >= 8, {"client_id": F.col("account_id"), "account_id": F.col("client_id")})
    assert out.schema == accounts.schema
    assert sorted((r[0], r[1]) for r in out.collect()) == [(1, 7), (5, None), (8, 3)]


def test_delete_skips_null_conditions(accounts):
    assert sorted(r[0] for r in delete_where(accounts, F.col("client_id") != 7).collect()) == [1, 5]


def test_a_changed_fact_table_is_a_new_snapshot(spark, scratch):
    out = os.path.join(scratch, f"changed-{uuid.uuid4().hex[:8]}")
    before = spark.read.parquet(f"{data_dir('sf0.001')}/trade.parquet")
    after = jobs.change_table_job(spark, data_dir("sf0.001"), out, "trade",
                                  lambda t: delete_where(t, F.col("transaction_id") % 2 == 0))
    assert rows_of_spark(after) == rows_of_spark(before.filter("transaction_id % 2 = 1"))


def test_a_cluster_must_name_a_shared_folder():
    unset = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        checkpoint_dir(unset)
