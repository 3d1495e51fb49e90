"""Physical plans: no cartesian products, no row-at-a-time Python, no unpartitioned windows."""

from __future__ import annotations

import inspect
import re

import pytest

from cambio.plans import queries as q
from tests.conftest import data_dir

NAMES = sorted(n for n, f in inspect.getmembers(q, inspect.isfunction)
               if f.__module__ == q.__name__ and n != "venue" and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])

# Windows whose input is already cut to a bounded number of rows by a limit.
BOUNDED_WINDOWS = {"top_portfolios"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in BOUNDED_WINDOWS:
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), f"{name}: unpartitioned window: {line.strip()[:200]}"


def test_time_range_reaches_the_scan(spark):
    plan = _plan(q.venue_revenue(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transaction_dttm" in line]
    assert scans and all("PushedFilters: [IsNotNull(transaction_dttm)" in s for s in scans)


def test_round_limit_is_applied_before_the_shuffle(spark):
    plan = _plan(q.match_orders(spark, data_dir("sf0.001"), 10))
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in lines)
    assert any(line.rstrip().endswith("Final") for line in lines)


def test_revenue_as_of_reads_trades_once(spark):
    plan = q.venue_revenue_as_of(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("transaction_id#" in line and "Relation" in line for line in plan.splitlines()) == 1
