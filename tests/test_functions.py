"""Masks, money helpers and the distributed scans on small rows built here."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cambio.functions.masks import mask_email, mask_text
from cambio.functions.money import fee_factor
from cambio.operators.scans import group_rank, prefix_scan
from cambio.plans.reports import _moving_average
from tests.helpers import same_rows


def _mask(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_mask_text_cases(spark):
    values = [None, "", "a", "abcd", "abcde", "  ab  ", "Ёжик-éclair", "x" * 120]
    got = _mask(spark, values, mask_text)
    assert got == [None, "", "*", "****", "ab*de", "  **  ", "Ёж*******ir", "xx" + "*" * 116 + "xx"]


def test_mask_email_cases(spark):
    # Made-up addresses for the test.
    values = [None, "abcdef@x.org", "ab@x.org", "no-at-sign", "@lead.org", "A.B@C@D"]
    got = _mask(spark, values, mask_email)
    assert got == [None, "ab**ef@x.org", "**@x.org", "no******gn", "@lead.org", "***@C@D"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_masks_keep_length(spark, values):
    got = _mask(spark, values, mask_text)
    assert [len(g) for g in got] == [len(v) for v in values]
    got = _mask(spark, values, mask_email)
    assert [len(g) for g in got] == [len(v) for v in values]


def test_fee_factor_is_exact(spark):
    df = spark.createDataFrame([(0.25,), (0.18,), (0.0,), (0.125,), (None,)], "r double")
    got = [r[0] for r in df.select(fee_factor("r")).collect()]
    assert [str(g) if g is not None else None for g in got] == ["1.0025", "1.0018", "1.0000", "1.0013", None]


def _skewed(spark, n=4000):
    rnd = random.Random(7)
    rows = [(i, 1 if rnd.random() < 0.4 else rnd.randint(2, 30), rnd.randint(-50, 50)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, k long, v long")


def test_prefix_scan_equals_window(spark):
    df = _skewed(spark)
    got = prefix_scan(df, ["k"], "id", "v", "run", bucket_ids=97)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())
    got = prefix_scan(df, None, "id", "v", "m", how="max", inclusive=False, bucket_ids=113)
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_group_rank_equals_window_on_a_hot_group(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = group_rank(df, ["k"], order, "rk", partitions=7)
    want = df.withColumn("rk", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_moving_average_over_short_blocks_equals_one_window(spark):
    df = _skewed(spark).select("k", "id", (F.col("id") % 17).alias("order_dttm"), F.col("id").alias("order_id"),
                               F.col("v").cast("decimal(15,12)").alias("price_rate")).filter("price_rate IS NOT NULL")
    got = _moving_average(df, ["k"], block=3).select("order_id", "rn", "moving_avg")
    w = Window.partitionBy("k").orderBy("order_dttm", "order_id")
    want = df.select("order_id", F.row_number().over(w).cast("bigint"),
                     F.avg("price_rate").over(w.rowsBetween(-2, 0)).cast("double"))
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
