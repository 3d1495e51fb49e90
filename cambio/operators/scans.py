"""Prefix scans (running sums and maxima in id order) that do not put a key in one task.

A plain ``Window.partitionBy(key).orderBy(id)`` sends every row of a key to one
task; one hot account or a table-wide scan then runs serially. Here rows are cut
into id buckets of bounded size: each (key, bucket) is scanned locally, bucket
totals are combined over the small table of buckets, and the offsets are joined
back. The result equals the plain window for any bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_IDS = 1 << 17


def id_bucket(order: str, bucket_ids: int = DEFAULT_BUCKET_IDS) -> Column:
    """The range of ids in which ``prefix_scan`` scans a row."""
    return F.floor(F.col(order) / F.lit(bucket_ids))


def prefix_scan(df: DataFrame, keys: list[str] | None, order: str, value: str | list[str], out: str | list[str],
                how: str = "sum", inclusive: bool = True,
                bucket_ids: int = DEFAULT_BUCKET_IDS) -> DataFrame:
    """Add ``out`` = sum or max of ``value`` over earlier rows of the key in ``order``.

    ``order`` must be a unique integer column (an id). ``inclusive`` counts the
    row itself. Keys may be None for a scan over the whole table. Lists of
    values and outputs are scanned together.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    values, outs = ([value], [out]) if isinstance(value, str) else (value, out)
    key_cols = list(keys or [])
    work = df.withColumn("_scan_bucket", id_bucket(order, bucket_ids))
    if not key_cols:
        work = work.withColumn("_scan_key", F.lit(0))
        key_cols = ["_scan_key"]
    # dealt out once: rows and bucket totals are read from the same shuffle
    work = work.repartition(*key_cols, "_scan_bucket")
    upper = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*key_cols, "_scan_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, upper)
    local = work.select("*", *[agg(v).over(local_w).alias(f"_scan_local_{v}") for v in values])
    totals = work.groupBy(*key_cols, "_scan_bucket").agg(*[agg(v).alias(f"_scan_total_{v}") for v in values])
    before_w = Window.partitionBy(*key_cols).orderBy("_scan_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*key_cols, "_scan_bucket", *[
        agg(f"_scan_total_{v}").over(before_w).alias(f"_scan_offset_{v}") for v in values])
    joined = local.join(offsets, [*key_cols, "_scan_bucket"], "inner")

    def combined(v: str) -> Column:
        here, before, vtype = F.col(f"_scan_local_{v}"), F.col(f"_scan_offset_{v}"), df.schema[v].dataType
        if how == "max":
            return F.greatest(here, before).cast(vtype)
        # Both parts are cast to one exact type first: adding two wide decimals
        # would make Spark drop digits of scale, as would a sum beyond 38 digits.
        exact = (T.DecimalType(min(37, vtype.precision + 10), vtype.scale)
                 if isinstance(vtype, T.DecimalType) else vtype)
        total = F.coalesce(here.cast(exact), F.lit(0).cast(exact)) + F.coalesce(before.cast(exact), F.lit(0).cast(exact))
        if not inclusive:
            total = F.when(here.isNotNull() | before.isNotNull(), total)
        return total.cast(vtype)

    return joined.select(*df.columns, *[combined(v).alias(o) for v, o in zip(values, outs)])


def group_rank(df: DataFrame, group: list[str], order: list[Column], out: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group in ``order``.

    ``order`` must be a total order within the group (end it with a unique id).
    A window ``partitionBy(group).orderBy(order)`` puts a whole group in one
    task; here the rows are range-partitioned on (group, order), so a group
    that holds a third of the table is spread over many tasks. Each task
    numbers its rows, the per-(task, group) counts are combined into offsets
    over the small table of counts, and the offsets are joined back. The
    numbered rows are checkpointed in the session's checkpoint folder.
    """
    from cambio.session import cut_lineage

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Task ids and row positions are only stable within one evaluation, so the
    # tagged rows are materialised once and both the counts and the join read them.
    tagged = cut_lineage(df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
                         .withColumn("_rk_part", F.spark_partition_id())
                         .withColumn("_rk_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_rk_part", *group).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_pos").alias("_rk_first"))
    w = Window.partitionBy(*group).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(w), F.lit(0))).select(
        F.col("_rk_part").alias("_rk_opart"), *[F.col(g).alias(f"_rk_g{i}") for i, g in enumerate(group)],
        "_rk_first", "_rk_before")
    cond = [F.col("_rk_part") == F.col("_rk_opart")] + [
        F.col(g).eqNullSafe(F.col(f"_rk_g{i}")) for i, g in enumerate(group)]
    joined = tagged.join(offsets, cond, "inner")
    rank = F.col("_rk_before") + (F.col("_rk_pos") - F.col("_rk_first")) + 1
    return joined.select(*df.columns, rank.cast("bigint").alias(out))
