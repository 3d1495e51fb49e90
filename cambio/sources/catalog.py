"""Publishing tables, views and the masking functions by name for SQL users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.functions.masks import MASK_EMAIL_SQL, MASK_TEXT_SQL
from cambio.sources.schemas import TABLE_NAMES


def register_mask_functions(spark: SparkSession) -> None:
    """mask_text(s) and mask_email(e) as SQL functions with the library's rules."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION mask_text(s STRING) RETURNS STRING RETURN {MASK_TEXT_SQL}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION mask_email(e STRING) RETURNS STRING RETURN {MASK_EMAIL_SQL}")


def register(tables: dict[str, DataFrame], views: dict[str, DataFrame]) -> DataFrame:
    """Create temp views for tables and views; return (name, kind, row_count) of each.

    Row counts are one aggregate per published name, unioned into one job.
    """
    spark = next(iter(tables.values())).sparkSession
    register_mask_functions(spark)
    parts = []
    for kind, items in (("table", tables), ("view", views)):
        for name, df in items.items():
            df.createOrReplaceTempView(name)
            parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def register_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight tables, the masked views and the two analytic views of a folder."""
    from cambio.plans import queries as q

    tables = {name: q.venue(spark, folder).t.raw(name) for name in TABLE_NAMES}
    view_names = ["account_view", "client_view", "client_status_view", "currency_view", "fee_rate_view",
                  "order_view", "order_status_view", "trade_view", "transfer_operation_view",
                  "price_quartiles", "portfolio_value"]
    views = {name: getattr(q, name)(spark, folder) for name in view_names}
    return register(tables, views)
