"""Insert, update and delete on any table; each returns the table after the change.

Conditions follow SQL: a row for which one is NULL is neither updated nor deleted.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def insert_rows(table: DataFrame, rows: list[dict[str, Any]]) -> DataFrame:
    """Append rows given by column name; columns left out are NULL.

    A row without the table's id (its first column) takes the next one after
    the largest stored, counting up in the order given.
    """
    key, known = table.columns[0], set(table.columns)
    if unknown := {name for row in rows for name in row} - known:
        raise ValueError(f"no such column: {', '.join(sorted(unknown))}")
    unnumbered, values = 0, []
    for row in rows:
        unnumbered += row.get(key) is None
        values.append((unnumbered, *[row.get(c) for c in table.columns]))
    schema = T.StructType([T.StructField("_nth", T.LongType()),
                           *[T.StructField(f.name, f.dataType) for f in table.schema]])
    last = table.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    new = table.sparkSession.createDataFrame(values, schema).withColumn(
        key, F.coalesce(F.col(key), last + F.col("_nth")).cast(table.schema[key].dataType))
    return table.unionByName(new.drop("_nth"))


def update_where(table: DataFrame, where: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns, each from the row's values before the update, where the condition holds."""
    return table.select(*[
        F.when(where, values[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if f.name in values else F.col(f.name) for f in table.schema])


def delete_where(table: DataFrame, where: Column) -> DataFrame:
    """Drop the rows for which the condition holds."""
    return table.filter(~F.coalesce(where, F.lit(False)))
