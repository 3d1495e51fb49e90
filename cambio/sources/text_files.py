"""Tables delivered as CSV text, with day-first or ISO times and numbers in any notation.

A table is a file or folder ``<name>.csv`` with a header. Fields may hold
separators, doubled quotes and line breaks; an empty field is NULL and ``""``
is empty text. Because of the line breaks a file is read by one task, so a
large table comes as many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.sources.schemas import SCHEMAS

# The reader turns fields equal to nullValue into NULL as well as empty ones, so it is a text no field holds.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "multiLine": "true", "escape": '"', "mode": "FAILFAST",
               "nullValue": "\u0000", "emptyValue": ""}

DAY_FIRST = r"^(\d{1,2})-(\d{1,2})-(\d{4})(?=$|[ T])"
ISO_TIME = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?)?$"


class UnreadableValue(ValueError):
    """A text value that is not of its column's type."""


def parse_time(text: Column) -> Column:
    """A zone-free time from '3-7-2024 0:0:0', '17-04-2024' or '2024-07-01 12:58:23'; else NULL."""
    iso = F.regexp_replace(F.trim(text), DAY_FIRST, "$3-$2-$1")
    return F.when(iso.rlike(ISO_TIME), iso.try_cast("timestamp_ntz"))


def parse_value(text: Column, dtype: T.DataType) -> Column:
    """The typed value, or NULL where the text is not one. Surplus decimals round half away from zero."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampNTZType):
        return parse_time(text)
    if isinstance(dtype, T.LongType):
        exact = text.try_cast("decimal(38,12)")
        return F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    return text.try_cast(dtype)


def read_text(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with every column as text."""
    columns = T.StructType([T.StructField(c, T.StringType()) for c in SCHEMAS[name].fieldNames()])
    return spark.read.options(**CSV_OPTIONS).schema(columns).csv(f"{folder.rstrip('/')}/{name}.csv")


def typed(text: DataFrame, name: str) -> DataFrame:
    return text.select(*[parse_value(F.col(f.name), f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def check_readable(texts: dict[str, DataFrame]) -> None:
    """Raise UnreadableValue, naming one value, if any table holds text that is not of its column's type."""
    found = []
    for name, text in texts.items():
        values = [F.when(F.col(f.name).isNotNull() & parse_value(F.col(f.name), f.dataType).isNull(),
                         F.concat(F.lit(f"{name}.{f.name}: "), F.col(f.name))) for f in SCHEMAS[name].fields]
        found.append(text.select(F.coalesce(*values).alias("value")).agg(F.count("value").alias("n"), F.min("value").alias("value")))
    n, value = reduce(DataFrame.unionByName, found).agg(F.sum("n"), F.min("value")).first()
    if n:
        raise UnreadableValue(f"{n} rows hold an unreadable value, such as {value!r}")
