"""Typed access to the venue's tables.

`Tables.read` opens the eight Parquet tables of a folder, checks each file's
columns and types against the declared schema and exposes two views of every
table: ``raw(name)`` as stored, and an attribute per table with repeated
deliveries reduced to one row per id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cambio.session import path_state
from cambio.sources.schemas import FACT_TABLES, KEYS, SCHEMAS, TABLE_NAMES

# The far-future marker that delivered rows use for an open version; read as NULL.
OPEN_MARKER = "9999-01-01 00:00:00"


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of one table inside a folder: `name.parquet` (a file or a folder), or `name`."""
    plain = f"{folder.rstrip('/')}/{name}"
    with_suffix = plain + ".parquet"
    return plain if path_state(spark, with_suffix) is None and path_state(spark, plain) else with_suffix


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise SchemaMismatch unless names and types equal the declaration."""
    expected = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    found = [(f.name, f.dataType) for f in actual.fields]
    if expected != found:
        raise SchemaMismatch(f"{name}: expected {expected}, found {found}")


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one table as stored, after checking its schema.

    Tables that a job wrote in day folders have their own columns back.
    """
    df = spark.read.parquet(table_path(spark, folder, name))
    if "day" not in SCHEMAS[name].fieldNames():
        df = df.drop("day")
    if check:
        check_schema(name, df.schema)
    return df.select(*[f.name for f in SCHEMAS[name].fields])


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id. Repeated deliveries are identical copies, so any one will do."""
    return df.dropDuplicates([key])


def open_as_null(df: DataFrame, column: str = "valid_to") -> DataFrame:
    """Replace the open-version marker 9999-01-01 by NULL."""
    marker = F.lit(OPEN_MARKER).cast("timestamp_ntz")
    return df.withColumn(column, F.when(F.col(column) == marker, F.lit(None)).otherwise(F.col(column)))


@dataclass
class Tables:
    """The eight tables of one venue snapshot.

    Attributes give each table with one row per id; ``raw`` gives it as stored.
    """

    frames: dict[str, DataFrame]
    _unique: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, check: bool = True) -> "Tables":
        return cls({name: read_table(spark, folder, name, check) for name in TABLE_NAMES})

    @classmethod
    def of(cls, **frames: DataFrame) -> "Tables":
        """Build from DataFrames already in the declared schemas (tests, streams)."""
        missing = set(TABLE_NAMES) - set(frames)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        return cls(dict(frames))

    def raw(self, name: str) -> DataFrame:
        return self.frames[name]

    def unique(self, name: str) -> DataFrame:
        if name not in self._unique:
            df = self.frames[name]
            if name in FACT_TABLES:
                df = one_per_id(df, KEYS[name])
            self._unique[name] = df
        return self._unique[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(merged)

    @property
    def spark(self) -> SparkSession:
        return self.frames["account"].sparkSession

    @property
    def currency(self) -> DataFrame:
        return self.unique("currency")

    @property
    def fee_rate(self) -> DataFrame:
        return self.unique("fee_rate")

    @property
    def client(self) -> DataFrame:
        return self.unique("client")

    @property
    def client_status(self) -> DataFrame:
        return self.unique("client_status")

    @property
    def account(self) -> DataFrame:
        return self.unique("account")

    @property
    def transfers(self) -> DataFrame:
        return self.unique("transfer_operation")

    @property
    def orders(self) -> DataFrame:
        return self.unique("trade_order")

    @property
    def trades(self) -> DataFrame:
        return self.unique("trade")


def load(spark: SparkSession, folder: str) -> Tables:
    """Open the tables of a folder with their declared schemas."""
    return Tables.read(spark, folder)
