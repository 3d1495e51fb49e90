"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cambio.session import checkpoint_dir


def new_path(spark: SparkSession, what: str) -> str:
    """A path not used before, inside the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{what}-{uuid4().hex}"


def stored(df: DataFrame, what: str = "step") -> DataFrame:
    """Write ``df`` as Parquet and read it again.

    Later steps start from the files, so nothing before them is computed twice
    and a lost executor costs only its own tasks.
    """
    path = new_path(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
