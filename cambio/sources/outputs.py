"""Tables that jobs write, so that a job that stopped half way goes on where it stopped."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.session import has_files, path_state
from cambio.sources.schemas import TABLE_NAMES


class OtherRun(RuntimeError):
    """The output folder holds the results of another job or of other input."""


def claim_folder(spark: SparkSession, job: str, output_folder: str, *inputs: str) -> None:
    """Note in the output folder which job writes it from which input files, and refuse a folder that notes others."""
    state = [(job, folder.rstrip("/"), name, path_state(spark, f"{folder.rstrip('/')}/{name}"))
             for folder in inputs for table in TABLE_NAMES for name in (table, f"{table}.parquet", f"{table}.csv")]
    mark = sha256(repr(state).encode()).hexdigest()
    path = f"{output_folder.rstrip('/')}/written_by"
    if path_state(spark, f"{path}/_SUCCESS") is None:
        spark.createDataFrame([(job, mark)], "job string, input string").coalesce(1).write.mode("append").parquet(path)
    if any(tuple(row) != (job, mark) for row in spark.read.parquet(path).limit(2).collect()):
        raise OtherRun(f"{output_folder} was written by another run: choose a new folder")


def write_table(df: DataFrame, folder: str, name: str, day_column: str | None = None) -> str:
    """Write one table as Parquet, facts partitioned by day, unless an earlier attempt completed it.

    Files appear when a write commits. A stop within that moment leaves files
    without the success marker; they are never deleted here, so it fails.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{name}"
    if path_state(spark, f"{path}/_SUCCESS") is not None:
        return path
    if has_files(spark, f"{path}/part-*") or has_files(spark, f"{path}/*=*"):
        raise RuntimeError(f"{path} is half written: move it away, then run the job again")
    if not day_column:
        df.write.mode("append").parquet(path)
        return path
    # files of one day are merged, and a busy day is split, to the session's advisory size
    days = df.withColumn("day", F.to_date(day_column)).hint("rebalance", "day")
    days.write.mode("append").partitionBy("day").parquet(path)
    if path_state(spark, path)[0] == 0:
        # without a day there is no file either, and later reads would miss the columns
        df.limit(0).coalesce(1).write.mode("append").parquet(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
    return df.drop("day") if "day" in df.columns else df
