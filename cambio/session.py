"""Spark session settings shared by jobs, tests and the command line."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic off for decimals is not needed,
# but timestamps must never shift, so the session zone is UTC.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # streams remember every id they have seen; that state belongs on disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "cambio",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects.

    On a cluster, leave ``master`` unset so that spark-submit decides. The
    shuffle partition count defaults to Spark's own unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A local session that names none gets a new temporary folder; on a cluster
    that is an error, since executors can't read the driver's own folders.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="cambio-")
        context.setCheckpointDir(current)
    return current


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob pattern, in any store that Spark reads."""
    place, store = _place(spark, pattern)
    return bool(store.globStatus(place))


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Size, number of files and last change of a path in any store that Spark reads; None if it doesn't exist."""
    place, store = _place(spark, path)
    if not store.exists(place):
        return None
    held = store.getContentSummary(place)
    return held.getLength(), held.getFileCount(), store.getFileStatus(place).getModificationTime()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and go on from the files.

    Used for results that several later steps share and that are costly to
    recompute. Later steps read only the columns they need, and a lost executor
    costs only its own tasks. Such files are read a few times and never kept, so
    they are packed tightly.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/step-{uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Operators that run Python on executors (the admission fold) call this. On a
    cluster where the package is installed or passed with --py-files it only
    adds an identical copy.
    """
    import os
    import shutil

    import cambio

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(cambio.__file__))
    staging = tempfile.mkdtemp(prefix="cambio-lib-")
    archive = shutil.make_archive(os.path.join(staging, "cambio"), "zip", os.path.dirname(package_dir), "cambio")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
