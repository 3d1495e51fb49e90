"""The replayed ledger on disk: a base snapshot, and one folder of changes for each later batch.

A batch writes only the rows it adds or changes, so what it writes depends on its
own size, not on the history. Its folder names the folder it builds on; readers
follow that chain and merge it. Ids that were delivered are kept as bitmaps, one for
each range of 32,768 ids, and a batch adds bitmaps only for the ranges it touches.
``compact`` writes a long chain as a new base.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators.replay import DECIDED_COLUMNS, LedgerState
from cambio.session import path_state
from cambio.sources.outputs import write_table

#: Tables to which batches only add rows, and those whose rows they replace, with their key.
ADDED = ("orders", "decisions", "order_events", "postings")
REPLACED = {"balances": "account_id", "client_history": "client_status_id"}


def seen_ids(ids: dict[str, DataFrame]) -> DataFrame:
    """Bitmaps of the ids in the first column of each table: table_name, bucket, ids."""
    def bitmaps(name: str, df: DataFrame) -> DataFrame:
        key = F.col(df.columns[0])
        return df.filter(key.isNotNull()).groupBy(F.bitmap_bucket_number(key).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("ids")).select(F.lit(name).alias("table_name"), "bucket", "ids")

    return reduce(DataFrame.unionByName, [bitmaps(name, df) for name, df in ids.items()])


def unseen(df: DataFrame, key: str, seen: DataFrame) -> DataFrame:
    """The rows whose id no bitmap of ``seen`` (bucket, ids) holds; rows without an id stay."""
    place = F.bitmap_bit_position(F.col(key))
    byte = F.conv(F.hex(F.substring("_ids", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    known = seen.select(F.col("bucket").alias("_bucket"), F.col("ids").alias("_ids"))
    return df.withColumn("_bucket", F.bitmap_bucket_number(F.col(key))).join(known, "_bucket", "left").filter(
        ~F.coalesce(found, F.lit(False))).select(*df.columns)


def write_ledger(state: LedgerState, seen: DataFrame, folder: str, previous: str | None = None) -> None:
    """Write a base snapshot or, with the folder it builds on, the changes of a batch."""
    spark = state.balances.sparkSession
    for name in (*ADDED, *REPLACED):
        write_table(getattr(state, name), folder, name)
    write_table(seen, folder, "seen_ids")
    # last, so that only a complete batch can be read
    write_table(spark.createDataFrame([(previous,)], "folder string"), folder, "builds_on")


def chain(spark: SparkSession, folder: str) -> list[str]:
    """The folders that make up a ledger, the newest first."""
    out = []
    while folder:
        if path_state(spark, f"{folder.rstrip('/')}/builds_on/_SUCCESS") is None:
            raise FileNotFoundError(f"{folder} holds no complete ledger: run its job again")
        out.append(folder.rstrip("/"))
        folder = spark.read.parquet(f"{out[-1]}/builds_on").first()["folder"]
    return out


def read_ledger(spark: SparkSession, folder: str) -> tuple[LedgerState, DataFrame]:
    """The ledger after all batches up to ``folder``, and the ids seen so far (table_name, bucket, ids)."""
    folders = chain(spark, folder)
    read = lambda name: spark.read.parquet(*[f"{f}/{name}" for f in folders])
    parts = {name: read(name) for name in ADDED}
    for name, key in REPLACED.items():
        ages = [spark.read.parquet(f"{f}/{name}").withColumn("_age", F.lit(age)) for age, f in enumerate(folders)]
        if len(ages) == 1:
            parts[name] = ages[0].drop("_age")
            continue
        rows = reduce(DataFrame.unionByName, ages)
        columns = [c for c in rows.columns if c != "_age"]
        parts[name] = rows.groupBy(F.col(key).alias("_key")).agg(F.min_by(F.struct(*columns), "_age").alias("_row")).select("_row.*")
    seen = read("seen_ids")
    if len(folders) > 1:
        seen = seen.groupBy("table_name", "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    return LedgerState(admitted=parts["balances"], decided=parts["decisions"].select(*DECIDED_COLUMNS), **parts), seen


def compact(spark: SparkSession, folder: str, output_folder: str) -> None:
    """Write the ledger after all batches up to ``folder`` as a new base snapshot."""
    state, seen = read_ledger(spark, folder)
    write_ledger(state, seen, output_folder)
