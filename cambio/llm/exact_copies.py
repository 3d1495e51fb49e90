"""Exact duplicate removal against a persistent digest index.

The index is a table with one row per text ever kept, bucketed and sorted by
the text's SHA-256. A new load is reduced to one candidate per digest before
anything is shuffled, compared with the index by a sort-merge anti-join that
reads the index's buckets where they lie, and the survivors are appended.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
Of equal texts within a load the row with the largest id stays; a text that the
index has keeps the row that an earlier load gave it, so repeating a load
changes nothing. Rows without an id come after all rows with one.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.llm.stored import new_path, stored
from cambio.session import path_state

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_digest(text: Column) -> Column:
    """The 32 bytes of the SHA-256 of the normalised text."""
    return F.unhex(F.sha2(ascii_lower(text).cast("binary"), 256))


class DigestIndex:
    """Digests of the texts kept so far, at ``path``.

    Opening the same path again, also in another session, continues the index.
    ``buckets`` must then be the number it was made with, which is kept beside
    it at ``path`` + "_buckets": with another one, known texts would not be found.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark = spark
        note = f"{path.rstrip('/')}_buckets"
        if path_state(spark, f"{note}/_SUCCESS") is None:
            spark.range(buckets, buckets + 1).toDF("buckets").coalesce(1).write.mode("append").parquet(note)
        if others := {row[0] for row in spark.read.parquet(note).distinct().limit(2).collect()} - {buckets}:
            raise ValueError(f"the index at {path} has {others.pop()} buckets, not {buckets}")
        self.name = "digest_index_" + md5(path.encode()).hexdigest()
        place = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'")

    def entries(self) -> DataFrame:
        """All rows of the index, those that other sessions have added included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, groups: DataFrame) -> None:
        """Append the digests (digest, last_id) that the index lacks."""
        known = self.entries().select("digest").hint("merge")
        new = groups.join(known, "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
        new.write.insertInto(self.name)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared folder, with a bucket for each shuffle partition."""
    return DigestIndex(spark, new_path(spark, "digests"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def find_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the texts of ``docs`` (doc_id, text) to the index and say which rows stay.

    Returns a row for each input row: doc_id; keep_id, the row that stays for
    this text; group_size, the rows of this load with the text; kept; and
    text_sha256. An empty table gives an empty result.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "row-digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("group_size"))
    index.add(groups)
    # stored, so that a text with very many copies is an ordinary skewed join, which Spark splits
    answers = stored(groups.join(index.entries(), "digest"), "kept")
    return rows.join(answers, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each text.

    A row delivered more than once, or several rows without an id, stay once.
    """
    columns = docs.columns
    taken = {c.lower() for c in columns}
    digest, key = (next(n for i in range(len(taken) + 1) if (n := f"_{base}{i}") not in taken)
                   for base in ("digest", "key"))
    lowest = F.lit(-(1 << 63)).cast("bigint")
    winners = find_exact_copies(docs, index).filter("kept").select(
        F.unhex("text_sha256").alias(digest), F.coalesce("keep_id", lowest).alias(key))
    tagged = docs.withColumns({digest: text_digest(F.col("text")), key: F.coalesce("doc_id", lowest)})
    return tagged.join(winners, [digest, key], "left_semi").dropDuplicates([digest, key]).select(*columns)
