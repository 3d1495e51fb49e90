"""Packing documents into batches with little padding.

A batch pads all its documents to one length. The operator counts how many
documents have which length, chooses the lengths to pad to by dynamic
programming over that histogram, so that the total padding is least for the
number of buckets allowed, and fills batches up to a token budget inside each
bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cambio.llm.stored import stored

#: Lengths up to this are counted one by one, longer ones in steps of at most 1/256 of the length.
EXACT_LENGTHS = 1024
STEPS = 128


def count_pieces(text: Column) -> Column:
    """Words and single punctuation marks of a text, a length that needs no vocabulary (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("bigint")


def histogram_bin(length: Column) -> Column:
    """The upper end of the bin of a length; at most 1024 + 128 bins for each doubling beyond."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(length.cast("double"))) - 7).cast("bigint")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / step) * step).cast("bigint")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that leave the least padding.

    lengths: ascending; counts: documents of each; tokens: their real tokens.
    The table holds the least padding of the first i lengths in k buckets.
    """
    docs, real = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(tokens)])
    n = len(lengths)
    least = np.full(n + 1, np.inf)
    least[0] = 0
    came = []
    for _ in range(min(buckets, n)):
        after, back = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        after[0] = 0
        for i in range(1, n + 1):
            padding = least[:i] + (docs[i] - docs[:i]) * float(lengths[i - 1]) - (real[i] - real[:i])
            back[i] = np.argmin(padding)
            after[i] = padding[back[i]]
        came.append(back)
        least = after
    bounds, i = [], n
    for back in reversed(came):
        if i:
            bounds.append(int(lengths[i - 1]))
            i = back[i]
    return bounds[::-1]


def pack(docs: DataFrame, length: Column, buckets: int = 16, token_budget: int = 32_768) -> DataFrame:
    """Assign every row of ``docs`` (doc_id) to a bucket, a batch and a place in it.

    length: the tokens of a row; null counts as 0. Returns doc_id, n_tokens,
    padded_to, batch (from 0 in each bucket) and place (from 0 in each batch).
    A batch holds as many documents as fit padded into ``token_budget``, and
    one if even that one does not fit. Only the last batch of a bucket may have
    room left. Empty documents share the shortest bucket. Equal rows are packed
    each. An empty table gives an empty result.

    The histogram has a bounded number of bins whatever the data, so the driver
    solves it. Places are counted in shares of a bucket, each in a task of its
    own, and shifted by the totals of the shares before.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("bigint").alias("n_tokens"))
                  .withColumn("bin", histogram_bin(F.col("n_tokens"))), "lengths")
    bins = rows.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("t"),
                                   F.max("n_tokens").alias("longest")).orderBy("bin").collect()
    column = lambda k: np.array([r[k] for r in bins], np.int64)
    bounds = best_bounds(column("longest"), column("n"), column("t"), buckets) if bins else [0]

    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    placed = rows.select("doc_id", "n_tokens",
                         F.array_min(F.filter(ends, lambda b: b >= F.col("n_tokens"))).alias("padded_to"),
                         F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(shares)).alias("share"))
    placed = stored(placed, "bucketed")
    totals = placed.groupBy("padded_to", "share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("padded_to").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("padded_to", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("padded_to", "share").orderBy("doc_id", "n_tokens")
    rank = F.row_number().over(own) - 1 + F.col("shift")
    fits = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1)))).cast("bigint")
    return placed.join(F.broadcast(shifts), ["padded_to", "share"]).withColumn("rank", rank).select(
        "doc_id", "n_tokens", "padded_to", F.floor(F.col("rank") / fits).alias("batch"),
        F.pmod("rank", fits).alias("place"))
