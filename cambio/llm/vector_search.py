"""Exact top-k search by inner product, after the MaxScore method.

Vectors are integer points; each dimension is a term. Queries and vectors are
cut into blocks, and every block of queries meets every block of vectors once:
a few blocks of either kind form a cell of a grid, which one task searches, so
that no machine needs to hold all queries or all vectors.
Within such a meeting a query's terms are ordered by the most that they can add
in this block. The essential ones are added up for all vectors; the others are
probed only for vectors whose score so far can still reach the best k. The best
k of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.stored import stored
from cambio.session import ship_library

BLOCK_ROWS, QUERY_ROWS = 8192, 1024
SCALE = 1024
#: Blocks of queries and of vectors that meet in one cell of the grid, on average at most.
CELL_QUERIES, CELL_VECTORS = 16, 8
#: Terms added between two looks at which vectors are still competitive.
STEP = 8
_BLOCK = "ids binary, points binary, width long"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components; an empty vector is usable."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def _blocks(rows: int):
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                vectors = batch.column(1)
                lengths = np.diff(np.asarray(vectors.offsets))
                width = int(lengths.max())
                points = np.zeros((len(lengths), width), "<i8")
                points[np.arange(width) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy().astype(float))
                yield pa.RecordBatch.from_pydict({"ids": [batch.column(0).to_numpy().astype("<i8").tobytes()],
                                                  "points": [points.tobytes()], "width": [width]})
    return block


def _largest(points: np.ndarray) -> np.ndarray:
    """The largest absolute value of each term."""
    return np.abs(points.astype(float)).max(axis=0)


def best_of_block(query: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
                  bounds: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows and scores of the k best vectors for a query, ties to smaller ids. ``bounds``: least and most by term."""
    most = np.maximum(query * bounds[0], query * bounds[1])
    order = np.argsort(-(most - np.minimum(query * bounds[0], query * bounds[1])), kind="stable")
    rest = np.concatenate([np.cumsum(most[order][::-1])[::-1], [0]])
    rows, at, floor = np.arange(len(ids)), 0, -np.inf
    score = np.zeros(len(ids), points.dtype)
    if len(ids) > 4 * k:
        tried = np.linspace(0, len(ids) - 1, 4 * k).astype(int)
        floor = np.partition(points[tried] @ query, -k)[-k]
    essential = int(np.searchsorted(-rest, -max(floor, 0) / 2)) if np.isfinite(floor) else len(order)
    while at < len(order):
        upto = min(len(order), max(essential, at + STEP))
        terms = order[at:upto]
        score = score + points[np.ix_(rows, terms)] @ query[terms]
        at = upto
        keep = score + rest[at] >= floor
        rows, score = rows[keep], score[keep]
        if len(rows) > k:
            # the k-th best score so far, completed by the least that the other terms can add, is a safe floor too
            least = np.minimum(query * bounds[0], query * bounds[1])[order[at:]].sum()
            floor = max(floor, np.partition(score, -k)[-k] + least)
    best = np.lexsort((ids[rows], -score))[:k]
    return rows[best], score[best]


def _search_blocks(queries: dict[str, Any], vectors: dict[str, Any], k: int) -> pa.RecordBatch:
    """The k best vectors of a block for each query of another, without the query's own id."""
    q_ids, ids = (np.frombuffer(block["ids"], "<i8") for block in (queries, vectors))
    common = min(queries["width"], vectors["width"])
    asked, have = (np.frombuffer(block["points"], "<i8").reshape(len(i), block["width"])[:, :common]
                   for block, i in ((queries, q_ids), (vectors, ids)))
    # doubles are faster, and exact as long as no sum can pass 2^53
    most = sum(float(a) * float(b) for a, b in zip(_largest(asked), _largest(have)))
    number = float if most < 2**53 else np.int64
    asked, have = asked.astype(number), have.astype(number)
    bounds = have.min(axis=0), have.max(axis=0)
    order = np.argsort(ids, kind="stable")
    best = []
    for own, query in zip(q_ids, asked):
        same = np.searchsorted(ids[order], [own, own + 1])
        rows, score = best_of_block(query, have, ids, k + int(same[1] - same[0]), bounds)
        other = ids[rows] != own
        found, score = ids[rows][other][:k], score[other][:k]
        best.append((np.full(len(found), own), found, score.astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*best)], schema=_FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner products for each query.

    Both tables have vec_id and embedding; components x count as
    floor(1024 * x), missing ones of shorter vectors as 0. A query doesn't find
    rows with its own id. Vectors that are null or hold null or non-finite
    components take no part, nor do rows without an id. Returns query_id, rank
    from 1, vec_id and score; ties go to the smaller vec_id. Fewer than k
    candidates give fewer rows, empty tables none. Scores are exact as long as
    the absolute values that they add up fit a long.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def blocks(df: DataFrame, rows: int, what: str) -> DataFrame:
        clean = df.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return stored(clean.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_blocks(rows), _BLOCK), what)

    def dealt(blocks: DataFrame, own: str, ways: int, other: str, copies: int) -> DataFrame:
        return blocks.select("*", F.pmod(F.xxhash64("ids"), F.lit(ways)).cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("across", "down")

    asked, held = blocks(queries, QUERY_ROWS, "query-blocks"), blocks(vectors, BLOCK_ROWS, "vector-blocks")
    across, n = max(1, -(-asked.count() // CELL_QUERIES)), held.count()
    # few vectors are spread thinly, so that all tasks have some to search
    down = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * n), -(-n // CELL_VECTORS))

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [_search_blocks(q, v, k) for q in queries.to_pylist() for v in vectors.to_pylist()]
        return pa.Table.from_batches(found, _FOUND)

    found = dealt(asked, "across", across, "down", down).cogroup(dealt(held, "down", down, "across", across)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
