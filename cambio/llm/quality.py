"""Text quality from a generalised additive model with pairwise interactions.

Each feature is cut into bins. Shallow trees, boosted one feature after the
other in turn, add up to one lookup table for each feature; then trees over two
features do so for the pairs that explain most of what is left. A text's score
is the sum of its bins' entries, so scoring needs no trees, and every entry can
be read as a reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.features import FEATURES, text_features
from cambio.llm.sampling import hashed_sample
from cambio.session import ship_library

#: About the number of labelled rows that a model is fitted on, or all of fewer.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 32, 8, 120, 60, 10, 0.1
#: Texts turned into features at a time.
SLICE = 500


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two features to a table over their coarse bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], side="right")]
        rough = [np.searchsorted(edges, x[:, k], side="right") for k, edges in enumerate(self.coarse)]
        for (i, j), table in self.pairs.items():
            total += table[rough[i], rough[j]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values of a tree over ordered bins, split where squared gradients over weights gain most."""
    out = np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        if gain.max() > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            cut = int(gain.argmax()) + 1
            out = np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                  _tree(gradient[cut:], weight[cut:], depth - 1)])
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree that splits the first feature once and then each side by the second."""
    best, out = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        sides = [(slice(None, cut), gradient[:cut].sum(0), weight[:cut].sum(0)),
                 (slice(cut, None), gradient[cut:].sum(0), weight[cut:].sum(0))]
        trees = [_tree(g, w, 1) for _, g, w in sides]
        gain = sum((2 * t * g - t * t * (w + 1 / len(w))).sum() for t, (_, g, w) in zip(trees, sides))
        if gain > best:
            best = gain
            for t, (rows, _, _) in zip(trees, sides):
                out[rows] = t
    return out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the model to features and 0/1 labels by cyclic gradient boosting on the logistic loss."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    bins = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)]
    rough = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(coarse)]
    tables, total = [np.zeros(len(e) + 1) for e in edges], np.full(len(x), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, at in enumerate(bins):
            g, w = slopes()
            step = RATE * _tree(np.bincount(at, g, len(tables[k])), np.bincount(at, w, len(tables[k])))
            tables[k] += step
            total += step[at]

    def spread(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        at, (g, w) = rough[i] * shape[1] + rough[j], slopes()
        return at, *(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, w))

    def explains(pair: tuple[int, int]) -> float:
        _, g, w = spread(*pair)
        return float((g ** 2 / (w + 1)).sum())

    pairs = {p: np.zeros((len(coarse[p[0]]) + 1, len(coarse[p[1]]) + 1))
             for p in sorted(combinations(range(x.shape[1]), 2), key=explains, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for pair, table in pairs.items():
            at, g, w = spread(*pair)
            step = RATE * _pair_tree(g, w)
            table += step
            total += step.ravel()[at]
    return AdditiveModel(base, edges, tables, coarse, pairs)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    About ``sample_rows`` labelled rows are used, or all of fewer, chosen by a hash of the id;
    only their features reach the driver. Rows with a null id or label teach
    nothing. Without labels every score is 0.5.
    """
    ship_library(docs.sparkSession)
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = hashed_sample(known, sample_rows, "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            x = text_features(b.column(1))
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, x.T)], ["quality", *FEATURES])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(
        describe, ", ".join(f"{c} double" for c in ["quality", *FEATURES])).toPandas().to_numpy(float)
    rows = rows[np.lexsort(rows.T)]
    return fit(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return doc_id and score, from 0 to 1, for every row of ``docs`` (doc_id, text); null texts count as empty."""
    ship_library(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(text_features(b.column(1))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``, with all their columns.

    Rows are judged where they are read: nothing is shuffled or joined.
    """
    ship_library(docs.sparkSession)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            yield b.filter(pa.array(model.score(text_features(b.column(at))) >= least))

    return docs.mapInArrow(keep, docs.schema)
