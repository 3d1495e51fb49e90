"""Mixing documents so that domains reach target shares of the tokens.

Documents belong to domains softly: a naive Bayes classifier, learned from a
labelled table, gives each text a probability for every domain. The rate of a
document says how often it should appear; rates are fitted by projected
gradient descent on the squared distance between the expected tokens of each
domain and its target. A step needs only the totals of the step before, so the
rates of any document can be computed from its probabilities and the short list
of past errors: no state is kept for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.llm.stored import stored
from cambio.llm.words import mix, word_hashes
from cambio.session import ship_library

#: Words are counted in so many hash buckets.
BUCKETS = 1 << 13
#: A text counts as evidence of at most so many words, which keeps long texts from being certain.
EVIDENCE = 20
MAX_STEPS, TOLERANCE = 40, 1e-4
SLICE = 500


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


@dataclass(frozen=True)
class DomainModel:
    """Log probabilities of domains and of word buckets in each domain."""

    domains: list[str]
    prior: np.ndarray
    words: np.ndarray

    def describe(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of each text and its domain probabilities; a text without words has the prior ones."""
        words, at = word_hashes(column)
        n = np.diff(at)
        bucket = (words & np.uint64(BUCKETS - 1)).astype(np.int64)
        sums = np.concatenate([np.zeros((1, len(self.domains))), np.cumsum(self.words[:, bucket].T, axis=0)])
        fit = (sums[at[1:]] - sums[at[:-1]]) * (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None] + self.prior
        odds = np.exp(fit - fit.max(axis=1, keepdims=True))
        return n, odds / odds.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Learn from all rows of ``labelled`` (domain, text) whose domain is among ``domains``.

    Tasks send word counts by domain and bucket, whose number doesn't grow with
    the rows. A domain without rows gets a prior of one document.
    """
    ship_library(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), BUCKETS + 1), np.int64)
        for b in _slices(batches):
            words, at = word_hashes(b.column(1))
            place = np.repeat(np.array([domains.index(d) for d in b.column(0).to_pylist()], np.int64), np.diff(at))
            both = place * (BUCKETS + 1) + (words & np.uint64(BUCKETS - 1)).astype(np.int64)
            total += np.bincount(both, minlength=total.size).reshape(total.shape)
            for d, n in zip(*np.unique(b.column(0).to_numpy(zero_copy_only=False), return_counts=True)):
                total[domains.index(d), BUCKETS] += n
        place, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(bucket), pa.array(total[place, bucket])],
                                         ["domain", "bucket", "n"])

    rows = labelled.filter(F.col("domain").isin(domains)).select("domain", "text").mapInArrow(
        count, "domain long, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(domains), BUCKETS + 1))
    counts[rows.domain, rows.bucket] = rows.n
    docs, words = counts[:, -1] + 1, counts[:, :-1] + 0.5
    return DomainModel(domains, np.log(docs / docs.sum()), np.log(words / words.sum(axis=1, keepdims=True)))


@dataclass
class Mixture:
    """Fitted rates as a function of domain probabilities; ``errors`` holds a vector for each step."""

    model: DomainModel
    least: float
    errors: list[np.ndarray] = field(default_factory=list)

    def rates(self, chances: np.ndarray) -> np.ndarray:
        out = np.full(len(chances), max(1.0, self.least))
        for error in self.errors:
            out = np.maximum(self.least, out - chances @ error)
        return out


_DESCRIBED = "doc_id long, n_words long, chances array<double>"


def describe_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Words and domain probabilities of every row of ``docs`` (doc_id, text), stored."""
    ship_library(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            n, chances = model.describe(b.column(1))
            ends = np.arange(len(n) + 1, dtype=np.int32) * len(model.domains)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.int64()), pa.array(n), pa.ListArray.from_arrays(pa.array(ends), pa.array(chances.ravel()))],
                ["doc_id", "n_words", "chances"])

    return stored(docs.select("doc_id", "text").mapInArrow(describe, _DESCRIBED), "domains")


def fit_rates(described: DataFrame, model: DomainModel, targets: dict[str, float | None], least: float = 0.0) -> Mixture:
    """Fit rates of at least ``least`` so that expected tokens by domain match ``targets``.

    A domain whose target is None keeps the share that it has; the other targets
    divide the rest among them. Null texts have no words and repeated rows count
    each time.

    The mixture is as large as the corpus, or with a positive ``least`` large
    enough that no domain needs a rate below it. Distances are measured in the
    metric of the domains' overlap, in which a step that meets no bound is
    exact; so few steps suffice, each one pass over probabilities alone.
    """
    size = len(model.domains)

    def totals(mixture: Mixture, squares: bool) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 1 + size * size * squares)
            for b in batches:
                n = b.column(0).to_numpy().astype(float)
                p = b.column(1).flatten().to_numpy().reshape(-1, size)
                total[:size] += (mixture.rates(p) * n) @ p
                total[size] += n.sum()
                if squares:
                    total[size + 1:] += ((p * n[:, None]).T @ p).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["k", "v"])

        rows = described.select("n_words", "chances").mapInArrow(add, "k long, v double").groupBy("k").agg(
            F.sum("v")).orderBy("k").collect()
        return np.array([r[1] for r in rows])

    mixture = Mixture(model, least)
    first = totals(mixture, True) if described.take(1) else np.zeros(0)
    if not len(first) or not first[size]:
        return mixture
    words = first[size]
    shares = first[:size] / words / max(1.0, least)
    wanted = np.array([targets[d] for d in model.domains], float)
    free = np.isnan(wanted)
    now = first[:size] / first[:size].sum()
    wanted[~free] *= (1 - now[free].sum()) / wanted[~free].sum()
    wanted[free] = now[free]
    scale = max(1.0, least * float(np.max(shares / np.maximum(wanted, 1e-9)))) if least else 1.0
    metric = np.linalg.pinv(first[size + 1:].reshape(size, size) / words, rcond=1e-6, hermitian=True)
    now, before = first[:size] / words, None
    for _ in range(MAX_STEPS):
        if before is not None and np.abs(now - before).max() < TOLERANCE:
            break
        mixture.errors.append(metric @ (now - scale * wanted))
        before, now = now, totals(mixture, False)[:size] / words
    return mixture


def document_rates(described: DataFrame, mixture: Mixture) -> DataFrame:
    """Return doc_id, n_words, domain (the likeliest), chance (its probability) and rate for every document."""
    domains = np.array(mixture.model.domains, object)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = b.column(2).flatten().to_numpy().reshape(-1, len(domains))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(domains[p.argmax(axis=1)], pa.string()), pa.array(p.max(axis=1)),
                 pa.array(mixture.rates(p))], ["doc_id", "n_words", "domain", "chance", "rate"])

    return described.mapInArrow(rate, "doc_id long, n_words long, domain string, chance double, rate double")


def mixed(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat the rows of ``docs`` at their rates, with all their columns.

    The fraction of a rate is decided by a hash of the id, so a repeated run
    gives the same rows. Rows are repeated where they are read. Rows with a null
    text have the rate of a text without words, and each copy of a row is repeated.
    """
    ship_library(docs.sparkSession)
    text, key = docs.columns.index("text"), docs.columns.index("doc_id")

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            ids = b.column(key).fill_null(-1).to_numpy().astype(np.int64).view(np.uint64)
            chance = (mix(ids + np.uint64(1)) >> np.uint64(11)).astype(float) / (1 << 53)
            copies = np.floor(mixture.rates(mixture.model.describe(b.column(text))[1]) + chance).astype(np.int64)
            for lo in range(0, int(copies.max(initial=0))):
                yield b.filter(pa.array(copies > lo))

    return docs.mapInArrow(repeat, docs.schema)
