"""Stretches of words that repeat with a period, such as a line copied many times over.

A run is a stretch of consecutive words with smallest period q that is at least
four periods and six words long and that no neighbouring word extends.

Periods are searched by scale: those from L to 2L - 1 with blocks of L words. A
run with such a period holds aligned blocks that occur again one period later. For
all blocks and distances at once, the squared differences between a block and the
words at that distance are summed through a number-theoretic transform, in whole
numbers modulo a prime; a sum of zero marks an occurrence. Neighbouring blocks that
recur at one distance form a seed, which is compared word by word and extended to
both sides by less than a block. Texts of a record batch are searched together,
each scale only in texts long enough for it, so work and memory grow with the
words of a text times the square of the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.llm.words import hash_words, mix, slices_by_bytes, text_bytes, word_bounds
from cambio.session import ship_library

LEAST_PERIODS, LEAST_WORDS = 4, 6

#: A prime p with p - 1 divisible by 2^27, and a generator of its multiplicative group.
_P, _ROOT = 2013265921, 31
_PRIME = np.uint64(_P)
#: Words transformed at a time, unless a single block is longer; small enough for a processor's cache.
_WINDOW = 1 << 15
_AS_IS = np.arange(256, dtype=np.uint8)


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // _PRIME * _PRIME


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The powers w^0 .. w^(size/2 - 1) of a root of unity of order ``size``."""
    w = pow(_ROOT, (_P - 1) // size * (-1 if inverse else 1), _P)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _mod(powers * np.uint64(pow(w, len(powers), _P)))])
    return powers


@lru_cache(maxsize=32)
def _mirror(size: int) -> np.ndarray:
    """Where frequency -k stands for each k, both in the bit-reversed order of the transforms."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    return place[-order % size]


def _twist(x: np.ndarray, roots: np.ndarray) -> np.ndarray:
    return _mod(x * np.repeat(roots, x.shape[-1]).reshape(len(roots), -1))


def _transform_blocks(blocks: np.ndarray) -> np.ndarray:
    """Transforms of the columns of ``blocks``, followed by as many zeros; frequencies in bit-reversed order."""
    rows, n = blocks.shape
    x = np.concatenate([blocks, _twist(blocks, _roots(2 * rows, False))])
    half = rows // 2
    while half:
        pairs = x.reshape(-1, 2, half, n)
        a, b = pairs[:, 0], pairs[:, 1]
        total, apart = a + b, a + (_PRIME - b)
        pairs[:, 0] = np.minimum(total, total - _PRIME)
        pairs[:, 1] = _twist(apart, _roots(2 * half, False))
        half //= 2
    return x


def _invert(x: np.ndarray) -> np.ndarray:
    """The inverse of the transform, in place."""
    rows, n = x.shape
    half = 1
    while half < rows:
        pairs = x.reshape(-1, 2, half, n)
        a, b = pairs[:, 0].copy(), _twist(pairs[:, 1], _roots(2 * half, True))
        total, apart = a + b, a + (_PRIME - b)
        pairs[:, 0] = np.minimum(total, total - _PRIME)
        pairs[:, 1] = np.minimum(apart, apart - _PRIME)
        half *= 2
    return _mod(x * np.uint64(pow(rows, -1, _P)))


def _occurrences(residues: np.ndarray, size: int, searched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words, of those ``searched``, and distances from size to 2 size - 1 at which they seem to recur."""
    blocks = residues.reshape(-1, size)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mod(residues * residues), dtype=np.uint64)])
    found, step = [], max(1, _WINDOW // size)
    for lo in range(0, len(searched), step):
        hi = min(lo + step, len(searched))
        if not searched[lo:hi].any():
            continue
        spectrum = _transform_blocks(np.ascontiguousarray(blocks[lo:hi + 2].T))
        ahead = spectrum[:, 1:-1].copy()
        ahead[:size] += spectrum[:size, 2:]
        ahead[size:] += _PRIME - spectrum[size:, 2:]
        product = _invert(_mod(spectrum[_mirror(2 * size), :-2] * _mod(ahead)))[:size]
        start = np.arange(lo, hi) * size
        there = start + size + np.arange(size)[:, None]
        apart = (squares[start + size] - squares[start]) + (squares[there + size] - squares[there]) + 2 * (_PRIME - product)
        lag, block = np.nonzero((_mod(apart) == 0) & searched[lo:hi])
        found.append((block + lo, lag + size))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _seeds(block: np.ndarray, distance: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring blocks with the same distance that a run may hold: positions of their first and last, and which they are."""
    cut = np.flatnonzero((np.diff(distance) != 0) | (np.diff(block) != 1)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(block)]]) - 1
    longest = (last - first + 3) * size - 2 + distance[first]
    fits = longest >= np.maximum(LEAST_PERIODS * distance[first], LEAST_WORDS)
    first, last = first[fits], last[fits]
    sizes = last - first + 1
    inside = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    return first, last, inside


def _equal_words(words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """For each place, which of the ``size`` words from it equal those at its distance; words before the first never do."""
    there = at[:, None] + np.arange(size)
    return (words[there] == words[there + distance[:, None]]) & (there >= 0)


def _whole_blocks(words: np.ndarray, block: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    step = max(1, _WINDOW // size)
    return np.concatenate([np.zeros(0, bool), *(
        _equal_words(words, block[i:i + step] * size, distance[i:i + step], size).all(1) for i in range(0, len(block), step))])


def _runs_of_scale(words: np.ndarray, residues: np.ndarray, size: int, known: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs with a smallest period from ``size`` to 2 ``size`` - 1.

    ``known`` holds the runs of smaller periods. Blocks so deep inside one of them that they can't belong to another run are left out.
    """
    n_blocks = len(words) // size - 3
    start = np.arange(n_blocks) * size
    searched = np.ones(n_blocks, bool)
    if len(known):
        by_start = known[np.argsort(known[:, 0], kind="stable")]
        reach = np.concatenate([[0], np.maximum.accumulate(by_start[:, 0] + by_start[:, 1])])
        searched = reach[np.searchsorted(by_start[:, 0], start, "right")] < start + 3 * size
    block, distance = _occurrences(residues[:(n_blocks + 2) * size], size, searched)
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    if len(block):
        inside = _seeds(block, distance, size)[2]
        block, distance = block[inside], distance[inside]
        same = _whole_blocks(words, block, distance, size)
        block, distance = block[same], distance[same]
    if not len(block):
        return known[:0]
    first, last, _ = _seeds(block, distance, size)
    found, step = [known[:0]], max(1, _WINDOW // size)
    for i in range(0, len(first), step):
        a, b = first[i:i + step], last[i:i + step]
        period, begin, end = distance[a], block[a] * size, (block[b] + 1) * size
        before = np.argmin(np.pad(_equal_words(words, begin - size, period, size)[:, ::-1], ((0, 0), (0, 1))), axis=1)
        after = np.argmin(np.pad(_equal_words(words, end, period, size), ((0, 0), (0, 1))), axis=1)
        begin, length = begin - before, end + after + period - begin + before
        good = (before < size) & (after < size) & (length >= np.maximum(LEAST_PERIODS * period, LEAST_WORDS))
        found.append(np.stack([begin, length, period], axis=1)[good])
    runs = np.concatenate(found)
    width = len(words) + 1
    return runs[~np.isin(runs[:, 0] * width + runs[:, 1], known[:, 0] * width + known[:, 1])]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs in texts given as word hashes: the text of each and its start, length and period, by text, start and period."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    order = order[:np.count_nonzero(sizes >= LEAST_WORDS)]
    if not len(order):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    # longest texts first, with a word of its own behind each: every scale then works on the beginning
    length = sizes[order] + 1
    at = np.concatenate([[0], np.cumsum(length)])
    room = at[-1] + 8 * int(length[0])
    line = mix(np.arange(1, room + 1, dtype=np.uint64) ^ np.uint64(0x5DEECE66D1234567))
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    line[:at[-1]][inside] = words[np.repeat(bounds[order] - at[:-1], length)[inside] + np.flatnonzero(inside)]
    residues = _mod(mix(line))
    known, size = np.zeros((0, 3), np.int64), 1
    while True:
        texts = np.count_nonzero(length - 1 >= max(LEAST_PERIODS * size, LEAST_WORDS))
        if not texts:
            break
        blocks = -(-int(at[texts]) // size) + 3
        known = np.concatenate([known, _runs_of_scale(line[:blocks * size], residues, size, known)])
        size *= 2
    text = np.searchsorted(at, known[:, 0], "right") - 1
    known[:, 0] -= at[text]
    text = order[text]
    by = np.lexsort((known[:, 2], known[:, 0], text))
    return text[by], known[by]


def _collapsed(raw: np.ndarray, bounds: np.ndarray, start: np.ndarray, end: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end = start[keep], end[keep]
    at = np.searchsorted(start, bounds)
    closing = at[1:][at[1:] > at[:-1]] - 1
    stop = end + 1
    stop[closing] -= 1
    change = np.zeros(len(raw) + 2, np.int8)
    change[start] += 1
    change[stop] -= 1
    taken = np.cumsum(change[:len(raw)], dtype=np.int8).astype(bool)
    out = raw[taken]
    sizes = np.concatenate([[0], np.cumsum(stop - start)])
    gap = sizes[1:] - 1
    gap = np.delete(gap, closing)
    out[gap] = 32
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes[at].astype(np.int32)), pa.py_buffer(out.tobytes()))


_FIELDS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "text"):
        raw, bounds = text_bytes(batch.column("text"))
        start, end = word_bounds(raw, bounds)
        at = np.searchsorted(start, bounds)
        text, runs = find_runs(hash_words(raw, start, end, _AS_IS), at)
        change = np.zeros(len(start) + 1, np.int64)
        np.add.at(change, at[text] + runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(change, at[text] + runs[:, 0] + runs[:, 1], 1)
        keep = np.cumsum(change)[:-1] == 0
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(_FIELDS)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lists, _collapsed(raw, bounds, start, end, keep)], ["doc_id", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text of ``docs`` (doc_id, text) and write each run's words once.

    Words are what stands between spaces and the characters 0x09 to 0x0D. Returns a
    row for each row: doc_id; runs, a list of (start, length, period) counted in words
    from 0, by start and period; and collapsed, the text's words joined by one space
    without those that stand in a run after its first period. A null or empty text
    has no runs and an empty collapsed text. Repeated rows are answered each, an empty
    table gives an empty result, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
               "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first in the list. Null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
