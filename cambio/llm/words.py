"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

Text stays in Arrow's own UTF-8 buffer: word bounds come from byte masks and a
word's hash from a running polynomial over its bytes, so no Python object is
made for a word. A-Z count as a-z; every other byte counts as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = pow(0x9E3779B97F4A7C15, 3, 1 << 64)
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(20240102).integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
#: Words hashed at a time; bounds the 64-bit working arrays whatever a text's length.
_WINDOW = 100_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices_by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts have about ``size`` bytes; a longer text is a piece of its own."""
    for batch in batches:
        bounds = text_bytes(batch.column(column))[1]
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_bounds(raw: np.ndarray, bounds: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the bytes of texts, which ``bounds`` separates; ``space`` flags the bytes between words."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~space[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(raw: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = _LOWER) -> np.ndarray:
    """Hashes of the words between the given bytes, each byte read as ``fold`` says."""
    out = np.empty(len(start), np.uint64)
    for lo in range(0, len(start), _WINDOW):
        hi = min(lo + _WINDOW, len(start))
        first, last = start[lo], end[hi - 1]
        up, down = _powers(last - first + 1)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTES[fold[raw[first:last]]] * up[:last - first], out=total[1:])
        a = start[lo:hi] - first
        out[lo:hi] = mix((total[end[lo:hi] - first] - total[a]) * down[a])
    return out


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and the n + 1 word offsets of its rows.

    Words are runs of bytes other than space and 0x09-0x0D.
    """
    raw, bounds = text_bytes(column)
    start, end = word_bounds(raw, bounds)
    return hash_words(raw, start, end), np.searchsorted(start, bounds)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its five-word shingles.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words, bounds = word_hashes(column)
    k = SHINGLE_WORDS
    n = max(0, len(words) - k + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(k):
        rolled += words[i:i + n] * _PLACES[i]
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= k:
            yield np.unique(rolled[a:b - k + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * _PLACES[:b - a], keepdims=True) + _PLACES[k:] * np.uint64(b - a))
        else:
            yield words[:0]
