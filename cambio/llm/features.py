"""Numeric features of texts, computed from the UTF-8 bytes of Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cambio.llm.words import text_bytes, word_hashes

FEATURES = ["log_bytes", "log_words", "word_length", "upper", "letters", "digits", "punctuation", "symbols", "space",
            "lines", "distinct_words", "commonest_word", "repeated_pairs", "sentence_ends", "marks_alone", "non_ascii"]


def _table(*ranges: str | tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, np.int64)
    for r in ranges:
        out[[*r.encode()] if isinstance(r, str) else slice(r[0], r[1] + 1)] = 1
    return out


_CLASSES = np.stack([
    _table((65, 90)), _table((65, 90), (97, 122), (128, 255)), _table((48, 57)), _table(".,;:!?'\"()-"),
    _table("#$%&*+/<=>@[\\]^_`{|}~"), _table((9, 13), (32, 32)), _table((10, 10)), _table(".!?"), _table((128, 255))]).astype(np.uint8)


def text_features(column: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text: two sizes on a log scale, the rest as shares. Empty texts give zeros."""
    raw, bounds = text_bytes(column)
    words, at = word_hashes(column)
    n, size = len(column), np.diff(bounds).astype(float)
    out = np.zeros((n, len(FEATURES)))
    full = np.flatnonzero(size)
    counts = np.zeros((len(_CLASSES), n))
    if len(full):
        for k, kind in enumerate(_CLASSES):
            counts[k, full] = np.add.reduceat(kind[raw], bounds[full], dtype=np.int64)
    upper, letters, digits, points, symbols, space, lines, ends, wide = counts
    n_words = np.diff(at)
    per_byte, per_word = np.maximum(size, 1), np.maximum(n_words, 1)
    alone = ((raw[1:-1] == 124) & (raw[:-2] == 32) & (raw[2:] == 32)).astype(np.int64) if len(raw) > 2 else raw[:0]
    places = np.searchsorted(np.flatnonzero(alone) + 1, bounds)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        if b > a:
            _, times = np.unique(words[a:b], return_counts=True)
            out[i, 10], out[i, 11] = len(times) / (b - a), times.max() / (b - a)
            out[i, 12] = (words[a + 1:b] == words[a:b - 1]).sum() / (b - a)
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(n_words)
    out[:, 2] = np.minimum((size - space) / per_word, 100)
    out[:, 3] = upper / np.maximum(letters, 1)
    for k, values in ((4, letters), (5, digits), (6, points), (7, symbols), (8, space), (15, wide)):
        out[:, k] = values / per_byte
    out[:, 9], out[:, 13], out[:, 14] = lines / per_word, ends / per_word, np.diff(places) / per_word
    return out
