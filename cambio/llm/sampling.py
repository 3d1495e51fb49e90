"""Samples of bounded size that are drawn where the rows lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def hashed_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more, chosen by a hash of ``key``.

    The same rows give the same sample. Nothing is sorted or brought together.
    """
    share = rows / max(rows, df.count())
    return df if share == 1 else df.filter(F.pmod(F.xxhash64(*key), F.lit(_PARTS)) < int(share * _PARTS))
