"""Comparison helpers: results as sorted multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("currency", "fee_rate", "client", "client_status", "account", "transfer_operation", "trade_order", "trade")


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)):
        return v
    return v


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    if len(got) != len(want):
        return False
    key = lambda r: repr(tuple(round(v, 5) if isinstance(v, float) else v for v in r))
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def rows_of_spark(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(folder: str, sql: str, columns=None) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    con.close()
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return sorted((tuple(norm(r[i]) for i in idx) for r in data), key=repr)
