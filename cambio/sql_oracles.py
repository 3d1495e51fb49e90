"""Oracle SQL kept beside the query code, one file per query it states.

Each ``*.sql`` file under ``cambio/operators/sql`` and ``cambio/plans/sql`` is
plain SQL (DuckDB dialect) over the raw tables registered under their own
names. Tests run it independently of Spark and compare its result with the
DataFrame query of the same name.
"""

from __future__ import annotations

import os

_FOLDERS = ("operators/sql", "plans/sql")


def all_sql() -> dict[str, str]:
    here = os.path.dirname(os.path.abspath(__file__))
    out = {}
    for folder in _FOLDERS:
        path = os.path.join(here, folder)
        for name in sorted(os.listdir(path)):
            if name.endswith(".sql"):
                with open(os.path.join(path, name), encoding="utf-8") as f:
                    out[name[:-4]] = f.read()
    return out
