"""Every query with oracle SQL returns the same rows as that SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from cambio.plans import queries as q
from cambio.sql_oracles import all_sql
from tests.conftest import data_dir
from tests.helpers import rows_of_spark, rows_of_sql, same_rows

SQL = all_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(q, name)(spark, path)
    got = rows_of_spark(df)
    want = rows_of_sql(path, SQL[name], df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    assert same_rows(got, want), f"{name}: rows differ from SQL"
