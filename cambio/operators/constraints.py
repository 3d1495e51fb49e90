"""Inserts, updates and deletes that keep every table valid.

A change is judged row by row: ``judge`` returns the rows that it would add,
replace or remove, each with the rules that it breaks (``refused_for``), and
``apply`` carries out those that break none. Row rules are named as in
``operators.quality``; the key of a table is its first column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.operators.changes import update_where
from cambio.operators.quality import FOREIGN_KEYS, broken_rules, row_rules


def _with_match(rows: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Rows with a column that is true where ``column`` is among the keys, else NULL."""
    found = keys.toDF(column).distinct().withColumn(flag, F.lit(True))
    return rows.join(found, column, "left")


def _judged(frames: dict[str, DataFrame], table: str, rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows in the table's columns with the given rules, the table's own ones and missing parents that they break."""
    rules = rules + row_rules(frames[table], table)
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            flag = f"_{column}_found"
            rows = _with_match(rows, column, frames[parent].select(key), flag)
            rules.append((f"foreign_key:{column}", F.col(column).isNotNull() & F.col(flag).isNull()))
    return rows.select(*frames[table].columns, broken_rules(rules).alias("refused_for"))


def accepted(judged: DataFrame) -> DataFrame:
    return judged.filter(F.size("refused_for") == 0).drop("refused_for")


@dataclass(frozen=True)
class Insert:
    """Add rows. Copies of one row count once; a key that is taken, or that two different new rows share, is refused."""

    table: str
    rows: DataFrame
    action = "insert"

    def judge(self, frames: dict[str, DataFrame]) -> DataFrame:
        columns = frames[self.table].columns
        key, row = columns[0], F.struct(*columns)
        # rows without a key are refused one by one, so they are told apart by all their values
        rows = self.rows.groupBy(key, F.when(F.col(key).isNull(), row).alias("_unkeyed")).agg(
            F.min(row).alias("_row"), (F.min(row) != F.max(row)).alias("_shared")).select("_row.*", "_shared")
        rows = _with_match(rows, key, frames[self.table].select(key), "_taken")
        return _judged(frames, self.table, rows, [("primary_key", F.col("_shared") & F.col(key).isNotNull() | F.col("_taken"))])

    def apply(self, table: DataFrame, judged: DataFrame) -> DataFrame:
        return table.unionByName(accepted(judged))


@dataclass(frozen=True)
class Update:
    """Set columns other than the key, each from the row's old values, where a condition holds."""

    table: str
    where: Column
    values: dict[str, Column]
    action = "update"

    def judge(self, frames: dict[str, DataFrame]) -> DataFrame:
        table = frames[self.table]
        if table.columns[0] in self.values:
            raise ValueError(f"the key {table.columns[0]} can't be updated: delete the row and insert another")
        return _judged(frames, self.table, update_where(table.filter(self.where), F.lit(True), self.values), [])

    def apply(self, table: DataFrame, judged: DataFrame) -> DataFrame:
        changed = accepted(judged)
        return table.join(changed.select(table.columns[0]), table.columns[0], "left_anti").unionByName(changed)


@dataclass(frozen=True)
class Delete:
    """Remove the rows for which a condition holds, unless a row of any table refers to them."""

    table: str
    where: Column
    action = "delete"

    def judge(self, frames: dict[str, DataFrame]) -> DataFrame:
        key = frames[self.table].columns[0]
        rows, referenced = frames[self.table].filter(self.where).select(key), F.lit(False)
        for i, (child, column, parent, _) in enumerate(FOREIGN_KEYS):
            if parent == self.table:
                rows = _with_match(rows, key, frames[child].select(column), f"_child_{i}")
                referenced = referenced | F.col(f"_child_{i}").isNotNull()
        return rows.select(key, broken_rules([("referenced", referenced)]).alias("refused_for"))

    def apply(self, table: DataFrame, judged: DataFrame) -> DataFrame:
        return table.join(accepted(judged), table.columns[0], "left_anti")


Change = Insert | Update | Delete


def refused(change: Change, judged: DataFrame) -> DataFrame:
    """One row per refused change and rule."""
    return judged.select(F.lit(change.action).alias("action"), F.lit(change.table).alias("table_name"),
                         F.col(judged.columns[0]).cast("bigint").alias("row_id"),
                         F.explode("refused_for").alias("rule")).distinct()
