"""Joins in which single keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is hot, so there are fewer hot keys than this.
HOT_KEYS = 1_000


def joined_by_key(rows: DataFrame, table: DataFrame, keys: list[str], n_rows: str) -> DataFrame:
    """Inner join of `rows` with `table`, which has one row per key and tells in column `n_rows` how many rows hold it.

    The table's rows of hot keys, fewer than HOT_KEYS, go to every task, so the
    rows with these keys stay where they are.  All others are joined as usual.
    """
    total = table.agg(F.sum(n_rows)).first()[0] or 0
    hot = F.col(n_rows) * HOT_KEYS > total
    hot_table = F.broadcast(table.where(hot))
    others = rows.join(F.broadcast(table.where(hot).select(keys)), keys, "left_anti")
    return rows.join(hot_table, keys).unionByName(others.join(table.where(~hot), keys))
