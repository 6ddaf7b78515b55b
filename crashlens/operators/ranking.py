"""Ordering, top-k and top-with-ties.

Counts alone leave ties in arbitrary order, so every ranking names its
tie-breaking columns: ascending, NULL last.  ``orderBy().limit()`` plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ties(ties: Sequence[str]):
    return [F.col(t).asc_nulls_last() for t in ties]


def top_k(df: DataFrame, col: str, k: int | None, ties: Sequence[str] = ()) -> DataFrame:
    """Rows by ``col`` descending; the first ``k`` (all when ``k`` is None)."""
    ordered = df.orderBy(F.col(col).desc_nulls_last(), *_ties(ties))
    return ordered if k is None else ordered.limit(k)


def bottom_k(df: DataFrame, col: str, k: int | None, ties: Sequence[str] = ()) -> DataFrame:
    """Rows by ``col`` ascending; the first ``k`` (all when ``k`` is None)."""
    ordered = df.orderBy(F.col(col).asc_nulls_last(), *_ties(ties))
    return ordered if k is None else ordered.limit(k)


def top_with_ties(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Every row that reaches the highest ``col`` of its ``by`` group.

    Meant for already aggregated rows (one per group member), where a group
    holds at most one row per distinct member.
    """
    window = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    best = F.max(col).over(window)
    return df.withColumn("_best", best).where(F.col(col) == F.col("_best")).drop("_best")
