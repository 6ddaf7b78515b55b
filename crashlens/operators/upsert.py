"""Keyed upsert of per-interval summary rows into a summary table.

A summary table holds one row per ``start_date``.  Each arrival interval of
the feed writes its summary row keyed on ``start_date``; when two intervals
share a ``start_date`` the later interval's row wins, and a row already in
the table stays unless some interval writes its ``start_date``.  Rows are
never deleted.

The result depends only on the earlier table and the set of interval rows,
not on the order in which they are applied, so replaying an interval (after
a restart) changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "start_date"
ORDER = "batch_start"


def upsert_latest(existing: DataFrame, interval_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table ``existing`` after upserting every row of ``interval_rows``.

    ``interval_rows`` carries ``batch_start`` besides ``columns``.  One
    shuffle on the key: per ``start_date`` the row with the greatest
    ``batch_start`` wins, and a row of ``existing`` (no ``batch_start``)
    loses to any interval row.
    """
    earlier = existing.select(*columns, F.lit(None).cast("timestamp").alias(ORDER))
    written = interval_rows.select(*columns, ORDER)
    rank = F.struct(F.col(ORDER).isNotNull().alias("written"), F.col(ORDER).alias("at"))
    others = [c for c in columns if c != KEY]
    best = earlier.unionByName(written).groupBy(KEY).agg(
        F.max_by(F.struct(*others), rank).alias("_row"))
    return best.select(KEY, *[F.col(f"_row.{c}").alias(c) for c in others])
