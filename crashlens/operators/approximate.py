"""Approximate top cities and duration quantiles, for very large accident tables.

Top keys come from Spark's mergeable frequent-items sketch (``approx_top_k``).
It tracks a fixed number of keys, however many the table holds, and every
estimate is off by at most ``error`` times the rows.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
whose rank error is at most ``n / accuracy``; every returned value occurs in
its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k

#: A sketch with room for m keys is off by at most this over m, as a share of the rows.
SKETCH_ERROR = 3.5


def approx_top_keys(df: DataFrame, keys: Sequence[str], limit: int = 10,
                    error: float = 0.0005) -> DataFrame:
    """The ``limit`` keys with the highest estimated counts, ``n_estimate``, ties by key ascending.

    Keys must be string columns; NULL keys count like any other value.
    """
    tracked = max(limit, math.ceil(SKETCH_ERROR / error))
    # The sketch takes single values, so the key columns travel as one JSON text.
    schema = ", ".join(f"`{c}` string" for c in keys)
    found = (df.select(F.to_json(F.struct(*keys)).alias("key"))
             .agg(F.expr(f"approx_top_k(key, {tracked}, {tracked})").alias("top"))
             .select(F.inline("top"))
             .select(F.from_json("item", schema).alias("key"), F.col("count").alias("n_estimate")))
    return top_k(found.select("key.*", "n_estimate"), "n_estimate", limit, list(keys))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: ``n`` and approximate quantiles of ``col``, each an actual value."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
