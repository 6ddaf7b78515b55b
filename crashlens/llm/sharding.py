"""Training shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source and spread evenly over
the unit interval: the k-th of n rows of a source gets the fraction
(k - 1/2) / n.  Sorted by that fraction, every stretch of the corpus holds the
sources in their overall proportions, so cutting the order into equal stretches
gives shards that match the mixture and differ by at most one row.

Ranks are found without sorting a whole source or the whole corpus in one
task: rows are counted per narrow range of the sort key, and each range is
ranked on its own behind the rows of the ranges before it.

Results for odd rows: a NULL text has no bytes (size 1, checksum 0); rows
whose source is NULL or empty form one source; repeated rows get places of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import written

RANGE_ROWS = 50_000


def _ranked(rows: DataFrame, by: list[str], key: Column, order: list[str], ranges: int, name: str) -> DataFrame:
    """Add the rank of each row, from 0, among the rows equal in `by`, ordered by `key` (in [0, 1)) and `order`."""
    cut = rows.withColumn("range", F.floor(key * ranges))
    sizes = cut.groupBy(*by, "range").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*by, "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*by, "range").orderBy(*order)
    return (cut.withColumn("place", F.row_number().over(within) - 1).join(starts, [*by, "range"])
            .withColumn(name, F.col("start") + F.col("place")).drop("range", "place", "start"))


def interleave(rows: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows (id, stratum, ...): proportional shards of equal row counts."""
    keyed = written(rows.withColumn("stratum", F.coalesce("stratum", F.lit("")))
                    .withColumn("shuffle", F.xxhash64(F.lit(seed), "id", "size", "text_crc32"))
                    .withColumn("draw", F.shiftrightunsigned("shuffle", 11) / F.lit(float(2**53))), "shard-rows")
    totals = keyed.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    n_rows = totals.agg(F.sum("stratum_rows")).first()[0] or 0
    ranges = n_rows // RANGE_ROWS + 1
    ranked = written(_ranked(keyed, ["stratum"], F.col("draw"), ["draw", "id"], ranges, "rank").join(totals, "stratum")
                     .withColumn("fraction", (F.col("rank") + 0.5) / F.col("stratum_rows")).withColumn("all", F.lit(0)), "shard-ranks")
    placed = _ranked(ranked, ["all"], F.col("fraction"), ["fraction", "stratum", "rank"], ranges, "position")
    shard = F.expr(f"position * {shards} div {max(n_rows, 1)}")
    first = F.expr(f"(shard * {n_rows} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)


def sharded_documents(docs: DataFrame, shards: int = 16, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                      source_col: str = "source") -> DataFrame:
    """Where each document goes: id, ``size``, ``text_crc32``, ``source``, ``shard`` and its ``slot`` there."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("stratum"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(rows, shards, seed).select(F.col("id").alias(id_col), "size", "text_crc32", F.col("stratum").alias("source"), "shard", "slot")
