"""Validation of the raw accident export: unreadable times, parse failures, duplicates.

Each check is a single scan with built-in expressions; the duplicate checks
group on the exact stored values, with NULL equal to NULL as grouping does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schema import ACCIDENT_COLUMNS, TYPED_COLUMNS
from crashlens.sources.accidents import typed_column


def invalid_time_rows(raw: DataFrame) -> DataFrame:
    """Rows whose start or end time is missing or unreadable, with the raw text.

    ``reason`` is ``start_time`` when the start fails, else ``end_time``.
    """
    checked = raw.select(
        "id",
        F.col("start_time").alias("start_text"),
        F.col("end_time").alias("end_text"),
        typed_column("start_time").alias("_start"),
        typed_column("end_time").alias("_end"),
    )
    return checked.where(F.col("_start").isNull() | F.col("_end").isNull()).select(
        "id", "start_text", "end_text",
        F.when(F.col("_start").isNull(), F.lit("start_time")).otherwise(F.lit("end_time")).alias("reason"),
    )


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per typed column: ``n_missing`` (NULL or empty text) and ``n_failed``.

    A value fails when its text is non-empty but its typed reading is NULL.
    One aggregate over the whole table, then unpivoted to a row per column.
    """
    sums = []
    for c in TYPED_COLUMNS:
        text = F.col(c)
        missing = text.isNull() | (text == F.lit(""))
        failed = ~missing & typed_column(c).isNull()
        sums.append(F.sum(missing.cast("long")).alias(f"{c}__missing"))
        sums.append(F.sum(failed.cast("long")).alias(f"{c}__failed"))
    totals = raw.agg(*sums)
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"{c}__missing"), F.lit(0)).alias("n_missing"),
                 F.coalesce(F.col(f"{c}__failed"), F.lit(0)).alias("n_failed"))
        for c in TYPED_COLUMNS
    ])).alias("r"))
    return stacked.select("r.column_name", "r.n_missing", "r.n_failed")


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows: ``id, n`` and whether all their rows are identical.

    First the distinct rows with their multiplicity, then per id the rows and
    the number of distinct versions.  Both levels aggregate partially on the
    map side.
    """
    versions = raw.groupBy(*ACCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").alias("n"),
        F.count(F.lit(1)).alias("_versions"),
    )
    return per_id.where(F.col("n") >= 2).select(
        "id", "n", (F.col("_versions") == 1).alias("identical"))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing all 47 columns exactly."""
    return raw.dropDuplicates(list(ACCIDENT_COLUMNS)).select(*ACCIDENT_COLUMNS)
