"""Record lines: splitting a published line gives back the 47 fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.schema import ACCIDENT_COLUMNS
from crashlens.sources import feed as feed_source


def test_lines_round_trip(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/accidents.parquet").select(*ACCIDENT_COLUMNS)
    # Made-up rows for the test: commas, quotes, a line break, empty text and NULLs.
    tricky = spark.createDataFrame(
        [tuple(["X-1", "2", 'He said "stop", then left', "a\nb", ""] + [None] * 42)],
        ",".join(f"{c} string" for c in ACCIDENT_COLUMNS))
    rows = raw.unionByName(tricky)
    lines = feed_source.record_lines(rows.withColumn("_n", F.monotonically_increasing_id()).drop("_n"))
    assert lines.where(F.col("value").contains("\n") & ~F.col("value").contains('"')).count() == 0
    back = lines.select(feed_source.split_line("value").alias("f")).select(
        *[F.when(F.col(f"f.{c}") != "", F.col(f"f.{c}")).alias(c) for c in ACCIDENT_COLUMNS])
    empty_as_null = rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ACCIDENT_COLUMNS])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, empty_as_null.collect()), key=str)
