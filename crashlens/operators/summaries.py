"""Summaries of a group of accidents: bounds, top cities, durations, road features.

The statistics stream writes one row of each per micro-batch; the daily jobs
write one per calendar day over a whole stored table.  Both are the same
functions with different grouping columns ``by``: ``("batch_start",)`` for the
30-second arrival intervals of the feed, ``("day",)`` for days, ``()`` for one
frame that is already a single group.

Plans are two-level: one pass over the rows aggregates per (group, city),
partially on the map side, so a city holding a third of all rows is a single
hash-table entry per task; the second level works on those per-city rows
only, which number at most the cities of a group.  The first level keeps numbers
only, as Spark aggregates by hash just where every result has a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.columns import join_names
from crashlens.operators.aggregates import arg_max, arg_min, integer_mean
from crashlens.schema import POI_FLAGS

# The arrival interval that makes one micro-batch of the statistics stream.
MICRO_BATCH_SECONDS = 30

# All that the summaries read of an accident, besides the grouping columns.
SUMMARISED_COLUMNS = ("city", "start_time", "end_time", "duration_ms", *POI_FLAGS)


def arrival_interval(col: str = "arrival_time", seconds: int = MICRO_BATCH_SECONDS) -> Column:
    """Start of the ``seconds``-long interval, counted from the epoch, holding ``col``."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(col)) / F.lit(micros)) * F.lit(micros))


def start_day(col: str = "start_time") -> Column:
    """The UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(col))


def _last_start() -> Column:
    """The latest (start, end) pair as one number: start and end in microseconds, the end in the last 19 digits."""
    return F.max(F.expr("cast(unix_micros(start_time) as decimal(38, 0)) * 10000000000000000000BD + (unix_micros(end_time) + 1000000000000000000)"))


def _end_of(last: Column) -> Column:
    """The end in such a number: that of the accident starting last, the latest end among equal starts."""
    return F.timestamp_micros((F.pmod(last, F.lit(Decimal(10**19))) - 10**18).cast("long"))


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by)


def batch_bounds(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``start_date`` (earliest start), ``end_date`` (end of the last start), ``n``."""
    return _group(df, by).agg(
        F.min("start_time").alias("start_date"),
        _end_of(_last_start()).alias("end_date"),
        F.count(F.lit(1)).alias("n"),
    )


def batch_city_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per city name (the state is not part of the key); NULL is one city."""
    return df.groupBy(*by, "city").agg(F.count(F.lit(1)).alias("n"))


def _per_city(df: DataFrame, by: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """First level: per group and city, the row count, bounds parts and ``extra``."""
    return df.groupBy(*by, "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("start_time").alias("first_start"),
        _last_start().alias("last"),
        *extra,
    )


def _bounds_of() -> list[Column]:
    return [F.min("first_start").alias("start_date"), _end_of(F.max("last")).alias("end_date")]


def _window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def batch_top_cities(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: bounds over all rows, the highest city count and every city reaching it.

    ``city_with_max_accidents`` joins the tied names in code-point order with
    bare commas; the NULL city is written as an empty name.
    """
    per_city = _per_city(df, by).withColumn("_best", F.max("n").over(_window(by)))
    return per_city.groupBy(*by).agg(
        *_bounds_of(),
        join_names(F.collect_list(
            F.when(F.col("n") == F.col("_best"), F.coalesce(F.col("city"), F.lit(""))))
        ).alias("city_with_max_accidents"),
        F.max("n").alias("num_of_accidents"),
    )


def batch_duration_stats(df: DataFrame, city: str | None = "Cincinnati",
                         by: Sequence[str] = ()) -> DataFrame:
    """Per group: bounds and duration statistics in milliseconds, over one city or all.

    Ties for the longest accident go to the greatest city name, for the
    shortest to the smallest; a NULL city ranks below every name.  The mean
    is the sum divided by the count, truncated toward zero.
    """
    rows = df if city is None else df.where(F.col("city") == F.lit(city))
    durations = [F.max("duration_ms").alias("longest"), F.min("duration_ms").alias("shortest"), F.sum("duration_ms").alias("total")]
    return _per_city(rows, by, durations).groupBy(*by).agg(
        *_bounds_of(),
        arg_max("city", "longest").alias("city_with_max_duration"),
        F.max("longest").alias("max_duration"),
        arg_min("city", "shortest").alias("city_with_min_duration"),
        F.min("shortest").alias("min_duration"),
        integer_mean("total", "n").alias("avg_duration"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("num_of_accidents"),
    )


def batch_poi_stats(df: DataFrame, by: Sequence[str] = (), truncated_mean: bool = False) -> DataFrame:
    """Per group: bounds, and per flag the total, mean and variance of per-city sums.

    Every city of the group counts, including those with no flagged row; a
    NULL flag counts as not set.  The variance is the population variance,
    or with ``truncated_mean`` the mean of squares minus the square of the
    truncated integer mean.
    """
    sums = [F.sum(F.coalesce(F.col(f).cast("long"), F.lit(0))).alias(f) for f in POI_FLAGS]
    per_city = _per_city(df, by, sums)
    stats = []
    for f in POI_FLAGS:
        x = F.col(f)
        if truncated_mean:
            var = F.avg(x * x) - F.pow(F.expr(f"sum(`{f}`) div count(1)").cast("double"), 2)
        else:
            var = F.var_pop(x)
        stats += [
            F.avg(x).alias(f"{f}_mean"),
            var.cast("double").alias(f"{f}_var"),
            F.sum(x).cast("long").alias(f"{f}_count"),
        ]
    return per_city.groupBy(*by).agg(*_bounds_of(), *stats)
