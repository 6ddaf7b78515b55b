"""Row filters shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The period the reports cover unless told otherwise.
DEFAULT_START = "2015-01-01 07:00:00"
DEFAULT_END = "2021-01-01 07:00:00"


def _ts(value: str | dt.datetime):
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value), "yyyy-MM-dd HH:mm:ss")


def within_period(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Accidents wholly inside the period, both bounds inclusive.

    This is containment, not overlap.  A NULL start or end fails both
    comparisons, so such rows drop out.
    """
    return df.where((F.col("start_time") >= _ts(start)) & (F.col("end_time") <= _ts(end)))


def in_location(df: DataFrame, state: str | None = None, city: str | None = None) -> DataFrame:
    """Exact, case-sensitive match; a city name matches in every state."""
    if state is not None:
        df = df.where(F.col("state") == F.lit(state))
    if city is not None:
        df = df.where(F.col("city") == F.lit(city))
    return df


def with_known_weather(df: DataFrame) -> DataFrame:
    """Rows that name a weather condition."""
    return df.where(F.col("weather_condition").isNotNull())


def min_support(df: DataFrame, count_col: str = "n", threshold: int = 10) -> DataFrame:
    """Groups whose count is strictly above the threshold."""
    return df.where(F.col(count_col) > F.lit(threshold))
