"""The batch reports over the typed accident table.

Each report restricts to accidents wholly inside a period, groups, and ranks.
Grouping columns are compared exactly (case, white space and Unicode count).
A count ``n`` is ``count(<grouping column>)``, so the NULL group appears with
``n = 0`` while its other aggregates are filled.  All aggregation is partial
on the map side, so a city holding a third of all rows costs one hash-table
entry per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import duration_seconds
from crashlens.operators.aggregates import flag_sums, measure_stats
from crashlens.operators.filters import (
    DEFAULT_END,
    DEFAULT_START,
    in_location,
    min_support,
    with_known_weather,
    within_period,
)
from crashlens.operators.ranking import bottom_k, top_k, top_with_ties

POI_REPORT_FLAGS = ("bump", "crossing", "junction", "roundabout", "traffic_signal", "give_way", "stop")


def city_counts_by_state(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``state, city, n`` for every pair with a row in the period."""
    return (
        within_period(df, start, end)
        .groupBy("state", "city")
        .agg(F.count("city").alias("n"))
    )


def top_cities(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, limit: int | None = 10,
               per_state: bool = False) -> DataFrame:
    """Cities with the most accidents, across all states or the best per state.

    With ``per_state=True`` every city reaching its state's highest count is
    returned, ties included, in state and city order.
    """
    counts = city_counts_by_state(df, start, end)
    if per_state:
        return top_with_ties(counts, ["state"], "n").orderBy(
            F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last())
    return top_k(counts, "n", limit, ["state", "city"])


def _city_flag_report(df, flags, start, end, city, limit):
    rows = in_location(within_period(df, start, end), city=city)
    counts = rows.groupBy("city").agg(F.count("city").alias("n"), *flag_sums(flags))
    return top_k(counts, "n", limit, ["city"])


def city_poi_counts(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, city: str | None = None,
                    limit: int | None = 20) -> DataFrame:
    """Per city: ``n`` and the accidents at each of seven road features."""
    return _city_flag_report(df, POI_REPORT_FLAGS, start, end, city, limit)


def stop_vs_give_way(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, city: str | None = None,
                     limit: int | None = 20) -> DataFrame:
    """Per city: ``n`` and the accidents at give-way and at stop signs."""
    return _city_flag_report(df, ("give_way", "stop"), start, end, city, limit)


def junction_comparison(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, city: str | None = None,
                        limit: int | None = 20) -> DataFrame:
    """Per city: ``n`` and the accidents at junctions, roundabouts and signals."""
    return _city_flag_report(df, ("junction", "roundabout", "traffic_signal"), start, end, city, limit)


def _difference_total(per_city: DataFrame, a: str, b: str, name: str) -> DataFrame:
    # a - b is NULL when either side is; sum skips it, and is NULL when all are.
    return per_city.agg(F.sum(F.col(a) - F.col(b)).cast("long").alias(name))


def stop_vs_give_way_total(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                           city: str | None = None) -> DataFrame:
    """One row: the sum over all cities of ``give_way - stop``."""
    per_city = stop_vs_give_way(df, start, end, city, limit=None)
    return _difference_total(per_city, "give_way", "stop", "total_difference")


def junction_vs_signal_total(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                             city: str | None = None) -> DataFrame:
    """One row: the sum over all cities of ``junction - traffic_signal``."""
    per_city = junction_comparison(df, start, end, city, limit=None)
    return _difference_total(per_city, "junction", "traffic_signal", "j_vs_ts")


def distance_duration_stats(df: DataFrame, state: str = "CA", start=DEFAULT_START, end=DEFAULT_END,
                            limit: int | None = 10) -> DataFrame:
    """Per city of one state: distance and duration (seconds) mean, stddev, max."""
    rows = in_location(within_period(df, start, end), state=state).withColumn(
        "duration_s", duration_seconds("start_time", "end_time"))
    stats = rows.groupBy("city").agg(
        F.count("city").alias("n"),
        *measure_stats("distance_mi", "distance"),
        *measure_stats("duration_s", "duration"),
    )
    return top_k(stats, "n", limit, ["city"])


def weather_condition_counts(df: DataFrame, city: str = "Los Angeles", start=DEFAULT_START,
                             end=DEFAULT_END, limit: int | None = 20) -> DataFrame:
    """Accidents of one city by weather condition, conditions known."""
    rows = with_known_weather(in_location(within_period(df, start, end), city=city))
    counts = rows.groupBy("weather_condition").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", limit, ["weather_condition"])


def street_weather(df: DataFrame, city: str = "Los Angeles", start=DEFAULT_START,
                   end=DEFAULT_END) -> DataFrame:
    """Per street of one city: ``n`` and temperature and precipitation statistics."""
    rows = in_location(within_period(df, start, end), city=city)
    return rows.groupBy("street").agg(
        F.count("street").alias("n"),
        *measure_stats("temperature_f", "temperature", with_max=False),
        *measure_stats("precipitation_in", "precipitation", with_max=False),
    )


def street_weather_top(df: DataFrame, city: str = "Los Angeles", start=DEFAULT_START,
                       end=DEFAULT_END, limit: int | None = 10) -> DataFrame:
    """The streets of one city with the most accidents."""
    return top_k(street_weather(df, city, start, end), "n", limit, ["street"])


def street_weather_bottom(df: DataFrame, city: str = "Los Angeles", start=DEFAULT_START,
                          end=DEFAULT_END, threshold: int = 10, limit: int | None = 10) -> DataFrame:
    """The least affected streets of one city among those above ``threshold``."""
    supported = min_support(street_weather(df, city, start, end), "n", threshold)
    return bottom_k(supported, "n", limit, ["street"])


def all_reports(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, state: str = "CA",
                city: str = "Los Angeles") -> dict[str, DataFrame]:
    """The ten reports of the batch job, keyed by name, over one input."""
    return {
        "top_cities": top_cities(df, start, end),
        "city_poi_counts": city_poi_counts(df, start, end),
        "stop_vs_give_way": stop_vs_give_way(df, start, end),
        "stop_vs_give_way_total": stop_vs_give_way_total(df, start, end),
        "junction_comparison": junction_comparison(df, start, end),
        "junction_vs_signal_total": junction_vs_signal_total(df, start, end),
        "distance_duration_stats": distance_duration_stats(df, state, start, end),
        "weather_condition_counts": weather_condition_counts(df, city, start, end),
        "street_weather_top": street_weather_top(df, city, start, end),
        "street_weather_bottom": street_weather_bottom(df, city, start, end),
    }


def reports_as_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack reports into one frame: ``report, row``, the row as JSON text with its NULL fields."""
    frames = []
    for name, report in reports.items():
        frames.append(
            report.select(F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("row"))
            .withColumn("report", F.lit(name))
        )
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked.select("report", "row")
