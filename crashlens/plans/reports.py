"""The batch report jobs over the accident export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import overlap, reports
from crashlens.operators.filters import DEFAULT_END, DEFAULT_START, within_period
from crashlens.session import pin_utc, stored, table_path
from crashlens.sources.accidents import load_accidents


def typed_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export of a data folder, typed."""
    pin_utc(spark)
    return load_accidents(spark, table_path(data_dir, "accidents"))


def top_cities(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The ten (state, city) pairs with the most accidents in a period."""
    return reports.top_cities(typed_accidents(spark, data_dir), start, end)


def top_city_per_state(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The most dangerous city or cities of each state in a period."""
    return reports.top_cities(typed_accidents(spark, data_dir), start, end, per_state=True)


def city_poi_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                    city: str | None = None) -> DataFrame:
    """Accidents per city with the counts at seven road features."""
    return reports.city_poi_counts(typed_accidents(spark, data_dir), start, end, city)


def stop_vs_give_way(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                     city: str | None = None) -> DataFrame:
    """Give-way against stop-sign accidents per city."""
    return reports.stop_vs_give_way(typed_accidents(spark, data_dir), start, end, city)


def stop_vs_give_way_total(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                           city: str | None = None) -> DataFrame:
    """Total of give-way minus stop-sign accidents over all cities."""
    return reports.stop_vs_give_way_total(typed_accidents(spark, data_dir), start, end, city)


def junction_comparison(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                        city: str | None = None) -> DataFrame:
    """Junction, roundabout and traffic-signal accidents per city."""
    return reports.junction_comparison(typed_accidents(spark, data_dir), start, end, city)


def junction_vs_signal_total(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                             city: str | None = None) -> DataFrame:
    """Total of junction minus traffic-signal accidents over all cities."""
    return reports.junction_vs_signal_total(typed_accidents(spark, data_dir), start, end, city)


def distance_duration_stats(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                            state: str = "CA") -> DataFrame:
    """Distance and duration statistics per city of one state."""
    return reports.distance_duration_stats(typed_accidents(spark, data_dir), state, start, end)


def weather_condition_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                             city: str = "Los Angeles") -> DataFrame:
    """Accidents in one city by weather condition."""
    return reports.weather_condition_counts(typed_accidents(spark, data_dir), city, start, end)


def street_weather_top(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                       city: str = "Los Angeles") -> DataFrame:
    """Weather statistics of one city's streets with the most accidents."""
    return reports.street_weather_top(typed_accidents(spark, data_dir), city, start, end)


def street_weather_bottom(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                          city: str = "Los Angeles") -> DataFrame:
    """Weather statistics of the least affected streets of one city above ten accidents."""
    return reports.street_weather_bottom(typed_accidents(spark, data_dir), city, start, end)


def peak_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the most accidents open at the same time and when that first happened."""
    return overlap.peak_open(typed_accidents(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents within two hours and two miles of an earlier one, with the one they probably resulted from."""
    return overlap.secondary(typed_accidents(spark, data_dir))


def accident_reports(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                     state: str = "CA", city: str = "Los Angeles") -> DataFrame:
    """The whole report job: scan the export once, produce all ten reports.

    The typed rows of the period, pruned to the columns the reports use, are
    written once under the session's checkpoint folder, so that each of the ten
    aggregations reads only its own few columns.
    """
    typed = typed_accidents(spark, data_dir)
    needed = sorted({
        "state", "city", "street", "start_time", "end_time", "distance_mi",
        "temperature_f", "precipitation_in", "weather_condition", *reports.POI_REPORT_FLAGS,
        "junction", "roundabout", "traffic_signal",
    })
    period = stored(within_period(typed, start, end).select(*needed), "report-rows")
    return reports.reports_as_rows(reports.all_reports(period, start, end, state, city))
