"""Column names and types shared by every job.

The accident export has 47 fields in a fixed order; the feed carries the same
fields as one CSV line per record, so both are described here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 47 accident fields, in export (and wire) order.
ACCIDENT_COLUMNS: tuple[str, ...] = (
    "id", "severity", "start_time", "end_time",
    "start_lat", "start_lng", "end_lat", "end_lng",
    "distance_mi", "description", "street_number", "street", "side",
    "city", "county", "state", "zipcode", "country", "timezone", "airport_code",
    "weather_timestamp", "temperature_f", "wind_chill_f", "humidity_pct",
    "pressure_in", "visibility_mi", "wind_direction", "wind_speed_mph",
    "precipitation_in", "weather_condition",
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal",
    "turning_loop",
    "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight",
)

TIME_COLUMNS: tuple[str, ...] = ("start_time", "end_time", "weather_timestamp")

COORDINATE_COLUMNS: tuple[str, ...] = ("start_lat", "start_lng", "end_lat", "end_lng")

WEATHER_MEASURES: tuple[str, ...] = (
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in",
    "visibility_mi", "wind_speed_mph", "precipitation_in",
)

# Every column read as a decimal number.
DOUBLE_COLUMNS: tuple[str, ...] = COORDINATE_COLUMNS + ("distance_mi",) + WEATHER_MEASURES

# The 13 point-of-interest flags.
FLAG_COLUMNS: tuple[str, ...] = (
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal",
    "turning_loop",
)

# Columns that have a typed reading; all others stay text.
TYPED_COLUMNS: tuple[str, ...] = ("severity",) + TIME_COLUMNS + DOUBLE_COLUMNS + FLAG_COLUMNS


def accident_type(name: str) -> T.DataType:
    """The typed reading of one accident column."""
    if name == "severity":
        return T.IntegerType()
    if name in TIME_COLUMNS:
        return T.TimestampType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in FLAG_COLUMNS:
        return T.BooleanType()
    return T.StringType()


RAW_ACCIDENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ACCIDENT_COLUMNS])

TYPED_ACCIDENT_SCHEMA = T.StructType(
    [T.StructField(c, accident_type(c)) for c in ACCIDENT_COLUMNS]
)

# The shape in which a stream source (a Kafka topic, or files of it) delivers records.
FEED_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FEED_KEY: tuple[str, ...] = ("topic_partition", "record_offset")

# The 15 columns both severity models take, in model order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "severity", "distance_mi", "description", "street", "city", "state", "country",
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_speed_mph", "precipitation_in", "weather_condition",
)
FEATURE_NUMERIC: tuple[str, ...] = (
    "severity", "distance_mi", "temperature_f", "wind_chill_f", "humidity_pct",
    "pressure_in", "visibility_mi", "wind_speed_mph", "precipitation_in",
)
CATEGORY_COLUMNS: tuple[str, ...] = ("street", "city", "state", "country", "weather_condition")

# The eight measures that open the forest's feature vector, in order.
MEASURE_FEATURES: tuple[str, ...] = (
    "distance_mi", "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in",
    "visibility_mi", "wind_speed_mph", "precipitation_in",
)
# The category indexes that close it; the street index is fitted but not used.
INDEXED_FEATURES: tuple[str, ...] = ("city", "state", "country", "weather_condition")

# Keyed summary tables written by the statistics stream.
TOP_CITIES_SCHEMA = T.StructType([
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("city_with_max_accidents", T.StringType()),
    T.StructField("num_of_accidents", T.LongType()),
])

DURATION_SCHEMA = T.StructType([
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("city_with_max_duration", T.StringType()),
    T.StructField("max_duration", T.LongType()),
    T.StructField("city_with_min_duration", T.StringType()),
    T.StructField("min_duration", T.LongType()),
    T.StructField("avg_duration", T.LongType()),
    T.StructField("num_of_accidents", T.LongType()),
])

POI_FLAGS: tuple[str, ...] = ("junction", "traffic_signal", "roundabout")

POI_SCHEMA = T.StructType(
    [T.StructField("start_date", T.TimestampType()), T.StructField("end_date", T.TimestampType())]
    + [
        T.StructField(f"{f}_{stat}", T.LongType() if stat == "count" else T.DoubleType())
        for f in POI_FLAGS
        for stat in ("mean", "var", "count")
    ]
)

SUMMARY_TABLES = {
    "cities_with_most_accidents": TOP_CITIES_SCHEMA,
    "duration_statistic": DURATION_SCHEMA,
    "poi_statistics_table": POI_SCHEMA,
}
