"""Reference SQL (DuckDB dialect) for the feed jobs, over the stored tables as views.

Each constant states in plain SQL what the Spark job of the same name
returns; the tests run both and compare.  The record line is split with a
regular expression that honours double quotes: a field is either a quoted
run (doubled quotes inside) or a run without commas and quotes.  A line whose
pieces do not cover it exactly, or that has other than 47 pieces, fails the
field count.
"""

from __future__ import annotations

from crashlens.plans.report_sql import TYPED_ACCIDENTS
from crashlens.schema import ACCIDENT_COLUMNS, DOUBLE_COLUMNS, FLAG_COLUMNS, TIME_COLUMNS

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _field(i: int) -> str:
    # Field i of the split line, quotes removed, empty as NULL.
    f = f"pieces[{i + 1}]"
    unquoted = (f"CASE WHEN {f} LIKE '\"%\"' AND length({f}) >= 2 "
                f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")
    return f"nullif({unquoted}, '')"


def _typed(name: str, i: int) -> str:
    f = _field(i)
    if name == "severity":
        return f"CASE WHEN regexp_full_match({f}, '{_INTEGER}') THEN TRY_CAST(trim({f}) AS INTEGER) END"
    if name in TIME_COLUMNS:
        return f"try_strptime(substr({f}, 1, 19), '%Y-%m-%d %H:%M:%S')"
    if name in DOUBLE_COLUMNS:
        return f"CASE WHEN regexp_full_match({f}, '{_DECIMAL}') THEN TRY_CAST(trim({f}) AS DOUBLE) END"
    if name in FLAG_COLUMNS:
        return f"coalesce(lower({f}) = 'true', false)"
    return f


_TYPED_FIELDS = ",\n       ".join(f"{_typed(c, i)} AS {c}" for i, c in enumerate(ACCIDENT_COLUMNS))

# Distinct records, split and typed, with the first reject reason (NULL when accepted).
CLASSIFIED = f"""
WITH distinct_feed AS (
  SELECT DISTINCT topic_partition, record_offset, topic, arrival_time, value FROM accident_feed
),
split AS (
  SELECT *, regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces
  FROM distinct_feed
),
fields AS (
  SELECT topic_partition, record_offset, topic, arrival_time, value, pieces,
         value IS NOT NULL AND value <> '' AND len(pieces) = 47
           AND array_to_string(pieces, ',') = value AS field_count_ok
  FROM split
),
typed AS (
  SELECT topic_partition, record_offset, arrival_time, value, field_count_ok,
       {_TYPED_FIELDS}
  FROM fields
),
classified AS (
  SELECT *,
         epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms,
         CASE WHEN value IS NULL OR value = '' THEN 'empty'
              WHEN NOT field_count_ok THEN 'field_count'
              WHEN start_time IS NULL THEN 'start_time'
              WHEN end_time IS NULL THEN 'end_time'
              WHEN weather_timestamp IS NULL THEN 'weather_timestamp' END AS reject_reason
  FROM typed
),
accepted AS (
  SELECT *, to_timestamp(floor(epoch_us(arrival_time) / 30000000) * 30)::TIMESTAMP AS batch_start
  FROM classified WHERE reject_reason IS NULL
)
"""

DEDUPLICATE_FEED_RECORDS = """
SELECT DISTINCT topic_partition, record_offset, topic, arrival_time, value FROM accident_feed
"""

REJECT_MALFORMED_RECORDS = CLASSIFIED + """
SELECT topic_partition, record_offset, arrival_time, value, reject_reason AS reason
FROM classified WHERE reject_reason IS NOT NULL
"""

FEED_REJECT_SUMMARY = CLASSIFIED + """
SELECT coalesce(reject_reason, 'accepted') AS reason, count(*)::BIGINT AS n
FROM classified GROUP BY 1
"""

DECODE_FEED_RECORDS = CLASSIFIED + f"""
SELECT topic_partition, record_offset, arrival_time, {", ".join(ACCIDENT_COLUMNS)}, duration_ms
FROM classified WHERE field_count_ok
"""

_FEATURE_TEXT = ("description", "street", "city", "state", "country", "weather_condition")
_FEATURE_NUMBERS = ("severity", "distance_mi", "temperature_f", "wind_chill_f", "humidity_pct",
                    "pressure_in", "visibility_mi", "wind_speed_mph", "precipitation_in")


def _feature(name: str) -> str:
    i = ACCIDENT_COLUMNS.index(name)
    f = _field(i)
    if name in _FEATURE_NUMBERS:
        return f"CASE WHEN regexp_full_match({f}, '{_DECIMAL}') THEN TRY_CAST(trim({f}) AS DOUBLE) END AS {name}"
    return f"{f} AS {name}"


_FEATURE_ORDER = ("severity", "distance_mi", "description", "street", "city", "state", "country",
                  "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
                  "wind_speed_mph", "precipitation_in", "weather_condition")

DECODE_FEATURE_ROWS = CLASSIFIED + f"""
SELECT topic_partition, record_offset, {_field(0)} AS id,
       {", ".join(_feature(c) for c in _FEATURE_ORDER)}
FROM fields WHERE field_count_ok
"""

_BOUNDS = "min(start_time) AS start_date, max({'s': start_time, 'e': end_time}).e AS end_date"

MICRO_BATCH_BOUNDS = CLASSIFIED + f"""
SELECT batch_start, {_BOUNDS}, count(*)::BIGINT AS n FROM accepted GROUP BY batch_start
"""

MICRO_BATCH_CITY_COUNTS = CLASSIFIED + """
SELECT batch_start, city, count(*)::BIGINT AS n FROM accepted GROUP BY batch_start, city
"""


def _top_cities(rows: str, by: str) -> str:
    return f"""
, per_city AS (SELECT {by}, city, count(*) AS n FROM {rows} GROUP BY {by}, city),
best AS (SELECT {by}, max(n) AS best FROM per_city GROUP BY {by}),
names AS (
  SELECT p.{by}, string_agg(coalesce(p.city, ''), ',' ORDER BY coalesce(p.city, '')) AS names,
         max(p.n)::BIGINT AS n
  FROM per_city p JOIN best b ON p.{by} = b.{by} AND p.n = b.best GROUP BY p.{by}
),
bounds AS (SELECT {by}, {_BOUNDS} FROM {rows} GROUP BY {by})
SELECT b.{by}, b.start_date, b.end_date, n.names AS city_with_max_accidents, n.n AS num_of_accidents
FROM bounds b JOIN names n ON b.{by} = n.{by}
"""


def _duration_stats(rows: str, by: str) -> str:
    return f"""
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {by} ORDER BY duration_ms DESC, city DESC NULLS LAST) AS r_max,
    row_number() OVER (PARTITION BY {by} ORDER BY duration_ms ASC, city ASC NULLS FIRST) AS r_min
  FROM {rows}
)
SELECT {by}, {_BOUNDS},
       max(CASE WHEN r_max = 1 THEN city END) AS city_with_max_duration,
       max(duration_ms)::BIGINT AS max_duration,
       max(CASE WHEN r_min = 1 THEN city END) AS city_with_min_duration,
       min(duration_ms)::BIGINT AS min_duration,
       (sum(duration_ms) // count(*))::BIGINT AS avg_duration,
       count(*)::BIGINT AS num_of_accidents
FROM ranked GROUP BY {by}
"""


def _poi_stats(rows: str, by: str, truncated: bool) -> str:
    flags = ("junction", "traffic_signal", "roundabout")
    sums = ", ".join(f"sum(CASE WHEN {f} THEN 1 ELSE 0 END) AS {f}" for f in flags)
    stats = []
    for f in flags:
        var = (f"avg({f} * {f}) - power((sum({f}) // count(*))::DOUBLE, 2)" if truncated
               else f"var_pop({f})")
        stats.append(f"avg({f}) AS {f}_mean, ({var})::DOUBLE AS {f}_var, sum({f})::BIGINT AS {f}_count")
    return f"""
, per_city AS (SELECT {by}, city, {sums} FROM {rows} GROUP BY {by}, city),
stats AS (SELECT {by}, {", ".join(stats)} FROM per_city GROUP BY {by}),
bounds AS (SELECT {by}, {_BOUNDS} FROM {rows} GROUP BY {by})
SELECT b.{by}, b.start_date, b.end_date, s.* EXCLUDE ({by})
FROM bounds b JOIN stats s ON b.{by} = s.{by}
"""


MICRO_BATCH_TOP_CITIES = CLASSIFIED + _top_cities("accepted", "batch_start")

MICRO_BATCH_DURATION_STATS = (
    CLASSIFIED + ", cincinnati AS (SELECT * FROM accepted WHERE city = 'Cincinnati')"
    + _duration_stats("cincinnati", "batch_start")
)

MICRO_BATCH_DURATION_STATS_ALL_CITIES = CLASSIFIED + _duration_stats("accepted", "batch_start")

MICRO_BATCH_POI_STATS = CLASSIFIED + _poi_stats("accepted", "batch_start", truncated=False)

MICRO_BATCH_POI_STATS_TRUNCATED_MEAN_VARIANCE = CLASSIFIED + _poi_stats("accepted", "batch_start", truncated=True)

RENDER_SUMMARY_BOUNDS = """
SELECT start_date, strftime(start_date, '%d/%m/%Y %H:%M:%S') AS start_text,
       strftime(end_date, '%d/%m/%Y %H:%M:%S') AS end_text
FROM duration_statistic
"""

# The export typed as the reports type it, with a day and a duration.
_DATED = f"""
WITH typed AS ({TYPED_ACCIDENTS}),
rows AS (
  SELECT *, CAST(start_time AS DATE) AS day, epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms
  FROM typed WHERE start_time IS NOT NULL AND end_time IS NOT NULL
)
"""

DAILY_TOP_CITIES = _DATED + _top_cities("rows", "day")
DAILY_DURATION_STATS = _DATED + _duration_stats("rows", "day")
DAILY_POI_STATS = _DATED + _poi_stats("rows", "day", truncated=False)
