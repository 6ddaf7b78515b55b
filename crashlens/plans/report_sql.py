"""DuckDB statements that state what the batch reports return.

They run over the raw tables registered as views under their names and serve
as independent checks of the Spark jobs: the typing rules are restated here
in SQL rather than shared with the library.
"""

from __future__ import annotations

from crashlens.schema import ACCIDENT_COLUMNS, DOUBLE_COLUMNS, FLAG_COLUMNS, TIME_COLUMNS

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _typed(c: str) -> str:
    if c == "severity":
        return f"CASE WHEN regexp_full_match({c}, '{_INTEGER}') THEN TRY_CAST({c} AS INTEGER) END AS {c}"
    if c in TIME_COLUMNS:
        return f"TRY_STRPTIME(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') AS {c}"
    if c in DOUBLE_COLUMNS:
        return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST({c} AS DOUBLE) END AS {c}"
    if c in FLAG_COLUMNS:
        return (f"CASE WHEN lower(trim({c})) IN ('true', 't', 'yes', 'y', '1') THEN TRUE "
                f"WHEN lower(trim({c})) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS {c}")
    return f"NULLIF({c}, '') AS {c}"


# The export with its 47 columns typed.
TYPED_ACCIDENTS = "SELECT " + ", ".join(_typed(c) for c in ACCIDENT_COLUMNS) + " FROM accidents"

# Typed rows wholly inside the default period.
PERIOD_ROWS = (
    f"WITH typed AS ({TYPED_ACCIDENTS}) SELECT * FROM typed "
    "WHERE start_time >= TIMESTAMP '2015-01-01 07:00:00' AND end_time <= TIMESTAMP '2021-01-01 07:00:00'"
)


def _period(body: str) -> str:
    return f"WITH period AS ({PERIOD_ROWS}) {body}"


def _sum(flag: str) -> str:
    return f"CAST(SUM(CAST({flag} AS INTEGER)) AS BIGINT) AS {flag}"


TOP_CITIES = _period(
    "SELECT state, city, COUNT(city) AS n FROM period GROUP BY state, city "
    "ORDER BY n DESC, state ASC NULLS LAST, city ASC NULLS LAST LIMIT 10"
)

TOP_CITY_PER_STATE = _period(
    "SELECT state, city, n FROM (SELECT state, city, COUNT(city) AS n, "
    "MAX(COUNT(city)) OVER (PARTITION BY state) AS best FROM period GROUP BY state, city) "
    "WHERE n = best"
)

CITY_POI_COUNTS = _period(
    "SELECT city, COUNT(city) AS n, "
    + ", ".join(_sum(f) for f in ("bump", "crossing", "junction", "roundabout", "traffic_signal", "give_way", "stop"))
    + " FROM period GROUP BY city ORDER BY n DESC, city ASC NULLS LAST LIMIT 20"
)

STOP_VS_GIVE_WAY = _period(
    f"SELECT city, COUNT(city) AS n, {_sum('give_way')}, {_sum('stop')} FROM period "
    "GROUP BY city ORDER BY n DESC, city ASC NULLS LAST LIMIT 20"
)

STOP_VS_GIVE_WAY_TOTAL = _period(
    f"SELECT CAST(SUM(give_way - stop) AS BIGINT) AS total_difference FROM "
    f"(SELECT city, {_sum('give_way')}, {_sum('stop')} FROM period GROUP BY city)"
)

JUNCTION_COMPARISON = _period(
    f"SELECT city, COUNT(city) AS n, {_sum('junction')}, {_sum('roundabout')}, {_sum('traffic_signal')} "
    "FROM period GROUP BY city ORDER BY n DESC, city ASC NULLS LAST LIMIT 20"
)

JUNCTION_VS_SIGNAL_TOTAL = _period(
    f"SELECT CAST(SUM(junction - traffic_signal) AS BIGINT) AS j_vs_ts FROM "
    f"(SELECT city, {_sum('junction')}, {_sum('traffic_signal')} FROM period GROUP BY city)"
)

DISTANCE_DURATION_STATS = _period(
    "SELECT city, COUNT(city) AS n, AVG(distance_mi) AS distance_mean, "
    "STDDEV_SAMP(distance_mi) AS distance_stddev, MAX(distance_mi) AS distance_max, "
    "AVG(d) AS duration_mean, STDDEV_SAMP(d) AS duration_stddev, CAST(MAX(d) AS BIGINT) AS duration_max "
    "FROM (SELECT *, epoch(end_time)::BIGINT - epoch(start_time)::BIGINT AS d FROM period WHERE state = 'CA') "
    "GROUP BY city ORDER BY n DESC, city ASC NULLS LAST LIMIT 10"
)

WEATHER_CONDITION_COUNTS = _period(
    "SELECT weather_condition, COUNT(*) AS n FROM period "
    "WHERE city = 'Los Angeles' AND weather_condition IS NOT NULL "
    "GROUP BY weather_condition ORDER BY n DESC, weather_condition ASC NULLS LAST LIMIT 20"
)

_STREETS = (
    "SELECT street, COUNT(street) AS n, AVG(temperature_f) AS temperature_mean, "
    "STDDEV_SAMP(temperature_f) AS temperature_stddev, AVG(precipitation_in) AS precipitation_mean, "
    "STDDEV_SAMP(precipitation_in) AS precipitation_stddev FROM period "
    "WHERE city = 'Los Angeles' GROUP BY street"
)

STREET_WEATHER_TOP = _period(f"{_STREETS} ORDER BY n DESC, street ASC NULLS LAST LIMIT 10")

STREET_WEATHER_BOTTOM = _period(
    f"SELECT * FROM ({_STREETS}) WHERE n > 10 ORDER BY n ASC, street ASC NULLS LAST LIMIT 10"
)

# Accidents open at once: a running sum over starts (+1) and ends (-1) of each city.
PEAK_OPEN_ACCIDENTS = f"""
WITH spans AS (SELECT DISTINCT id, state, city, start_time, end_time FROM ({TYPED_ACCIDENTS}) WHERE end_time > start_time),
events AS (SELECT state, city, start_time AS t, 1 AS d FROM spans UNION ALL SELECT state, city, end_time, -1 FROM spans),
moments AS (SELECT state, city, t, sum(d) AS d FROM events GROUP BY ALL),
running AS (SELECT state, city, t, sum(d) OVER (PARTITION BY state, city ORDER BY t) AS n FROM moments)
SELECT state, city, n::BIGINT AS n_open, t AS peak_start FROM running
QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY n DESC, t) = 1
"""

# Pairs of accidents at most two hours and two miles apart, compared one by one.
SECONDARY_ACCIDENTS = f"""
WITH a AS (SELECT DISTINCT id, start_time, start_lat, start_lng FROM ({TYPED_ACCIDENTS})
           WHERE id IS NOT NULL AND start_time IS NOT NULL AND start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180),
pairs AS (
  SELECT b.*, a.id AS a_id, a.start_time AS a_time
  FROM a JOIN a AS b ON a.start_time < b.start_time AND b.start_time <= a.start_time + INTERVAL 2 HOUR AND a.id <> b.id
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.start_lat - a.start_lat) / 2), 2)
        + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * pow(sin(radians(b.start_lng - a.start_lng) / 2), 2)))) <= 3.218688)
SELECT id, start_time, start_lat, start_lng, count(DISTINCT a_id) AS n_primary, first(a_id ORDER BY a_time DESC, a_id) AS primary_id
FROM pairs GROUP BY id, start_time, start_lat, start_lng
"""
