"""Reference SQL (DuckDB dialect) for the feature jobs, over the stored tables as views.

Each constant states in plain SQL what the Spark job of the same name
returns; the tests run both and compare.
"""

from __future__ import annotations

from crashlens.plans.feed_sql import DECODE_FEATURE_ROWS
from crashlens.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS, FEATURE_NUMERIC

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INDEX_NAME = {"street": "street_index", "city": "city_index", "state": "state_index",
               "country": "country_index", "weather_condition": "weather_index"}


def _feature(c: str) -> str:
    if c in FEATURE_NUMERIC:
        return f"CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
    return f"nullif({c}, '') AS {c}"


FEATURE_ROWS = f"""
SELECT id, {", ".join(_feature(c) for c in FEATURE_COLUMNS)} FROM accidents
"""

_COMPLETE_WHERE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" if c in FEATURE_NUMERIC else f"{c} IS NOT NULL"
    for c in FEATURE_COLUMNS)

COMPLETE_FEATURE_ROWS = f"""
SELECT * FROM ({FEATURE_ROWS}) f WHERE {_COMPLETE_WHERE}
"""

_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM complete" for c in CATEGORY_COLUMNS)

_INDEX = f"""
WITH complete AS ({COMPLETE_FEATURE_ROWS}),
vals AS ({_VALUES}),
counts AS (SELECT feature, value, count(*)::BIGINT AS n FROM vals GROUP BY feature, value),
idx AS (
  SELECT feature, value, n,
         (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1)::INTEGER
           AS category_index
  FROM counts
)
"""

INDEX_CATEGORIES = _INDEX + "SELECT * FROM idx"

_SCORABLE_WHERE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" if c in FEATURE_NUMERIC else f"{c} IS NOT NULL"
    for c in FEATURE_COLUMNS if c != "severity")


def _lookup(c: str) -> str:
    return (f"coalesce((SELECT category_index FROM idx WHERE feature = '{c}' AND value = r.{c}), "
            f"(SELECT count(*) FROM idx WHERE feature = '{c}'))::INTEGER AS {_INDEX_NAME[c]}")


INDEX_UNSEEN_CATEGORIES = _INDEX + f"""
, records AS (SELECT * FROM ({DECODE_FEATURE_ROWS}))
SELECT topic_partition, record_offset, {", ".join(_lookup(c) for c in CATEGORY_COLUMNS)}
FROM records r WHERE {_SCORABLE_WHERE}
"""

ASSEMBLE_FEATURES = _INDEX + f"""
SELECT id, severity,
       [distance_mi, temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi,
        wind_speed_mph, precipitation_in,
        {", ".join(
            f"(SELECT category_index FROM idx WHERE feature = '{c}' AND value = r.{c})::DOUBLE"
            for c in ("city", "state", "country", "weather_condition"))}] AS features
FROM complete r
"""

# Lower-case, split at every character outside [a-z0-9_], drop empty pieces.
TOKENIZE_DESCRIPTIONS = """
SELECT id, list_filter(regexp_split_to_array(lower(description), '[^a-zA-Z0-9_]'), lambda t: t <> '') AS tokens
FROM accidents WHERE description IS NOT NULL AND description <> ''
"""
