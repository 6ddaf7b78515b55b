"""Reference SQL (DuckDB dialect) for the keyed-table and event-time jobs.

Each constant states in plain SQL what the Spark job of the same name
returns; the tests run both and compare.
"""

from __future__ import annotations

from crashlens.plans.feed_sql import (
    CLASSIFIED,
    MICRO_BATCH_DURATION_STATS,
    MICRO_BATCH_POI_STATS,
    MICRO_BATCH_TOP_CITIES,
)
from crashlens.plans.report_sql import TYPED_ACCIDENTS
from crashlens.schema import ACCIDENT_COLUMNS, SUMMARY_TABLES


def _upsert(table: str, interval_rows: str) -> str:
    cols = SUMMARY_TABLES[table].fieldNames()
    earlier = ", ".join(
        f"{c}::TIMESTAMP AS {c}" if c in ("start_date", "end_date") else c for c in cols)
    listed = ", ".join(cols)
    return f"""
WITH m AS (SELECT * FROM ({interval_rows})),
u AS (
  SELECT {earlier}, NULL::TIMESTAMP AS batch_start FROM {table}
  UNION ALL
  SELECT {listed}, batch_start FROM m
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY batch_start DESC NULLS LAST) AS rn
  FROM u
)
SELECT {listed} FROM ranked WHERE rn = 1
"""


UPSERT_TOP_CITIES_TABLE = _upsert("cities_with_most_accidents", MICRO_BATCH_TOP_CITIES)
UPSERT_DURATION_TABLE = _upsert("duration_statistic", MICRO_BATCH_DURATION_STATS)
UPSERT_POI_TABLE = _upsert("poi_statistics_table", MICRO_BATCH_POI_STATS)

# Accepted records with their hourly window, their interval's watermark and lateness.
_FLAGGED = CLASSIFIED + """
, per_interval AS (SELECT batch_start, max(start_time) AS latest FROM accepted GROUP BY batch_start),
marks AS (
  SELECT batch_start,
         max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 HOUR AS watermark
  FROM per_interval
),
flagged AS (
  SELECT a.topic_partition, a.record_offset, a.arrival_time, a.start_time, a.city, a.batch_start,
         date_trunc('hour', a.start_time) AS window_start,
         date_trunc('hour', a.start_time) + INTERVAL 1 HOUR AS window_end,
         m.watermark,
         coalesce(date_trunc('hour', a.start_time) + INTERVAL 1 HOUR <= m.watermark, false) AS late
  FROM accepted a JOIN marks m ON a.batch_start = m.batch_start
)
"""

EVENT_TIME_CITY_COUNTS = _FLAGGED + """
SELECT window_start, window_end, city, count(*)::BIGINT AS n
FROM flagged WHERE NOT late GROUP BY window_start, window_end, city
"""

# As above, but judged by the watermark of the interval before the record's own.
EVENT_TIME_CITY_COUNTS_STREAM = CLASSIFIED + """
, per_interval AS (
  SELECT to_timestamp(floor(epoch_us(arrival_time) / 30000000) * 30)::TIMESTAMP AS batch_start,
         max(start_time) FILTER (WHERE reject_reason IS NULL) AS latest
  FROM classified GROUP BY ALL
),
marks AS (
  SELECT batch_start,
         max(latest) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 2 HOUR AS watermark
  FROM per_interval
)
SELECT date_trunc('hour', a.start_time) AS window_start, date_trunc('hour', a.start_time) + INTERVAL 1 HOUR AS window_end,
       a.city, count(*)::BIGINT AS n
FROM accepted a JOIN marks m ON a.batch_start = m.batch_start
WHERE NOT coalesce(date_trunc('hour', a.start_time) + INTERVAL 1 HOUR <= m.watermark, false)
GROUP BY ALL
"""

LATE_FEED_RECORDS = _FLAGGED + """
SELECT topic_partition, record_offset, arrival_time, start_time, batch_start, watermark
FROM flagged WHERE late
"""

# The statistics stream ends with the same keyed table as the batch upsert.
STREAM_ACCIDENT_STATISTICS = UPSERT_TOP_CITIES_TABLE

INGEST_ACCIDENT_FEED = CLASSIFIED + f"""
SELECT topic_partition, record_offset, arrival_time, {", ".join(ACCIDENT_COLUMNS)}, duration_ms
FROM accepted
"""

# Stored accidents without news, and the latest accepted record of every other id.
REFRESH_ACCIDENT_TABLE = CLASSIFIED + f"""
, latest AS (
  SELECT {", ".join(ACCIDENT_COLUMNS)} FROM accepted WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_time DESC, topic_partition DESC, record_offset DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM ({TYPED_ACCIDENTS}) AS stored_rows WHERE NOT EXISTS (FROM latest WHERE latest.id = stored_rows.id)
"""
