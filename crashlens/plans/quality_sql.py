"""DuckDB statements that state what the export checks return.

They run over the raw ``accidents`` table registered as a view and restate
the typing rules in SQL rather than sharing them with the library.
"""

from __future__ import annotations

from crashlens.plans.report_sql import _typed
from crashlens.schema import ACCIDENT_COLUMNS, TYPED_COLUMNS

_COLUMNS = ", ".join(ACCIDENT_COLUMNS)

# Rows whose start or end time is NULL once typed, with the raw text.
INVALID_ACCIDENT_ROWS = f"""
WITH t AS (
  SELECT id, start_time AS start_text, end_time AS end_text,
         {_typed("start_time").replace(" AS start_time", "")} AS s,
         {_typed("end_time").replace(" AS end_time", "")} AS e
  FROM accidents)
SELECT id, start_text, end_text, CASE WHEN s IS NULL THEN 'start_time' ELSE 'end_time' END AS reason
FROM t WHERE s IS NULL OR e IS NULL
"""

# Per typed column, values missing (NULL or empty) and values that fail to read.
def _counts(c: str) -> str:
    typed = _typed(c).removesuffix(f" AS {c}")
    return (f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS {c}__missing, "
            f"count(*) FILTER (WHERE {c} <> '' AND ({typed}) IS NULL) AS {c}__failed")


ACCIDENT_PARSE_FAILURES = (
    "WITH totals AS (SELECT " + ", ".join(_counts(c) for c in TYPED_COLUMNS) + " FROM accidents) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}__missing AS n_missing, {c}__failed AS n_failed FROM totals"
        for c in TYPED_COLUMNS)
)

# Ids on two or more rows, and whether all their rows agree in every column.
DUPLICATE_ACCIDENT_IDS = f"""
WITH versions AS (SELECT {_COLUMNS}, count(*) AS copies FROM accidents GROUP BY ALL)
SELECT id, sum(copies)::BIGINT AS n, count(*) = 1 AS identical
FROM versions GROUP BY id HAVING sum(copies) >= 2
"""

# One copy of each distinct row.
DEDUPLICATE_ACCIDENTS = f"SELECT DISTINCT {_COLUMNS} FROM accidents"
