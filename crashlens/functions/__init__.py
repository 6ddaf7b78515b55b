"""Scalar column functions: each takes and returns a ``Column``."""

from crashlens.functions.columns import (
    decimal_or_null,
    duration_millis,
    duration_seconds,
    flag_indicator,
    format_timestamp,
    integer_or_null,
    join_names,
    null_if_empty,
    parse_timestamp,
    strict_flag,
)

__all__ = [
    "decimal_or_null",
    "duration_millis",
    "duration_seconds",
    "flag_indicator",
    "format_timestamp",
    "integer_or_null",
    "join_names",
    "null_if_empty",
    "parse_timestamp",
    "strict_flag",
]
