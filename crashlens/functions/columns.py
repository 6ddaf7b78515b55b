"""Typing and small arithmetic on accident columns.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Spark runs in ANSI mode, where a plain cast of bad text
raises; the ``try_`` forms give NULL instead, which is what dirty exports need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"

# A plain decimal number, optionally signed and with an exponent.  Spark's own
# cast also accepts NaN, Infinity and a trailing d or f, which are not numbers
# an export field should denote.
_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c: Column | str) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_timestamp(c: Column | str) -> Column:
    """Read the first 19 characters as ``yyyy-MM-dd HH:mm:ss``.

    Trailing text such as ``.000000000`` is ignored.  Any other shape, or an
    impossible date or time, gives NULL.
    """
    return F.try_to_timestamp(F.substring(_col(c), 1, 19), F.lit(TIMESTAMP_FORMAT))


def decimal_or_null(c: Column | str) -> Column:
    """The double the whole text denotes, else NULL (``abc``, ``N/A``, ``-``)."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_PATTERN), c.try_cast("double"))


def integer_or_null(c: Column | str) -> Column:
    """The integer the whole text denotes, else NULL (``2.0`` is not one)."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast("int"))


def flag_indicator(c: Column | str) -> Column:
    """Export flag, three-valued.

    true/t/yes/y/1 are true and false/f/no/n/0 false, in any case and ignoring
    surrounding white space; anything else is NULL.
    """
    return _col(c).try_cast("boolean")


def strict_flag(c: Column | str) -> Column:
    """Feed flag, two-valued: true only for the text ``true`` in any case."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole seconds; negative when the end is earlier."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_millis(start: Column | str, end: Column | str) -> Column:
    """End minus start in milliseconds; negative when the end is earlier."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def join_names(names: Column | str) -> Column:
    """Sort an array of names by code point and join them with bare commas."""
    return F.array_join(F.array_sort(_col(names)), ",")


def format_timestamp(c: Column | str) -> Column:
    """Render a timestamp day first, as ``dd/MM/yyyy HH:mm:ss``."""
    return F.date_format(_col(c), DAY_FIRST_FORMAT)
