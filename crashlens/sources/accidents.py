"""The accident export: read it as text and type its 47 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import (
    decimal_or_null,
    flag_indicator,
    integer_or_null,
    null_if_empty,
    parse_timestamp,
)
from crashlens.schema import (
    ACCIDENT_COLUMNS,
    DOUBLE_COLUMNS,
    FLAG_COLUMNS,
    RAW_ACCIDENT_SCHEMA,
    TIME_COLUMNS,
)

# Options for every CSV read or written: doubled quotes escape a quote.
CSV_OPTIONS = {"escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def read_accident_export(spark: SparkSession, path: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read the raw export, every field as text.

    ``fmt="csv"`` reads the original export, a file or a folder of files that
    each begin with a header.  Quoted fields may hold line breaks, so one task reads
    a whole file; without ``line_breaks`` many tasks share a large file.  Any
    other format is read as stored (Parquet by default).
    """
    if fmt == "csv":
        return spark.read.csv(path, schema=RAW_ACCIDENT_SCHEMA, header=True, multiLine=line_breaks, lineSep="\n", **CSV_OPTIONS)
    return spark.read.format(fmt).load(path).select(*ACCIDENT_COLUMNS)


def typed_column(name: str, flags=flag_indicator) -> F.Column:
    """The typed reading of one raw text column, named as the column."""
    raw = F.col(name)
    if name == "severity":
        value = integer_or_null(raw)
    elif name in TIME_COLUMNS:
        value = parse_timestamp(raw)
    elif name in DOUBLE_COLUMNS:
        value = decimal_or_null(raw)
    elif name in FLAG_COLUMNS:
        value = flags(raw)
    else:
        value = null_if_empty(raw)
    return value.alias(name)


def type_accidents(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the 47 text columns: times, numbers and flags parsed, empty text NULL.

    One narrow projection, so Catalyst prunes it to the columns a report uses
    and fuses it with the report's filter.  ``keep`` carries extra columns
    through unchanged, ahead of the accident fields.
    """
    return raw.select(*keep, *[typed_column(c) for c in ACCIDENT_COLUMNS])


def load_accidents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read and type the export in one step."""
    return type_accidents(read_accident_export(spark, path, fmt))


def write_accident_table(typed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the typed table as Parquet, so later jobs read it with pushdown."""
    typed.write.mode(mode).parquet(path)
