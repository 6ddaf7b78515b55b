"""The accident feed: records on the ``accidents`` topic, one CSV line each.

A record is identified by ``(topic_partition, record_offset)``.  A consumer
that restarts reads some records again; those copies are identical and are
dropped by key.  A line the producer sent twice gets a new offset and is a new
record.

Decoding is one ``from_csv`` call per record with a 47-field text schema and a
corrupt-record column: Spark's CSV parser honours quotes, and a line with too
few or too many fields fills the corrupt column, which is how a truncated or
padded line is recognised.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.columns import decimal_or_null, duration_millis, null_if_empty, strict_flag
from crashlens.schema import (
    ACCIDENT_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_NUMERIC,
    FEED_KEY,
    FEED_SCHEMA,
)
from crashlens.sources.accidents import CSV_OPTIONS, typed_column

_CORRUPT = "_malformed"

# Ends a record in a text file: unlike a line break, no field holds it.
RECORD_END = "\x1e"

# Reasons a record cannot feed the statistics, in the order they are tested.
REJECT_REASONS: tuple[str, ...] = ("empty", "field_count", "start_time", "end_time", "weather_timestamp")

_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ACCIDENT_COLUMNS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "escape": '"',
}


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed as a table: a stored copy of the topic."""
    return spark.read.format(fmt).schema(FEED_SCHEMA).load(path)


def read_feed_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
                     **options) -> DataFrame:
    """The feed as a stream.

    ``fmt="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers``,
    ``subscribe`` and so on as options) and maps Kafka's columns onto the feed
    shape; any file format reads a folder of stored records, new files being
    new records.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("record_offset"),
            F.col("partition").alias("topic_partition"),
            F.col("topic"),
            F.col("timestamp").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    return reader.schema(FEED_SCHEMA).load(path)


def deduplicate_records(feed: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per ``(topic_partition, record_offset)``.

    Copies of a record are identical, so distinct rows are distinct records.
    On a stream, pass a ``watermark`` delay on ``arrival_time``: the arrival
    time joins the key (it is equal in every copy), which lets Spark drop the
    de-duplication state of records older than the watermark.
    """
    if watermark is not None:
        return (feed.withWatermark("arrival_time", watermark)
                .dropDuplicates([*FEED_KEY, "arrival_time"]))
    return feed.distinct()


def split_line(value: Column | str = "value") -> Column:
    """The record line split into 47 text fields, plus the corrupt-record field.

    A field wholly inside double quotes loses them and a doubled quote inside
    stands for one; an empty field is NULL.  The corrupt-record field holds
    the line when it does not have exactly 47 fields.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.from_csv(value, _LINE_SCHEMA.simpleString(), _PARSE_OPTIONS)


def with_fields(feed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, the 47 text fields and ``_field_count_ok``.

    The fields come out of a generator: later filters cannot be moved below
    it, which would parse each line once more per condition.
    """
    parsed = feed.select(*keep, "value", F.inline(F.array(split_line("value"))))
    return parsed.select(
        *keep,
        "value",
        *ACCIDENT_COLUMNS,
        (F.col("value").isNotNull() & (F.col("value") != "") & F.col(_CORRUPT).isNull()).alias("_field_count_ok"),
    )


def typed_record_columns() -> list[Column]:
    """The 47 fields typed for the statistics: flags two-valued, never NULL."""
    return [typed_column(c, flags=strict_flag) for c in ACCIDENT_COLUMNS]


def reject_reason() -> Column:
    """The first reason that applies, or NULL for a usable record.

    Expects the raw ``value``, ``_field_count_ok`` and the typed times.
    """
    value = F.col("value")
    return (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~F.col("_field_count_ok"), F.lit("field_count"))
        .when(F.col("start_time").isNull(), F.lit("start_time"))
        .when(F.col("end_time").isNull(), F.lit("end_time"))
        .when(F.col("weather_timestamp").isNull(), F.lit("weather_timestamp"))
    )


def classify_records(feed: DataFrame) -> DataFrame:
    """Every record decoded, with ``reject_reason`` (NULL when accepted).

    Columns: the key, ``arrival_time``, ``value``, the 47 typed fields,
    ``duration_ms`` and ``reject_reason``.  No de-duplication here, so the
    function serves a stream micro-batch as well as a table.
    """
    keep = (*FEED_KEY, "arrival_time")
    fields = with_fields(feed, keep)
    typed = fields.select(*keep, "value", "_field_count_ok", *typed_record_columns())
    return typed.select(
        *keep,
        "value",
        *ACCIDENT_COLUMNS,
        duration_millis("start_time", "end_time").alias("duration_ms"),
        reject_reason().alias("reject_reason"),
    )


DECODED_COLUMNS: tuple[str, ...] = (*FEED_KEY, "arrival_time", *ACCIDENT_COLUMNS, "duration_ms")
REJECT_COLUMNS: tuple[str, ...] = (*FEED_KEY, "arrival_time", "value", "reason")


def decode_records(feed: DataFrame) -> DataFrame:
    """Records with exactly 47 fields, decoded, before any time is checked."""
    classified = classify_records(feed)
    return classified.where(
        F.col("reject_reason").isNull() | ~F.col("reject_reason").isin("empty", "field_count")
    ).select(*DECODED_COLUMNS)


def accepted_records(classified: DataFrame) -> DataFrame:
    """The usable records of a classified frame, in decoded shape."""
    return classified.where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """The quarantined records: key, arrival, raw line and reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        *FEED_KEY, "arrival_time", "value", F.col("reject_reason").alias("reason"))


def reject_summary(classified: DataFrame) -> DataFrame:
    """``reason, n``: accepted records under ``accepted``, rejects by reason."""
    return classified.groupBy(
        F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("n"))


def feature_columns_from_fields() -> list[Column]:
    """The 15 model columns from text fields: numbers parsed, empty text NULL."""
    out = []
    for c in FEATURE_COLUMNS:
        if c in FEATURE_NUMERIC:
            out.append(decimal_or_null(F.col(c)).alias(c))
        else:
            out.append(null_if_empty(F.col(c)).alias(c))
    return out


def decode_feature_records(feed: DataFrame, *keep: str) -> DataFrame:
    """Records with 47 fields as feature rows: key, feed columns in ``keep``, ``id`` and the 15 columns.

    Times are neither parsed nor checked, so scoring keeps records that the
    statistics reject for their times.
    """
    fields = with_fields(feed, (*FEED_KEY, *keep))
    return fields.where(F.col("_field_count_ok")).select(
        *FEED_KEY, *keep, null_if_empty(F.col("id")).alias("id"), *feature_columns_from_fields())


def record_lines(accidents: DataFrame) -> DataFrame:
    """Each accident row as one keyless CSV line, ``value``, without a header.

    A NULL field is written empty; a field with a comma, quote or line break
    is quoted, inner quotes doubled.  Empty text is written as ``""`` so that
    it stays apart from NULL only where the format allows; readers take both
    as NULL.
    """
    fields = F.struct(*[F.col(c).cast("string") for c in ACCIDENT_COLUMNS])
    # The CSV writer trims fields by default; a record keeps its white space.
    options = {**CSV_OPTIONS, "quote": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return accidents.select(F.to_csv(fields, options).alias("value"))


def publish_records(lines: DataFrame, fmt: str, path: str | None = None, mode: str = "append",
                    **options) -> None:
    """Write record lines to the ``accidents`` topic or to a text folder.

    ``fmt="kafka"`` takes ``kafka.bootstrap.servers`` and ``topic`` as
    options; records carry no key.  Any file format writes ``value`` lines;
    in text files a record ends with RECORD_END, as a field may hold line breaks.
    A reader paces itself with ``maxOffsetsPerTrigger`` or
    ``maxFilesPerTrigger``.
    """
    if fmt == "text":
        options.setdefault("lineSep", RECORD_END)
    writer = lines.select("value").write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)
