"""The live jobs over the accident feed: ingest, quarantine and keyed statistics.

Both jobs read the feed with Structured Streaming and do their work in
``foreachBatch``.  Layout under the job's folder::

    accepted/            accepted records, typed, each record once
    quarantine/          rejected records with their reason
    intervals/<table>/   summary rows of the arrival intervals that each
                         micro-batch touched, over all their records
    earlier/<table>/     the keyed table as it was before the job
    checkpoint/          the stream's offsets and commits

A 30-second arrival interval may be spread over several micro-batches, so a
micro-batch summarises each interval it touches from all of that interval's
records so far.  A keyed table is the earlier table with the latest row of
every interval upserted.  It therefore does not depend on where micro-batches begin
and end, and a micro-batch costs what it touches, however long the job has run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from crashlens.operators import summaries
from crashlens.operators.upsert import upsert_latest
from crashlens.schema import FEED_SCHEMA, SUMMARY_TABLES
from crashlens.session import pin_utc, table_path
from crashlens.sources import feed as feed_source
from crashlens.streaming.store import BatchTable, days_of, read_if_written, with_arrival_day

BY_INTERVAL = ("batch_start",)
DEFAULT_CITY = "Cincinnati"


def summary_builders(city: str = DEFAULT_CITY) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Per keyed table, the per-interval summary of accepted records."""
    return {
        "cities_with_most_accidents": lambda rows: summaries.batch_top_cities(rows, BY_INTERVAL),
        "duration_statistic": lambda rows: summaries.batch_duration_stats(rows, city, BY_INTERVAL),
        "poi_statistics_table": lambda rows: summaries.batch_poi_stats(rows, BY_INTERVAL),
    }


def equal_rows(schema: StructType, other: str) -> Column:
    """Whether all columns but the first equal those of the struct ``other``: NULL equals NULL, and doubles may differ by rounding."""
    same = F.lit(True)
    for field in schema.fields[1:]:
        a, b = F.col(field.name), F.col(f"{other}.{field.name}")
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)) if isinstance(field.dataType, DoubleType) else F.lit(False)
        same &= a.eqNullSafe(b) | F.coalesce(close, F.lit(False))
    return same


class IngestJob:
    """Append accepted records, typed, to the accident table; quarantine the rest."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.accepted = BatchTable(spark, f"{self.work_dir}/accepted")
        self.quarantine = BatchTable(spark, f"{self.work_dir}/quarantine")

    def store_records(self, batch: DataFrame, batch_id: int) -> list[dt.date | None]:
        """Write the micro-batch's new accepted and rejected records; return its arrival days."""
        classified = with_arrival_day(feed_source.classify_records(feed_source.deduplicate_records(batch))).persist()
        days = days_of(classified)
        accepted = with_arrival_day(feed_source.accepted_records(classified)).withColumn(
            "batch_start", summaries.arrival_interval("arrival_time"))
        rejected = with_arrival_day(feed_source.rejected_records(classified))
        self.accepted.write(self.accepted.new_records(accepted, batch_id, days), batch_id)
        self.quarantine.write(self.quarantine.new_records(rejected, batch_id, days), batch_id)
        classified.unpersist()
        return days

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pin_utc(self.spark)
        self.store_records(batch, batch_id)

    def records(self) -> DataFrame:
        """The typed accident table: key, arrival, the 47 fields and ``duration_ms``."""
        rows = self.accepted.rows()
        if rows is None:
            return feed_source.decode_records(self.spark.createDataFrame([], FEED_SCHEMA))
        return rows.select(*feed_source.DECODED_COLUMNS)

    def quarantined(self) -> DataFrame:
        """The rejected records with their reason."""
        rows = self.quarantine.rows()
        if rows is None:
            return feed_source.rejected_records(feed_source.classify_records(self.spark.createDataFrame([], FEED_SCHEMA)))
        return rows.select(*feed_source.REJECT_COLUMNS)

    def start(self, feed: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream over ``feed`` (a streaming DataFrame in the feed shape)."""
        writer = feed.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.work_dir}/checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


class StatisticsJob(IngestJob):
    """Ingest plus the three keyed summary tables, upserted per arrival interval."""

    def __init__(self, spark: SparkSession, work_dir: str, earlier_dir: str | None = None,
                 city: str = DEFAULT_CITY, sink: Callable[[str, DataFrame], None] | None = None,
                 tables: Sequence[str] = tuple(SUMMARY_TABLES)):
        """``tables`` names the keyed tables to keep.

        ``sink(table, rows)`` may write rows to a store that upserts on ``start_date``, such as Cassandra.

        It gets an interval's row once the table has a row of a later
        interval, and `publish_rest` hands over the last one.  As the row is
        final by then, the store never has to delete one.  This relies on
        records arriving in the order of their intervals.
        """
        super().__init__(spark, work_dir)
        self.earlier_dir = earlier_dir
        self.builders = {name: build for name, build in summary_builders(city).items() if name in tables}
        self.intervals = {name: BatchTable(spark, f"{self.work_dir}/intervals/{name}") for name in self.builders}
        self.sink = sink
        # Per table, the newest interval before a micro-batch, in microseconds, and that micro-batch's id.
        self.newest_before: dict[str, tuple[int, int | None]] = {}

    def earlier_path(self, name: str) -> str:
        return f"{self.work_dir}/earlier/{name}"

    def create_tables(self) -> None:
        """Create each keyed table that is absent, from the earlier state if given."""
        for name in self.builders:
            schema = SUMMARY_TABLES[name]
            if read_if_written(self.spark, self.earlier_path(name)) is not None:
                continue
            earlier = read_if_written(self.spark, table_path(self.earlier_dir, name)) if self.earlier_dir else None
            if earlier is None:
                earlier = self.spark.createDataFrame([], schema)
            earlier.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(
                self.earlier_path(name))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: store its records, then summarise the intervals it touched."""
        pin_utc(self.spark)
        days = self.store_records(batch, batch_id)
        known = self.accepted.rows(days, batch_id)
        if known is None:
            return
        touched = known.where(F.col("batch_id") == batch_id).select("batch_start").distinct()
        rows = known.join(touched, "batch_start", "left_semi")
        if len(self.builders) > 1:  # read and match the records once for all tables
            rows = rows.select("batch_start", *summaries.SUMMARISED_COLUMNS).persist()
        for name, build in self.builders.items():
            self.intervals[name].write(with_arrival_day(build(rows), "batch_start"), batch_id)
            if self.sink is not None:
                self._publish_passed(name, batch_id, days)
        rows.unpersist()

    def interval_rows(self, name: str, days: list[dt.date | None] | None = None, upto: int | None = None) -> DataFrame | None:
        """The latest summary row of every interval, or of those of some days, with the ``batch_id`` that wrote it."""
        written = self.intervals[name].rows(days, upto)
        if written is None:
            return None
        row = F.struct("batch_id", *SUMMARY_TABLES[name].fieldNames())
        return written.groupBy("batch_start").agg(F.max_by(row, "batch_id").alias("row")).select("batch_start", "row.*")

    def _upserts(self, name: str, existing: DataFrame, rows: DataFrame | None) -> DataFrame:
        return existing if rows is None else upsert_latest(existing, rows, SUMMARY_TABLES[name].fieldNames())

    def _publish(self, name: str, rows: DataFrame) -> None:
        self.sink(name, self._upserts(name, self.spark.createDataFrame([], SUMMARY_TABLES[name]), rows))

    def _publish_passed(self, name: str, batch_id: int, days: list[dt.date | None]) -> None:
        """Hand over the rows of intervals that this micro-batch's arrivals have passed."""
        at = F.unix_micros("batch_start")
        last_id, before = self.newest_before.get(name, (None, None))
        if last_id != batch_id - 1 and last_id != batch_id:  # only after a start; from then on it is known
            earlier = self.intervals[name].rows(upto=batch_id - 1)
            before = None if earlier is None else earlier.agg(F.max(at)).first()[0]
        known = self.interval_rows(name, days, batch_id)
        here = None if known is None else known.agg(F.max(at)).first()[0]
        newest = max((x for x in (before, here) if x is not None), default=None)
        if newest is None:
            return
        if before is not None:  # the newest interval so far may lie on an earlier day
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=before)).date()
            known = self.interval_rows(name, sorted({day, *days} - {None}), batch_id)
        passed = (at < newest) & ((F.col("batch_id") == batch_id) | (at >= F.lit(before)))
        self._publish(name, known.where(passed))
        self.newest_before[name] = (batch_id, newest)

    def publish_rest(self) -> None:
        """Hand over the row of each table's last interval, once the stream has ended."""
        for name in self.builders:
            rows = self.interval_rows(name)
            if rows is not None:
                newest = rows.agg(F.max(F.unix_micros("batch_start"))).first()[0]
                self._publish(name, rows.where(F.unix_micros("batch_start") == newest))

    def changed_rows(self, name: str) -> DataFrame:
        """The rows, with their ``batch_start``, that a keyed store must upsert in this order to hold the keyed table.

        An interval's row is left out if the table, just before that interval, holds an equal row.
        """
        values = SUMMARY_TABLES[name].fieldNames()[1:]
        earlier = self.spark.read.parquet(self.earlier_path(name)).select("start_date", *values).withColumn("batch_start", F.lit(None).cast("timestamp"))
        rows = self.interval_rows(name)
        if rows is None:
            return earlier.where("false")
        in_order = Window.partitionBy("start_date").orderBy(F.asc_nulls_first("batch_start"))
        before = F.lag(F.struct(*values)).over(in_order)
        compared = earlier.unionByName(rows.select("start_date", *values, "batch_start")).withColumn("before", before)
        return compared.where(F.col("batch_start").isNotNull() & (F.col("before").isNull() | ~equal_rows(SUMMARY_TABLES[name], "before"))).drop("before")

    def table(self, name: str) -> DataFrame:
        """The keyed table as the last completed micro-batch left it."""
        return self._upserts(name, self.spark.read.parquet(self.earlier_path(name)), self.interval_rows(name))

    def start(self, feed: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        self.create_tables()
        return super().start(feed, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to finish; raise what it raised."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
