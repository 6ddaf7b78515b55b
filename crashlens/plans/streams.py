"""Jobs that run the live feed jobs over a stored copy of the topic.

Each job reads the stored feed as a stream (new files are new records),
runs until every available record is processed (``availableNow``), and
returns what the live job leaves behind: the keyed table, the typed accident
table or the predictions.  Their working folders, checkpoints included, lie
under the session's checkpoint root unless a folder is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import severity
from crashlens.plans import models
from crashlens.plans.quality import raw_accidents
from crashlens.schema import SUMMARY_TABLES
from crashlens.session import new_work_dir, pin_utc
from crashlens.sources import feed as feed_source
from crashlens.streaming.scoring import ScoringJob
from crashlens.streaming.statistics import IngestJob, StatisticsJob, run_to_end

UNTIL_DONE = {"availableNow": True}


def feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A folder of feed files as a stream, ``files_per_batch`` files per micro-batch."""
    pin_utc(spark)
    return feed_source.read_feed_stream(spark, "parquet", path, maxFilesPerTrigger=files_per_batch)


def stored_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's ``accident_feed.parquet`` as a stream, be it one file or a folder of part files.

    A plain path must be a folder to be streamed; a glob pattern may match either.
    """
    pin_utc(spark)
    return feed_source.read_feed_stream(spark, "parquet", data_dir.rstrip("/") + "/accident_feed.parque[t]")


def run_statistics(spark: SparkSession, feed: DataFrame, work_dir: str, earlier_dir: str | None,
                   city: str = "Cincinnati", tables: Sequence[str] = tuple(SUMMARY_TABLES)) -> StatisticsJob:
    """Run the statistics stream over every available record of the ``feed`` stream."""
    job = StatisticsJob(spark, work_dir, earlier_dir, city, tables=tables)
    run_to_end(job.start(feed, UNTIL_DONE))
    return job


def stream_accident_statistics(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed into the three keyed tables; return ``cities_with_most_accidents``."""
    job = run_statistics(spark, stored_feed_stream(spark, data_dir),
                         work_dir or new_work_dir(spark, "statistics"), data_dir)
    return job.table("cities_with_most_accidents")


def ingest_accident_feed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed into a typed accident table and a quarantine; return the table."""
    job = IngestJob(spark, work_dir or new_work_dir(spark, "ingest"))
    run_to_end(job.start(stored_feed_stream(spark, data_dir), UNTIL_DONE))
    return job.records()


def _stream_score(spark: SparkSession, data_dir: str, kind: str, model_path: str | None,
                  work_dir: str | None) -> DataFrame:
    path = model_path or models.saved_model_path(spark, data_dir, kind)
    job = ScoringJob(spark, {"prediction": path}, work_dir or new_work_dir(spark, f"scoring-{kind}"))
    run_to_end(job.start(stored_feed_stream(spark, data_dir), UNTIL_DONE))
    return job.predictions().drop("arrival_time")


def stream_score_forest(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Score the feed as a stream with the saved forest."""
    return _stream_score(spark, data_dir, "forest", model_path, work_dir)


def stream_score_text(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Score the feed as a stream with the saved description model."""
    return _stream_score(spark, data_dir, "text", model_path, work_dir)


def stream_severity_quality(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            model_paths: dict[str, str] | None = None) -> DataFrame:
    """Score the feed as a stream with both saved models; return their quality per arrival day."""
    paths = model_paths or {kind: models.saved_model_path(spark, data_dir, kind) for kind in ("forest", "text")}
    job = ScoringJob(spark, paths, work_dir or new_work_dir(spark, "scoring"))
    run_to_end(job.start(stored_feed_stream(spark, data_dir), UNTIL_DONE))
    return severity.daily_quality(job.predictions(), list(paths))


def publish_accident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each export row as a keyless CSV line to a text folder; return the lines written.

    ``crashlens.sources.feed.publish_records`` writes the same lines to Kafka.
    """
    path = new_work_dir(spark, "accidents-topic")
    feed_source.publish_records(feed_source.record_lines(raw_accidents(spark, data_dir)), "text", path)
    return spark.read.text(path, lineSep=feed_source.RECORD_END)
