"""Jobs over the stored accident feed: decoding, validation and per-interval summaries.

The statistics stream cuts the feed into micro-batches of 30-second arrival
intervals.  These jobs compute the same per-micro-batch rows from a stored
copy of the topic in one pass, grouping by the interval start
``batch_start``; the live job runs the same functions (see
``crashlens.streaming.statistics``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.columns import format_timestamp
from crashlens.operators import summaries
from crashlens.session import pin_utc, stored, table_path
from crashlens.sources import feed as feed_source

BY_BATCH = ("batch_start",)


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return feed_source.read_feed(spark, table_path(data_dir, "accident_feed"))


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record once."""
    return feed_source.deduplicate_records(feed_table(spark, data_dir))


def classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.classify_records(distinct_records(spark, data_dir))


def deduplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without the copies a restarted consumer read again."""
    return distinct_records(spark, data_dir).select(
        "topic_partition", "record_offset", "topic", "arrival_time", "value")


def decode_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record with 47 fields, typed, with its duration."""
    return feed_source.decode_records(distinct_records(spark, data_dir))


def reject_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct records the statistics cannot use to a quarantine table, with the first reason."""
    return stored(feed_source.rejected_records(classified_records(spark, data_dir)), "quarantine")


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records accepted, and rejected per reason."""
    return feed_source.reject_summary(classified_records(spark, data_dir))


def decode_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record with 47 fields as a feature row, times unchecked."""
    return feed_source.decode_feature_records(distinct_records(spark, data_dir))


def accepted_with_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted distinct records with the start of their arrival interval."""
    accepted = feed_source.accepted_records(classified_records(spark, data_dir))
    return accepted.withColumn("batch_start", summaries.arrival_interval("arrival_time"))


def micro_batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_bounds(accepted_with_interval(spark, data_dir), BY_BATCH)


def micro_batch_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_city_counts(accepted_with_interval(spark, data_dir), BY_BATCH)


def micro_batch_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_top_cities(accepted_with_interval(spark, data_dir), BY_BATCH)


def micro_batch_duration_stats(spark: SparkSession, data_dir: str, city: str = "Cincinnati") -> DataFrame:
    return summaries.batch_duration_stats(accepted_with_interval(spark, data_dir), city, BY_BATCH)


def micro_batch_duration_stats_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_duration_stats(accepted_with_interval(spark, data_dir), None, BY_BATCH)


def micro_batch_poi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.batch_poi_stats(accepted_with_interval(spark, data_dir), BY_BATCH)


def micro_batch_poi_stats_truncated_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``micro_batch_poi_stats`` with the variance taken from a truncated mean."""
    return summaries.batch_poi_stats(accepted_with_interval(spark, data_dir), BY_BATCH,
                                     truncated_mean=True)


def render_summary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored duration summaries with their bounds as day-first text."""
    pin_utc(spark)
    stored = spark.read.parquet(table_path(data_dir, "duration_statistic"))
    return stored.select(
        "start_date",
        format_timestamp("start_date").alias("start_text"),
        format_timestamp("end_date").alias("end_text"),
    )
