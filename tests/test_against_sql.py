"""Every job with a plain-SQL statement gives the same rows as DuckDB running it.

Rows are compared as multisets, floats to six places, on the smallest tables
and on the odd ones (NULLs, repeated rows, repeated keys, malformed lines).
"""

from __future__ import annotations

import pytest

from conftest import as_multiset, duckdb_over
from crashlens.plans import (
    daily,
    feed,
    feed_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    report_sql,
    reports,
    streams,
    tables,
    tables_sql,
)

CASES = {
    "top_cities": (reports.top_cities, report_sql.TOP_CITIES),
    "top_city_per_state": (reports.top_city_per_state, report_sql.TOP_CITY_PER_STATE),
    "city_poi_counts": (reports.city_poi_counts, report_sql.CITY_POI_COUNTS),
    "stop_vs_give_way": (reports.stop_vs_give_way, report_sql.STOP_VS_GIVE_WAY),
    "stop_vs_give_way_total": (reports.stop_vs_give_way_total, report_sql.STOP_VS_GIVE_WAY_TOTAL),
    "junction_comparison": (reports.junction_comparison, report_sql.JUNCTION_COMPARISON),
    "junction_vs_signal_total": (reports.junction_vs_signal_total, report_sql.JUNCTION_VS_SIGNAL_TOTAL),
    "distance_duration_stats": (reports.distance_duration_stats, report_sql.DISTANCE_DURATION_STATS),
    "weather_condition_counts": (reports.weather_condition_counts, report_sql.WEATHER_CONDITION_COUNTS),
    "street_weather_top": (reports.street_weather_top, report_sql.STREET_WEATHER_TOP),
    "street_weather_bottom": (reports.street_weather_bottom, report_sql.STREET_WEATHER_BOTTOM),
    "peak_open_accidents": (reports.peak_open_accidents, report_sql.PEAK_OPEN_ACCIDENTS),
    "secondary_accidents": (reports.secondary_accidents, report_sql.SECONDARY_ACCIDENTS),
    "refresh_accident_table": (tables.refresh_accident_table, tables_sql.REFRESH_ACCIDENT_TABLE),
    "deduplicate_feed_records": (feed.deduplicate_feed_records, feed_sql.DEDUPLICATE_FEED_RECORDS),
    "decode_feed_records": (feed.decode_feed_records, feed_sql.DECODE_FEED_RECORDS),
    "reject_malformed_records": (feed.reject_malformed_records, feed_sql.REJECT_MALFORMED_RECORDS),
    "feed_reject_summary": (feed.feed_reject_summary, feed_sql.FEED_REJECT_SUMMARY),
    "decode_feature_rows": (feed.decode_feature_rows, feed_sql.DECODE_FEATURE_ROWS),
    "micro_batch_bounds": (feed.micro_batch_bounds, feed_sql.MICRO_BATCH_BOUNDS),
    "micro_batch_city_counts": (feed.micro_batch_city_counts, feed_sql.MICRO_BATCH_CITY_COUNTS),
    "micro_batch_top_cities": (feed.micro_batch_top_cities, feed_sql.MICRO_BATCH_TOP_CITIES),
    "micro_batch_duration_stats": (feed.micro_batch_duration_stats, feed_sql.MICRO_BATCH_DURATION_STATS),
    "micro_batch_duration_stats_all_cities": (
        feed.micro_batch_duration_stats_all_cities, feed_sql.MICRO_BATCH_DURATION_STATS_ALL_CITIES),
    "micro_batch_poi_stats": (feed.micro_batch_poi_stats, feed_sql.MICRO_BATCH_POI_STATS),
    "micro_batch_poi_stats_truncated_mean_variance": (
        feed.micro_batch_poi_stats_truncated_mean_variance, feed_sql.MICRO_BATCH_POI_STATS_TRUNCATED_MEAN_VARIANCE),
    "render_summary_bounds": (feed.render_summary_bounds, feed_sql.RENDER_SUMMARY_BOUNDS),
    "daily_top_cities": (daily.daily_top_cities, feed_sql.DAILY_TOP_CITIES),
    "daily_duration_stats": (daily.daily_duration_stats, feed_sql.DAILY_DURATION_STATS),
    "daily_poi_stats": (daily.daily_poi_stats, feed_sql.DAILY_POI_STATS),
    "invalid_accident_rows": (quality.invalid_accident_rows, quality_sql.INVALID_ACCIDENT_ROWS),
    "accident_parse_failures": (quality.accident_parse_failures, quality_sql.ACCIDENT_PARSE_FAILURES),
    "duplicate_accident_ids": (quality.duplicate_accident_ids, quality_sql.DUPLICATE_ACCIDENT_IDS),
    "deduplicate_accidents": (quality.deduplicate_accidents, quality_sql.DEDUPLICATE_ACCIDENTS),
    "feature_rows": (models.feature_rows, models_sql.FEATURE_ROWS),
    "complete_feature_rows": (models.complete_feature_rows, models_sql.COMPLETE_FEATURE_ROWS),
    "index_categories": (models.index_categories, models_sql.INDEX_CATEGORIES),
    "index_unseen_categories": (models.index_unseen_categories, models_sql.INDEX_UNSEEN_CATEGORIES),
    "assemble_features": (models.assemble_features, models_sql.ASSEMBLE_FEATURES),
    "tokenize_descriptions": (models.tokenize_descriptions, models_sql.TOKENIZE_DESCRIPTIONS),
    "upsert_top_cities_table": (tables.upsert_top_cities_table, tables_sql.UPSERT_TOP_CITIES_TABLE),
    "upsert_duration_table": (tables.upsert_duration_table, tables_sql.UPSERT_DURATION_TABLE),
    "upsert_poi_table": (tables.upsert_poi_table, tables_sql.UPSERT_POI_TABLE),
    "event_time_city_counts": (tables.event_time_city_counts, tables_sql.EVENT_TIME_CITY_COUNTS),
    "event_time_city_counts_stream": (tables.event_time_city_counts_stream, tables_sql.EVENT_TIME_CITY_COUNTS_STREAM),
    "late_feed_records": (tables.late_feed_records, tables_sql.LATE_FEED_RECORDS),
    "stream_accident_statistics": (streams.stream_accident_statistics, tables_sql.STREAM_ACCIDENT_STATISTICS),
    "ingest_accident_feed": (streams.ingest_accident_feed, tables_sql.INGEST_ACCIDENT_FEED),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def tables_dir(request, small_dir):
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    got = as_multiset(job(spark, tables_dir).collect())
    expected = as_multiset(duckdb_over(tables_dir).execute(sql).fetchall())
    assert got == expected
