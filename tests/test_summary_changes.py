"""The rows a keyed store must upsert, against the summaries applied one by one."""

from __future__ import annotations

import math

import pytest

from conftest import as_multiset
from crashlens.plans import feed, tables
from crashlens.schema import SUMMARY_TABLES

SUMMARIES = {
    tables.TOP_CITIES: feed.micro_batch_top_cities,
    tables.DURATIONS: feed.micro_batch_duration_stats,
    tables.POI: feed.micro_batch_poi_stats,
}


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replaying_the_changes_rebuilds_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listed = tables.changed_summary_rows(spark, data_dir).collect()
    final = {tables.TOP_CITIES: tables.upsert_top_cities_table, tables.DURATIONS: tables.upsert_duration_table, tables.POI: tables.upsert_poi_table}
    for name, summary in SUMMARIES.items():
        columns = SUMMARY_TABLES[name].fieldNames()
        store = {r.start_date: tuple(r) for r in tables.earlier_table(spark, data_dir, name).collect()}
        replayed, expected = dict(store), []
        for row in summary(spark, data_dir).orderBy("batch_start").collect():
            new = tuple(row[c] for c in columns)
            if row.start_date not in store or not all(map(_same, store[row.start_date], new)):
                expected.append((row.batch_start, *new))
            store[row.start_date] = new
        own = sorted((r for r in listed if r.table_name == name), key=lambda r: r.batch_start)
        assert as_multiset((r.batch_start, *(r[c] for c in columns)) for r in own) == as_multiset(expected)
        replayed.update({r.start_date: tuple(r[c] for c in columns) for r in own})
        assert as_multiset(replayed.values()) == as_multiset(final[name](spark, data_dir).collect())


def test_an_equal_row_is_no_change(spark, small_dir, tmp_path):
    """A second run over the same feed, starting from the tables that the first one left, changes nothing but shared dates."""
    from crashlens.plans import streams

    first = streams.run_statistics(spark, streams.stored_feed_stream(spark, small_dir), str(tmp_path / "first"), None)
    for name in SUMMARY_TABLES:
        first.table(name).write.parquet(str(tmp_path / "left" / f"{name}.parquet"))
    second = streams.run_statistics(spark, streams.stored_feed_stream(spark, small_dir), str(tmp_path / "second"), str(tmp_path / "left"))
    for name in SUMMARY_TABLES:
        rows = second.interval_rows(name).groupBy("start_date").count().where("count = 1")
        assert second.changed_rows(name).join(rows, "start_date").isEmpty()
