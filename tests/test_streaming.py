"""The live jobs over a feed delivered in pieces, stopped and restarted.

The stored feed is cut into files in arrival order; the stream reads one
file per micro-batch.  After a stop and a restart from the checkpoint the
keyed tables must equal the batch statement of the upserts over the whole
feed, and re-running a micro-batch must leave every table unchanged.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from conftest import as_multiset
from crashlens.plans import feed, streams, tables
from crashlens.schema import SUMMARY_TABLES
from crashlens.streaming.statistics import IngestJob, StatisticsJob, run_to_end

PIECES = 4


def _write_pieces(small_dir, folder, pieces, prefix="part"):
    table = pq.read_table(os.path.join(small_dir, "accident_feed.parquet")).sort_by("arrival_time")
    step = -(-table.num_rows // PIECES)
    os.makedirs(folder, exist_ok=True)
    for i in pieces:
        path = os.path.join(folder, f"{prefix}-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _expected(spark, small_dir):
    return {
        "cities_with_most_accidents": tables.upsert_top_cities_table(spark, small_dir),
        "duration_statistic": tables.upsert_duration_table(spark, small_dir),
        "poi_statistics_table": tables.upsert_poi_table(spark, small_dir),
    }


def test_statistics_survive_a_restart(spark, small_dir, tmp_path):
    source = str(tmp_path / "feed")
    work = str(tmp_path / "job")
    _write_pieces(small_dir, source, range(2))
    store = {name: {r["start_date"]: tuple(r) for r in tables.earlier_table(spark, small_dir, name).collect()} for name in SUMMARY_TABLES}

    def upsert(name, rows):
        store[name].update({r["start_date"]: tuple(r) for r in rows.collect()})

    first = StatisticsJob(spark, work, small_dir, sink=upsert)
    run_to_end(first.start(streams.feed_stream(spark, source), streams.UNTIL_DONE))
    _write_pieces(small_dir, source, range(2, PIECES))
    second = StatisticsJob(spark, work, small_dir, sink=upsert)
    run_to_end(second.start(streams.feed_stream(spark, source), streams.UNTIL_DONE))

    expected = _expected(spark, small_dir)
    for name in SUMMARY_TABLES:
        assert as_multiset(second.table(name).collect()) == as_multiset(expected[name].collect()), name

    # A keyed store that got each interval's row once it was final holds the same tables.
    second.publish_rest()
    for name in SUMMARY_TABLES:
        assert as_multiset(store[name].values()) == as_multiset(expected[name].collect()), name

    # Re-run the last micro-batch with its input: nothing changes.
    before = {name: as_multiset(second.table(name).collect()) for name in SUMMARY_TABLES}
    last = spark.read.parquet(os.path.join(source, f"part-{PIECES - 1:05d}.parquet"))
    last_id = second.accepted.rows().agg({"batch_id": "max"}).collect()[0][0]
    second.process(last, last_id)
    for name in SUMMARY_TABLES:
        assert as_multiset(second.table(name).collect()) == before[name], name


def test_ingest_and_quarantine_hold_each_record_once(spark, small_dir, tmp_path):
    source = str(tmp_path / "feed")
    _write_pieces(small_dir, source, range(PIECES))
    # The first two pieces arrive twice, as after a consumer restart.
    _write_pieces(small_dir, source, range(2), prefix="copy")
    job = IngestJob(spark, str(tmp_path / "job"))
    run_to_end(job.start(streams.feed_stream(spark, source), streams.UNTIL_DONE))
    kept = Counter((r[0], r[1]) for r in job.records().select("topic_partition", "record_offset").collect())
    held = Counter((r[0], r[1]) for r in job.quarantined().select("topic_partition", "record_offset").collect())
    distinct = {(r[0], r[1]) for r in
                feed.deduplicate_feed_records(spark, small_dir).select("topic_partition", "record_offset").collect()}
    assert max(kept.values()) == 1 and max(held.values()) == 1
    assert not set(kept) & set(held)
    assert set(kept) | set(held) == distinct


def test_a_micro_batch_reads_its_records_once_for_all_tables(spark, small_dir, tmp_path):
    job = StatisticsJob(spark, str(tmp_path), small_dir)
    given = []

    def noted(build):
        return lambda rows: given.append((rows, rows.storageLevel.useMemory)) or build(rows)

    job.builders = {name: noted(build) for name, build in job.builders.items()}
    job.create_tables()
    job.process(feed.feed_table(spark, small_dir), 0)
    assert len(given) == len(SUMMARY_TABLES) and all(rows is given[0][0] and kept for rows, kept in given)
    assert not given[0][0].storageLevel.useMemory  # given back afterwards
