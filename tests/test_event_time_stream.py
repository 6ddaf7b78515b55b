"""The live hourly counts follow Spark's watermark: a record is dropped when
its window ends at or before the latest start time of the micro-batches
before the previous one, minus two hours (checked by brute force).  The
stated rule, with all earlier micro-batches, drops more."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import as_multiset
from crashlens.operators import event_time
from crashlens.operators.summaries import arrival_interval
from crashlens.plans.streams import UNTIL_DONE, feed_stream
from crashlens.schema import ACCIDENT_COLUMNS
from crashlens.sources import feed as feed_source
from crashlens.streaming.event_time import HourlyCountsJob
from crashlens.streaming.statistics import run_to_end

# Made-up accidents for the test: (arrival second, start time, city), one
# arrival interval per 30 seconds.
RECORDS = [
    (0, "2021-03-01 10:05:00", "X"), (1, "2021-03-01 10:20:00", "Y"),
    (30, "2021-03-01 08:10:00", "X"), (31, "2021-03-01 07:50:00", "Z"), (32, "2021-03-01 13:00:00", "X"),
    (60, "2021-03-01 10:30:00", "X"), (61, "2021-03-01 11:10:00", "Y"),
    (90, "2021-03-01 12:59:00", "X"), (91, "2021-03-01 09:00:00", None),
]


def _feed_rows(spark):
    """The records as feed rows: arrival on 2021-03-02 at the given second."""
    rows = []
    for offset, (second, start, city) in enumerate(RECORDS):
        fields = {c: None for c in ACCIDENT_COLUMNS}
        fields.update(id=f"T-{offset}", start_time=start, end_time="2021-03-01 23:00:00",
                      weather_timestamp=start, city=city)
        rows.append((offset, second, *[fields[c] for c in ACCIDENT_COLUMNS]))
    schema = "record_offset long, second int, " + ", ".join(f"{c} string" for c in ACCIDENT_COLUMNS)
    accidents = spark.createDataFrame(rows, schema)
    line = F.to_csv(F.struct(*[F.col(c) for c in ACCIDENT_COLUMNS]), {"nullValue": ""})
    return accidents.select(
        "record_offset", F.lit(0).alias("topic_partition"), F.lit("accidents").alias("topic"),
        (F.lit(dt.datetime(2021, 3, 2)) + F.make_interval(secs=F.col("second"))).alias("arrival_time"),
        line.alias("value"))


def test_stream_watermark_matches_batch_rule(spark, tmp_path):
    feed = _feed_rows(spark)
    source = str(tmp_path / "feed")
    for i, second in enumerate((0, 30, 60, 90)):
        part = feed.where((F.col("arrival_time") >= F.lit(dt.datetime(2021, 3, 2)) + F.make_interval(secs=F.lit(second)))
                          & (F.col("arrival_time") < F.lit(dt.datetime(2021, 3, 2)) + F.make_interval(secs=F.lit(second + 30))))
        folder = str(tmp_path / f"piece-{i}")
        part.coalesce(1).write.parquet(folder)
        name = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
        target = os.path.join(source, f"part-{i:05d}.parquet")
        os.makedirs(source, exist_ok=True)
        with open(os.path.join(folder, name), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))

    job = HourlyCountsJob(spark, str(tmp_path / "job"))
    run_to_end(job.start(feed_stream(spark, source), UNTIL_DONE))

    # Brute force over the made-up records: one micro-batch per 30 seconds.
    batches = sorted({second // 30 for second, _, _ in RECORDS})
    latest = {b: max(dt.datetime.fromisoformat(s) for sec, s, _ in RECORDS if sec // 30 == b) for b in batches}
    counts = {}
    for second, start, city in RECORDS:
        b = second // 30
        earlier = [latest[x] for x in batches if x < b - 1]
        start_t = dt.datetime.fromisoformat(start)
        window_start = start_t.replace(minute=0, second=0)
        window_end = window_start + dt.timedelta(hours=1)
        if earlier and window_end <= max(earlier) - dt.timedelta(hours=2):
            continue
        key = (window_start, window_end, city)
        counts[key] = counts.get(key, 0) + 1
    expected = [(*k, n) for k, n in counts.items()]
    assert as_multiset(job.counts().collect()) == as_multiset(expected)

    # The stated rule, over all earlier micro-batches, drops records 3, 5 and 8.
    accepted = feed_source.accepted_records(feed_source.classify_records(feed)).withColumn(
        "batch_start", arrival_interval("arrival_time"))
    late = {r["record_offset"] for r in event_time.late_records(event_time.with_lateness(accepted)).collect()}
    assert late == {3, 5, 8}
