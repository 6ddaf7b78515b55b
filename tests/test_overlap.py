"""Overlapping and secondary accidents against brute force, in corners that real data seldom reaches."""

from __future__ import annotations

import datetime as dt
import math
import random

from crashlens.operators import overlap

NOON = dt.datetime(2020, 6, 1, 12)


def _apart(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(chord, 1)))


def test_secondary_accidents_everywhere_on_earth(spark):
    """Clusters at the date line, the poles, the equator and on cell borders miss no pair."""
    draw = random.Random(4)
    centres = [(0.0, 180.0), (0.0, -180.0), (89.99, 10.0), (-89.98, -170.0), (90.0, 0.0), (34.0, -118.0), (71.3, 179.99), (0.0, 0.0)]
    rows = []
    for n in range(400):
        lat, lng = draw.choice(centres)
        lat = max(-90.0, min(90.0, lat + draw.uniform(-0.04, 0.04)))
        lng = (lng + draw.uniform(-0.05, 0.05) / max(math.cos(math.radians(lat)), 1e-3) + 180) % 360 - 180
        rows.append((f"T-{n}", NOON + dt.timedelta(seconds=draw.randrange(0, 5 * 3600, 600)), lat, lng))
    rows += [("edge", NOON, 0.0, 180.0), ("edge-2", NOON + dt.timedelta(hours=2), 0.0, -180.0)]
    found = overlap.secondary(spark.createDataFrame(rows, "id string, start_time timestamp, start_lat double, start_lng double")).collect()
    expected = {}
    for b in rows:
        primary = [a for a in rows if a[0] != b[0] and 0 < (b[1] - a[1]).total_seconds() <= 7200 and _apart(a[2:], b[2:]) <= overlap.NEARBY_KM]
        if primary:
            last = max(a[1] for a in primary)
            expected[b[0]] = (len(primary), min(a[0] for a in primary if a[1] == last))
    assert {r.id: (r.n_primary, r.primary_id) for r in found} == expected
    assert len(expected) > 100


def test_pairs_are_counted_where_they_meet(spark):
    """A crowded place has many more pairs than accidents; none of them is moved after the join."""
    rows = spark.range(100).selectExpr("string(id) AS id", "timestamp_seconds(id) AS start_time", "34.0D AS start_lat", "-118.0D AS start_lng")
    found = overlap.secondary(rows)
    above_join, join, _ = found._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")
    assert join and "Exchange" not in above_join
    assert {(int(r.id), r.n_primary, int(r.primary_id)) for r in found.collect()} == {(n, n, n - 1) for n in range(1, 100)}


def test_peak_open_over_several_days(spark):
    """Accidents left open by earlier days count; one that ends as another starts does not overlap it."""
    def at(hours: float) -> dt.datetime:
        return NOON + dt.timedelta(hours=hours)

    rows = [("a", None, "X", at(0), at(100)), ("a", None, "X", at(0), at(100)), ("b", None, "X", at(30), at(60)), ("c", None, "X", at(50), at(55)),
            ("d", None, "X", at(70), at(80)), ("e", "CA", None, at(0), at(1)), ("f", "CA", None, at(1), at(2)), ("g", "CA", "Y", at(1), at(1))]
    found = overlap.peak_open(spark.createDataFrame(rows, "id string, state string, city string, start_time timestamp, end_time timestamp"))
    assert {tuple(r) for r in found.collect()} == {(None, "X", 3, at(50)), ("CA", None, 1, at(0))}
