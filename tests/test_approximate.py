"""Approximate reports within their error bounds, and the report job against its single reports."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from crashlens.operators.approximate import approx_top_keys
from crashlens.operators.filters import within_period
from crashlens.plans import quality, reports


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def period_rows(spark, data_dir):
    rows = within_period(reports.typed_accidents(spark, data_dir)).where("city is not null")
    return rows.selectExpr("state", "city", "unix_timestamp(end_time) - unix_timestamp(start_time)").collect()


def test_top_cities_within_the_error(spark, data_dir):
    exact = defaultdict(int)
    for state, city, _ in period_rows(spark, data_dir):
        exact[state, city] += 1
    rows, tenth = sum(exact.values()), sorted(exact.values())[-10:][0]
    found = {(r.state, r.city): r.n_estimate for r in quality.approx_top_cities(spark, data_dir).collect()}
    assert len(found) == min(10, len(exact))
    assert all(abs(n - exact[key]) <= 0.001 * rows and exact[key] >= tenth - 0.002 * rows for key, n in found.items())
    assert {key for key, n in exact.items() if n > tenth + 0.002 * rows} <= set(found)


def test_top_keys_among_more_keys_than_the_sketch_tracks(spark):
    often = spark.range(30_000).selectExpr("concat('often ', id % 3) as a", "cast(null as string) as b")
    once = spark.range(60_000).selectExpr("concat('once ', id) as a", "'\"x\"' as b")
    found = approx_top_keys(often.union(once), ["a", "b"], limit=3, error=0.01).collect()
    assert {(r.a, r.b) for r in found} == {(f"often {i}", None) for i in range(3)}
    assert all(abs(r.n_estimate - 10_000) <= 900 for r in found)


def test_duration_quantiles_within_the_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for state, city, seconds in period_rows(spark, data_dir):
        durations[state, city].append(seconds)
    found = quality.approx_duration_quantiles(spark, data_dir).collect()
    assert {(r.state, r.city): r.n for r in found} == {key: len(group) for key, group in durations.items()}
    for r in found:
        group = sorted(durations[r.state, r.city])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            places = [i for i, x in enumerate(group, 1) if x == value]
            assert min(abs(i - math.ceil(q * len(group))) for i in places) <= math.ceil(0.01 * len(group))


def test_report_job_holds_the_single_reports(spark, small_dir):
    found = defaultdict(list)
    for r in reports.accident_reports(spark, small_dir).collect():
        found[r.report].append(json.loads(r.row))
    for name in ("top_cities", "city_poi_counts", "stop_vs_give_way_total", "distance_duration_stats", "street_weather_top"):
        single = [r.asDict() for r in getattr(reports, name)(spark, small_dir).collect()]
        assert sorted(map(str, found[name])) == sorted(map(str, single))


def test_reports_take_a_period_and_a_place(spark, small_dir):
    everything = reports.top_cities(spark, small_dir).collect()
    one_year = reports.top_cities(spark, small_dir, "2018-01-01 00:00:00", "2018-12-31 00:00:00").collect()
    assert sum(r.n for r in one_year) < sum(r.n for r in everything)
    city = everything[0].city
    assert {r.city for r in reports.city_poi_counts(spark, small_dir, city=city).collect()} == {city}
