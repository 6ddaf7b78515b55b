"""The keyed upsert: later interval wins, earlier rows stay, replays change nothing."""

from __future__ import annotations

import datetime as dt

from crashlens.operators.upsert import upsert_latest

T = dt.datetime


def test_later_interval_wins_and_earlier_rows_stay(spark):
    existing = spark.createDataFrame(
        [(T(2021, 1, 1), None, "Old", 5), (T(2021, 1, 2), T(2021, 1, 2, 1), "Kept", None)],
        "start_date timestamp, end_date timestamp, city string, n long")
    rows = spark.createDataFrame(
        [(T(2021, 3, 1, 0, 0, 30), T(2021, 1, 1), T(2021, 1, 1, 2), "Early", 1),
         (T(2021, 3, 1, 0, 1, 0), T(2021, 1, 1), T(2021, 1, 1, 3), "Late", 2),
         (T(2021, 3, 1, 0, 1, 30), T(2021, 1, 3), None, None, 3)],
        "batch_start timestamp, start_date timestamp, end_date timestamp, city string, n long")
    cols = ["start_date", "end_date", "city", "n"]
    got = {tuple(r) for r in upsert_latest(existing, rows, cols).collect()}
    assert got == {
        (T(2021, 1, 1), T(2021, 1, 1, 3), "Late", 2),
        (T(2021, 1, 2), T(2021, 1, 2, 1), "Kept", None),
        (T(2021, 1, 3), None, None, 3),
    }
    replayed = upsert_latest(existing, rows.unionByName(rows), cols)
    assert {tuple(r) for r in replayed.collect()} == got
