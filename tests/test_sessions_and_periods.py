"""Sessions across block borders, and device summaries that are added batch by batch, on rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import random

from shoplens.operators import activity, sessions
from shoplens.plans import jobs

LOGS = "recv_id long, mid string, tm long, is_startup boolean, evid string, itemid string"


def plain_sessions(rows: list[tuple], pause: int) -> list[tuple]:
    """The same sessions by one walk over the sorted logs."""
    found, last = [], None
    for recv_id, mid, tm, is_startup, evid, item in sorted(set(rows), key=lambda r: (r[1], r[2], r[0])):
        if last is None or last[1] != mid or is_startup or tm - last[3] > pause:
            last = [recv_id, mid, tm, tm, 0, set(), False]
            found.append(last)
        last[3] = tm
        last[4] += 1
        last[6] |= evid == "addCart"
        if evid == "clickItem" and item is not None:
            last[5].add(item)
    return sorted((r, m, s, e, n, len(items), added) for r, m, s, e, n, items, added in found)


def test_sessions_do_not_depend_on_the_length_of_blocks(spark):
    draw = random.Random(5)
    rows = [
        (i, draw.choice("aaaaaaAb"), draw.randrange(3000), draw.random() < 0.1,
         draw.choice([None, "addCart", "clickItem", "clickItem"]), draw.choice([None, "1", "2", "3"]))
        for i in range(600)
    ]
    rows += rows[:50]
    want = plain_sessions(rows, 8)
    for block in (1, 7, 100, 10_000):
        got = sessions.device_sessions(spark.createDataFrame(rows, LOGS), pause_ms=8, block_ms=block)
        assert sorted(map(tuple, got.collect())) == want
    assert sessions.device_sessions(spark.createDataFrame([], LOGS)).count() == 0


def test_periods_from_summaries_count_a_device_once(spark, scratch):
    path = os.path.join(scratch, "sketches")
    days = {dt.date(2026, 3, 2): range(0, 4000), dt.date(2026, 3, 3): range(3000, 6000), dt.date(2026, 3, 9): range(0, 10)}
    for half in (0, 1, 1):  # the second batch arrives twice
        rows = [(day, f"m{i}") for day, devices in days.items() for i in devices if i % 2 == half]
        jobs.add_device_sketches(spark.createDataFrame(rows, "log_date date, mid string"), path)
    got = activity.devices_by_period(spark.read.parquet(path)).collect()
    for row in got:
        exact = len({i for day, devices in days.items() if row.from_date <= day <= row.to_date for i in devices})
        assert abs(row.approx_devices / exact - 1) < 0.05
    assert len(got) == 6
