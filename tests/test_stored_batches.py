"""Tables kept batch by batch, and accounts grouped through shared devices, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os

from shoplens.operators import activity, orders
from shoplens.plans import jobs

VERSIONED = "id string, user_id string, create_time string, create_date date, exec_ts timestamp, change_id long, row_index int"


def order(number: int, user: str | None, time: str, change: int) -> tuple:
    day = dt.date.fromisoformat(time[:10])
    return f"o{number}", user, time, day, dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc), change, 0


def flags(table) -> dict:
    return {r.id: r.is_first_consumer for r in table.read().collect()}


def test_an_earlier_order_that_arrives_late_takes_the_flag(spark, scratch):
    first = spark.createDataFrame(
        [order(1, "a", "2026-03-05 10:00:00", 1), order(2, "a", "2026-03-06 10:00:00", 2), order(3, None, "2026-03-05 10:00:00", 3),
         order(4, "", "2026-03-05 10:00:00", 4), order(5, "b", "2026-03-05 10:00:00", 5)], VERSIONED)
    late = spark.createDataFrame([order(6, "a", "2026-03-04 10:00:00", 6), order(7, "b", "2026-03-05 10:00:00", 7)], VERSIONED)
    table = jobs.flagged_order_table(spark, os.path.join(scratch, "orders"), orders.first_purchases(first))
    jobs.store_first_purchases(table, first)
    assert flags(table) == {"o1": 1, "o2": 0, "o3": None, "o4": None, "o5": 1}
    for _ in range(2):
        jobs.store_first_purchases(table, late)
        assert flags(table) == {"o1": 0, "o2": 0, "o3": None, "o4": None, "o5": 1, "o6": 1, "o7": 0}


def test_an_order_that_changes_its_user_frees_the_flag(spark, scratch):
    first = spark.createDataFrame(
        [order(1, "a", "2026-03-05 10:00:00", 1), order(2, "a", "2026-03-06 10:00:00", 2)], VERSIONED)
    moved = spark.createDataFrame([order(1, "b", "2026-03-05 10:00:00", 3)], VERSIONED)
    table = jobs.flagged_order_table(spark, os.path.join(scratch, "orders"), orders.first_purchases(first))
    jobs.store_first_purchases(table, first)
    jobs.store_first_purchases(table, moved)
    assert flags(table) == {"o1": 1, "o2": 1}


def test_landed_lines_keep_their_ids_and_repeats(spark, scratch):
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)
    # Made-up log lines: one sent twice, one of another type, one without a device, one cut short.
    lines = ['{"type":"startup","mid":"m","tm":1772668800000}'] * 2 + [
        '{"type":"Startup","mid":"n","tm":"1772668800000"}', '{"type":"startup","mid":"","tm":1}', '{"mid":']
    with open(os.path.join(landed, "part.txt"), "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    runs = [sorted(map(tuple, jobs.run_landed_ingest(spark, landed, scratch).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert len({row[0] for row in runs[0]}) == 3
    day = dt.date(2026, 3, 5)
    assert sorted(row[1:] for row in runs[0]) == sorted(
        [("startup", lines[0], day), ("startup", lines[1], day), ("event", lines[2], day)])
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).select("line_id", "reason").distinct()
    assert sorted(r.reason for r in rejects.collect()) == ["no_device", "unparsable"]


def test_landed_files_are_stored_again_only_when_they_changed(spark, scratch):
    landed = os.path.join(scratch, "landed")
    os.makedirs(landed)

    def ingest(**files):
        for name, lines in files.items():
            with open(os.path.join(landed, f"{name}.txt"), "w", encoding="utf-8") as file:
                file.write("\n".join(lines))
        rows = jobs.run_landed_ingest(spark, landed, scratch).count()
        return rows, *(spark.read.parquet(os.path.join(scratch, t)).count() for t in ("topics", "rejects"))

    # Made-up log lines: one sent twice, one without a device.
    first = ['{"type":"startup","mid":"m","tm":1}'] * 2 + ['{"mid":"","tm":1}']
    assert ingest(a=first) == (2, 2, 1)
    assert ingest(a=first) == (2, 2, 1)
    assert ingest(b=first[1:]) == (3, 3, 2)
    assert ingest(b=[*first[1:], first[0]]) == (4, 5, 3)


def test_retention_lists_days_on_which_nobody_came_back(spark):
    days = [dt.date(2026, 3, d) for d in (2, 3, 5)]
    seen = [("a", days[0]), ("a", days[2]), ("b", days[0]), ("A", days[1])]
    got = activity.retention(spark.createDataFrame(seen, "mid string, log_date date"))
    assert sorted(map(tuple, got.collect())) == [
        (days[0], days[0], 0, 2, 2, 1.0), (days[0], days[1], 1, 2, 0, 0.0), (days[0], days[2], 3, 2, 1, 0.5),
        (days[1], days[1], 0, 1, 1, 1.0), (days[1], days[2], 2, 1, 0, 0.0),
    ]
