"""Users as they were, and stored tables that stay small, on rows made up here."""

from __future__ import annotations

import datetime as dt
import os
import random

from shoplens.plans import jobs
from shoplens.sources import KeyedTable

USERS = "id string, gender string, exec_ts timestamp, change_id long, row_index int"
START = dt.datetime(2026, 3, 5)


def test_history_ends_each_version_where_the_next_begins(spark, scratch):
    draw = random.Random(3)
    rows = [(draw.choice("aaab"), str(i), START + dt.timedelta(hours=draw.randrange(90)), i // 2, i % 2) for i in range(80)]
    want = {}
    for row in rows:
        later = [r[2:] for r in rows if r[0] == row[0] and r[2:] > row[2:]]
        want[row] = min(later)[0] if later else None
    draw.shuffle(rows)
    batches = [rows[:30], rows[20:60], rows[50:], rows[:10]]
    frames = [spark.createDataFrame(batch, USERS) for batch in batches]
    shape = jobs.with_user_bucket(jobs.sales.user_history(frames[0]))
    table = jobs.user_history_table(spark, os.path.join(scratch, "history"), shape)
    for frame in frames:
        jobs.add_user_versions(table, frame)
    got = {(r.id, r.gender, r.exec_ts, r.change_id, r.row_index): r.valid_to for r in table.read().collect()}
    assert got == want


def test_compaction_leaves_one_version_in_few_files_and_takes_later_upserts(spark, scratch):
    schema = spark.createDataFrame([], "id long, day date, note string").schema
    for rule in ("incoming", "max"):
        table = KeyedTable(spark, os.path.join(scratch, rule), schema, ["id"], "day", ["note"], rule=rule)
        for i in range(12):
            table.upsert(spark.createDataFrame([(n, START.date(), f"{i:02d}") for n in range(i, i + 5)], schema))
        before = sorted(map(tuple, table.read().collect()))
        small = jobs.compact_tables({"notes": table}, os.path.join(scratch, f"{rule}-compact"))["notes"]
        figures = {name: jobs.stored_files({name: t}).first() for name, t in (("large", table), ("small", small))}
        assert tuple(figures["small"])[1:] == (START.date(), 16, 1)
        assert figures["large"].stored_rows == 60 and figures["large"].files >= 12
        assert sorted(map(tuple, small.read().collect())) == before
        small.upsert(spark.createDataFrame([(3, START.date(), "99"), (77, START.date(), "0")], schema))
        after = {r.id: r.note for r in small.read().collect()}
        assert after == {**{r[0]: r[2] for r in before}, 3: "99", 77: "0"}
    nothing = KeyedTable(spark, os.path.join(scratch, "nothing"), schema, ["id"], "day")
    assert nothing.files().count() == 0
