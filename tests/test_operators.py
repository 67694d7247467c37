"""Operators on small hand-built inputs: windows, join bounds, enrichment, upserts, paging, ranking."""

from __future__ import annotations

from pyspark.sql import functions as F
import pytest
import datetime as dt
import random

from pyspark.sql import Row

from shoplens import schemas
from shoplens.operators import ingest, ranking, sales, search
from shoplens.sources import KeyedTable

T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC in epoch ms, a whole minute
EVENT_SCHEMA = "mid string, uid string, evid string, itemid string, tm bigint, recv_id bigint"


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def claims(extra=()):
    base = [("d1", f"u{i}", "coupon", str(i), T0 + s * 1000, i) for i, s in enumerate((10, 20, 30), start=1)]
    return base + list(extra)


def order(spark, ts):
    return spark.createDataFrame(
        [Row(id="o1", order_status="1001", create_time="2026-03-05 10:00:00", user_id="u1",
             create_date=dt.date(2026, 3, 5), exec_ts=ts)]
    )


def lines(spark, rows):
    return spark.createDataFrame(rows, "id string, order_id string, sku_id string, sku_name string, "
                                       "order_price decimal(18,2), arrival_ts timestamp")


def test_join_bound_is_one_hour_inclusive_either_way(spark):
    t = dt.datetime(2026, 3, 5, 2, 0, 0)
    ls = lines(spark, [
        ("l1", "o1", "s", "x", None, t - dt.timedelta(minutes=30)),
        ("l2", "o1", "s", "x", None, t + dt.timedelta(seconds=3600)),
        ("l3", "o1", "s", "x", None, t + dt.timedelta(seconds=3601)),
        ("l4", "o1", "s", "x", None, t - dt.timedelta(seconds=3601)),
        ("l5", "o9", "s", "x", None, t),
    ])
    got = sorted(r.l_id for r in sales.join_orders(order(spark, t), ls).collect())
    assert got == ["l1", "l2"]
    why = {r.order_detail_id: (r.reason, r.gap_seconds) for r in sales.unjoined_lines(order(spark, t), ls).collect()}
    assert why == {"l3": ("too_late", 3601), "l4": ("too_early", -3601), "l5": ("no_order", None)}


def test_unknown_user_keeps_row_with_age_zero(spark):
    t = dt.datetime(2026, 3, 5, 2, 0, 0)
    ls = lines(spark, [("l1", "o1", "s", "x", None, t)])
    users = spark.createDataFrame([], "id string, login_name string, user_level string, birthday date, gender string")
    row = sales.sale_details(order(spark, t), ls, users).collect()[0]
    assert (row.user_gender, row.user_level, row.user_age) == (None, None, 0)
    known = spark.createDataFrame([("u1", "n", "2", None, "F")], users.schema)
    row = sales.sale_details(order(spark, t), ls, known).collect()[0]
    assert (row.user_gender, row.user_level, row.user_age) == ("F", "2", None)


def test_upsert_keeps_newest_version_and_replay_changes_nothing(spark, scratch):
    schema = "id string, v string, exec_ts timestamp, change_id bigint, row_index int, bucket int"
    t = dt.datetime(2026, 3, 5)
    first = spark.createDataFrame([("a", "old", t, 1, 0, 0), ("b", "only", t, 2, 0, 1)], schema)
    second = spark.createDataFrame([("a", "new", t + dt.timedelta(seconds=1), 3, 0, 0), ("a", "stale", t, 0, 0, 0)], schema)
    table = KeyedTable(spark, f"{scratch}/t", first.schema, ["id"], "bucket", ["exec_ts", "change_id", "row_index"])
    for batch in (first, second, second, first):
        table.upsert(batch)
    assert sorted((r.id, r.v) for r in table.read().collect()) == [("a", "new"), ("b", "only")]


def test_first_seen_rule_keeps_earliest(spark, scratch):
    schema = "log_date date, mid string, tm bigint, recv_id bigint"
    d = dt.date(2026, 3, 5)
    table = KeyedTable(spark, f"{scratch}/dau", spark.createDataFrame([], schema).schema, ["log_date", "mid"], "log_date",
                       ["tm", "recv_id"], rule="min")
    table.upsert(spark.createDataFrame([(d, "m", 20, 5)], schema))
    table.upsert(spark.createDataFrame([(d, "m", 10, 9), (d, "m", 10, 7)], schema))
    table.upsert(spark.createDataFrame([(d, "m", 20, 5)], schema))
    assert [(r.tm, r.recv_id) for r in table.read().collect()] == [(10, 7)]


def test_pages_do_not_overlap(spark):
    scored = spark.createDataFrame([(f"id{i:02d}", float(i % 5)) for i in range(25)], "order_detail_id string, score double")
    ranked = search.rank_hits(scored)
    pages = [sorted(r.order_detail_id for r in search.paginate(ranked, p, 10).collect()) for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 5, 0]
    assert len(set(sum(pages, []))) == 25
    assert search.paginate(ranked, 0, 10).count() == 0 and search.paginate(ranked, 1, 0).count() == 0


def test_distributed_rank_equals_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), rng.random(), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "g int, score double, k string")
    got = {(r.g, r.k): r.rank for r in ranking.rank_rows(df, ["score DESC", "k ASC"], ["g"], partitions=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_shares_with_no_hits_are_zero(spark):
    empty = spark.createDataFrame([], "user_gender string, user_age int")
    assert {r.name: r.value for r in search.gender_shares(empty).collect()} == {"M": 0.0, "F": 0.0}
    assert {r.name: r.value for r in search.age_band_shares(empty).collect()} == {"20": 0.0, "20_30": 0.0, "30_": 0.0}
    only_m = spark.createDataFrame([("M", 25), ("M", 40)], "user_gender string, user_age int")
    assert {r.name: r.value for r in search.gender_shares(only_m).collect()} == {"M": 100.0, "F": 0.0}


def test_log_routing_and_rejects(spark):
    # Made-up request bodies covering each routing rule.
    rows = [
        (1, dt.datetime(2026, 3, 5, 1), '{"type":"startup","mid":"a"}'),
        (2, dt.datetime(2026, 3, 5, 1), '{"type":"Startup","mid":"a"}'),
        (3, dt.datetime(2026, 3, 5, 1), '{"type":" startup","mid":"a"}'),
        (4, dt.datetime(2026, 3, 5, 1), '{"mid":"a"}'),
        (5, dt.datetime(2026, 3, 5, 1), '{"type":"event","mid":""}'),
        (6, dt.datetime(2026, 3, 5, 1), '{}'),
        (7, dt.datetime(2026, 3, 5, 1), '{"type":"event","mid":"a'),
        (7, dt.datetime(2026, 3, 5, 1), '{"type":"event","mid":"a'),
        (8, dt.datetime(2026, 3, 5, 1), '{"type":"event","mid":null}'),
    ]
    logs = spark.createDataFrame(rows, schemas.APP_LOGS)
    assert {r.recv_id: r.topic for r in ingest.ingest_logs(logs).collect()} == {1: "startup", 2: "event", 3: "event", 4: "event"}
    assert {r.recv_id: r.reason for r in ingest.log_rejects(logs).collect()} == {
        5: "no_device", 6: "no_device", 7: "unparsable", 8: "no_device"}
    assert {r.recv_id for r in ingest.archive_lines(logs).collect()} == {1, 2, 3, 4, 5, 6, 8}


def test_change_routing_keeps_only_shop_inserts(spark):
    t = dt.datetime(2026, 3, 5)
    rows = [
        (1, "mall", "order_info", "ROWDATA", "INSERT", t, ['{"id":"1"}', '{"id":"2"}'], None),
        (1, "mall", "order_info", "ROWDATA", "INSERT", t, ['{"id":"1"}', '{"id":"2"}'], None),
        (2, "mall", "order_info", "ROWDATA", "UPDATE", t, ['{"id":"1"}'], ['{"id":"1"}']),
        (3, "mall", "order_info", "ROWDATA", "DELETE", t, [], ['{"id":"1"}']),
        (4, "mall", "payment_info", "ROWDATA", "INSERT", t, ['{"id":"9"}'], None),
        (5, "mall_report", "order_info", "ROWDATA", "INSERT", t, ['{"id":"1"}'], None),
        (6, "mall", None, "TRANSACTIONEND", None, t, [], None),
    ]
    msgs = ingest.change_messages(spark.createDataFrame(rows, schemas.DB_CHANGES))
    assert sorted((r.change_id, r.row_index, r.value) for r in msgs.collect()) == [(1, 0, '{"id":"1"}'), (1, 1, '{"id":"2"}')]


def test_landed_log_lines_carry_file_time(spark, scratch):
    path = f"{scratch}/landed"
    import os

    os.makedirs(path)
    # Made-up log lines landed as a text file.
    with open(f"{path}/part-0.json", "w") as f:
        f.write('{"type":"startup","mid":"a"}\n{"mid":"b"}\n')
    from shoplens.sources import read_log_lines

    rows = read_log_lines(spark, path).collect()
    assert sorted(r.body for r in rows) == ['{"mid":"b"}', '{"type":"startup","mid":"a"}']
    assert all(r.received_at is not None for r in rows)


def test_archive_rewrite_adds_no_second_copy(spark, scratch):
    import os

    from tables import tables_root
    from shoplens.plans import logs as log_plans
    from shoplens.sources.archive import archive_logs, read_archive

    lines = log_plans.log_archive(spark, os.path.join(tables_root(), "sf0.001"))
    path = f"{scratch}/archive"
    archive_logs(lines, path, 1)
    first = sorted(map(tuple, read_archive(spark, path).collect()))
    archive_logs(lines, path, 1)
    again = sorted(map(tuple, read_archive(spark, path).collect()))
    assert first == again and len(first) == lines.count()
    twins = spark.createDataFrame([("{}", dt.date(2026, 3, 2)), ("{}", dt.date(2026, 3, 2))], "line string, log_date date")
    archive_logs(twins, path, 2)  # two requests may have equal bodies
    assert read_archive(spark, path).count() == len(first) + 2
    days = {d.name for d in os.scandir(path) if d.is_dir()}
    assert days == {f"log_date={r.log_date}" for r in lines.select("log_date").distinct().collect()}


def test_incoming_rule_replaces_stored_documents(spark, scratch):
    schema = "alert_id string, ts bigint, alert_date date, uids array<string>"
    d = dt.date(2026, 3, 5)
    a = spark.createDataFrame([("x_1", 100, d, ["u1"]), ("y_1", 100, d, ["u2"])], schema)
    b = spark.createDataFrame([("x_1", 50, d, ["u9", "u8"])], schema)
    index = KeyedTable(spark, f"{scratch}/alerts", a.schema, ["alert_id"], "alert_date", ["ts"], rule="incoming")
    for batch in (a, b, b):
        index.upsert(batch)
    assert sorted((r.alert_id, r.ts, r.uids) for r in index.read().collect()) == [
        ("x_1", 50, ["u9", "u8"]), ("y_1", 100, ["u2"])]


def test_a_key_whose_partition_value_changes_has_one_row(spark, scratch):
    schema = "id string, dt date, exec_ts int, change_id int, row_index int"
    first, moved = dt.date(2026, 3, 2), dt.date(2026, 3, 5)
    old = spark.createDataFrame([("1", first, 1, 1, 0), ("2", first, 1, 2, 0)], schema)
    new = spark.createDataFrame([("1", moved, 2, 3, 0)], schema)
    table = KeyedTable(spark, f"{scratch}/t", old.schema, ["id"], "dt", ["exec_ts", "change_id", "row_index"])
    for batch in (old, new, old):
        table.upsert(batch)
    want = [("1", moved), ("2", first)]
    assert sorted((r.id, r.dt) for r in table.read().collect()) == want
    assert sorted((r.id, r.dt) for r in table.compact(f"{scratch}/compact").read().collect()) == want


def test_a_write_that_stops_midway_loses_no_stored_row(spark, scratch):
    schema = "id int, part int, v int"
    table = KeyedTable(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema, ["id"], "part", ["v"])
    table.upsert(spark.createDataFrame([(1, 0, 1), (2, 0, 1)], schema))
    batch = spark.createDataFrame([(1, 0, 2), (3, 0, 2)], schema)
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(batch.withColumn("v", F.expr("if(id = 3, int(raise_error('made to fail')), v)")))
    assert sorted(map(tuple, table.read().collect())) == [(1, 0, 1), (2, 0, 1)]
    table.upsert(batch)
    assert sorted(map(tuple, table.read().collect())) == [(1, 0, 2), (2, 0, 1), (3, 0, 2)]
