"""Queries without reference SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tables import tables_root
from shoplens.plans import changes, logs, reports


def raw_logs(folder: str):
    t = pq.read_table(os.path.join(tables_root(), folder, "app_logs.parquet")).to_pylist()
    return {r["recv_id"]: r for r in t}


def parse_object(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def millis(ts: dt.datetime) -> int:
    return int(ts.timestamp() * 1000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_ingest_and_archive_match_python(spark, folder):
    expected, archive = {}, {}
    for rid, r in raw_logs(folder).items():
        obj = parse_object(r["body"])
        if obj is None:
            continue
        stamped = dict(obj, tm=millis(r["received_at"]))
        day = r["received_at"].astimezone(dt.timezone.utc).date()
        archive[rid] = (day, stamped)
        if obj.get("mid") not in (None, ""):
            topic = "startup" if obj.get("type") == "startup" else "event"
            expected[rid] = (topic, stamped, day)
    got = {r.recv_id: (r.topic, json.loads(r.value), r.log_date) for r in logs.log_ingest(spark, os.path.join(tables_root(), folder)).collect()}
    assert got == expected
    lines = {r.recv_id: (r.log_date, json.loads(r.line)) for r in logs.log_archive(spark, os.path.join(tables_root(), folder)).collect()}
    assert lines == archive


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_devices_within_five_percent(spark, folder):
    root = os.path.join(tables_root(), folder)
    exact = {r.log_date: r.devices for r in logs.dau_dedup_metrics(spark, root).collect()}
    approx = {r.log_date: r.approx_devices for r in logs.dau_approx_by_day(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_user_updates_reach_the_user_table(spark):
    root = os.path.join(tables_root(), "odd")
    rows = pq.read_table(os.path.join(root, "db_changes.parquet")).to_pylist()
    entries = {r["change_id"]: r for r in rows}
    latest = {}
    for cid, r in entries.items():
        if (r["database_name"], r["entry_type"], r["table_name"]) != ("mall", "ROWDATA", "user_info"):
            continue
        if r["event_type"] not in ("INSERT", "UPDATE"):
            continue
        for i, img in enumerate(r["after_images"] or []):
            obj = parse_object(img)
            if obj is None or obj.get("id") in (None, ""):
                continue
            key = (r["exec_ts"], cid, i)
            if obj["id"] not in latest or key > latest[obj["id"]][0]:
                latest[obj["id"]] = (key, obj)
    got = {r.id: r for r in changes.user_dimension_with_updates(spark, root).collect()}
    assert set(got) == set(latest)
    for uid, (_, obj) in latest.items():
        assert (got[uid].user_level, got[uid].gender, got[uid].login_name) == (
            obj.get("user_level"), obj.get("gender"), obj.get("login_name"))


def test_unknown_metric_is_an_error(spark):
    with pytest.raises(ValueError):
        reports.realtime_hour(spark, os.path.join(tables_root(), "sf0.001"), metric="DAU")


def test_served_responses_agree_with_the_single_queries(spark):
    from shoplens.plans import search, serving

    root = os.path.join(tables_root(), "sf0.01")
    served = {r.request_id: r for r in serving.serve_dashboard_requests(spark, root).collect()}
    totals = {r.request_id: r for r in reports.realtime_totals_all_requests(spark, root).collect()}
    for rid, t in totals.items():
        body = {x["id"]: x["value"] for x in json.loads(served[rid].response)}
        assert body["dau"] == t.dau and body["new_mid"] == t.new_mid
        assert (body["order_amount"] is None) == (t.order_amount is None)
    hits = {r.request_id: r.total for r in search.search_request_hit_counts(spark, root).collect()}
    for rid, total in hits.items():
        assert json.loads(served[rid].response)["total"] == total
    hours = {}
    for r in reports.realtime_hour_all_requests(spark, root).collect():
        hours.setdefault(r.request_id, {})[r.hour] = (r.today, r.yesterday)
    for rid, series in hours.items():
        body = json.loads(served[rid].response)
        assert {h: (body["today"][h], body["yesterday"][h]) for h in series} == series
    assert {r.status for r in served.values()} <= {"ok", "bad_date", "unknown_metric", "retired", "unknown_endpoint"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoding_topic_messages_equals_typed_logs(spark, folder):
    from collections import Counter

    from compare import spark_rows
    from shoplens.operators.decode import decode_events, decode_startups

    root = os.path.join(tables_root(), folder)
    routed = logs.log_ingest(spark, root)
    assert Counter(spark_rows(decode_startups(routed))) == Counter(spark_rows(logs.typed_startup_logs(spark, root)))
    assert Counter(spark_rows(decode_events(routed))) == Counter(spark_rows(logs.typed_event_logs(spark, root)))


def test_seen_devices_are_excluded_before_dedup(spark):
    from shoplens.operators import activity

    root = os.path.join(tables_root(), "sf0.001")
    startups = logs.startup_logs(spark, root)
    seen = logs.daily_active_devices(spark, root).where("log_date < DATE '2026-03-05'")
    rest = activity.exclude_seen(startups, seen)
    assert rest.join(seen, ["log_date", "mid"]).count() == 0
    assert rest.count() + startups.join(seen.select("log_date", "mid"), ["log_date", "mid"]).count() == startups.count()
