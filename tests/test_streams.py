"""Streams equal their batch queries, in several micro-batches and across a stop and restart.

The input table is cut, in its row order, into files that land one by one;
half of them land before the first run, the rest before a restart from the
same checkpoint.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from tables import tables_root
from shoplens.operators import orders, sales
from shoplens.sources import read_db_changes, stream_db_changes
from shoplens.streaming import order_totals

DRAIN = {"availableNow": True}


def land(src: str, dest: str, parts: int) -> list[str]:
    """Cuts a Parquet table into ``parts`` files in row order; returns their paths (not yet landed)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(dest, f"_staged-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def release(staged: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for p in staged:
        target = os.path.join(inbox, os.path.basename(p).lstrip("_"))
        os.replace(p, target)
        now = time.time()
        os.utime(target, (now, now))
        time.sleep(0.01)


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def two_runs(spark, table: str, scratch: str, reader, start, folder: str = "sf0.01", latest_first: bool = False):
    staged = land(os.path.join(tables_root(), folder, f"{table}.parquet"), scratch, 6)
    if latest_first:
        staged.reverse()
    inbox = os.path.join(scratch, "inbox")
    release(staged[:3], inbox)
    run(start(reader(spark, inbox, 1)))
    release(staged[3:], inbox)
    run(start(reader(spark, inbox, 1)))


def keys(rows, idx):
    return Counter(tuple(r[i] for i in idx) for r in rows)


@pytest.mark.parametrize("latest_first", [False, True])
def test_order_totals_follow_every_change_in_any_order(spark, scratch, latest_first):
    out, ck = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    two_runs(spark, "db_changes", scratch, stream_db_changes,
             lambda src: order_totals.start_order_status_totals(src, out, ck, DRAIN), "odd", latest_first)
    feed = read_db_changes(spark, os.path.join(tables_root(), "odd", "db_changes.parquet"))
    rebuilt = orders.shop_orders(feed).where("create_date IS NOT NULL").selectExpr(
        "create_date", "create_hour", "coalesce(order_status, '') AS order_status", "total_amount"
    ).groupBy("create_date", "create_hour", "order_status").agg({"*": "count", "total_amount": "sum"})
    rebuilt = rebuilt.select("create_date", "create_hour", "order_status", "count(1)", "sum(total_amount)")
    got = spark_rows(order_totals.read_order_status_totals(spark, out))
    assert Counter(got) == Counter(spark_rows(rebuilt))
    assert len(got) > 100
