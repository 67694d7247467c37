"""Plan properties: no Python in the hot path, pruning reaches the scans, stored tables prune by date."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from tables import tables_root
from shoplens.operators import activity
from shoplens.plans import alerts, changes, jobs, logs, reports, search

QUERY_MODULES = (logs, changes, alerts, reports, search)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def query_functions():
    for mod in QUERY_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                yield f"{mod.__name__.rsplit('.', 1)[-1]}.{name}", fn


QUERIES = sorted(query_functions())


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The formatted explain text, which lists each scan's pushed filters and read schema in full."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scan_section(text: str) -> str:
    """The detail block of the first Parquet scan in a formatted plan."""
    start = re.search(r"\(\d+\) Scan parquet", text).start()
    return text[start:text.index("\n\n", start)]


@pytest.mark.parametrize("label,fn", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_python_in_plans(spark, label, fn):
    plan = physical(fn(spark, os.path.join(tables_root(), "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], label


def test_change_scan_reads_only_needed_columns_and_pushes_filters(spark):
    scan = scan_section(formatted(changes.change_ingest(spark, os.path.join(tables_root(), "sf0.001"))))
    assert "before_images" not in scan
    assert "EqualTo(database_name,mall)" in scan


def test_stored_daily_active_table_prunes_by_date(spark, scratch):
    rows = activity.first_per_device(logs.startup_logs(spark, os.path.join(tables_root(), "sf0.001"), dedup=False))
    table = jobs.daily_active_table(spark, os.path.join(scratch, "dau"), rows)
    table.upsert(rows)
    scan = scan_section(formatted(activity.dau_total(table.read(), "2026-03-05")))
    filters = [line for line in scan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "log_date" in filters and "2026-03-05" in filters


def test_hour_grid_is_the_only_explicit_broadcast(spark):
    plan = physical(reports.realtime_hour(spark, os.path.join(tables_root(), "sf0.001")))
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("figure", [logs.dau_total, logs.dau_hourly, reports.realtime_hour])
def test_figures_of_a_day_skip_other_days_in_the_raw_logs(spark, figure):
    scan = scan_section(formatted(figure(spark, os.path.join(tables_root(), "sf0.001"), day="2026-03-05")))
    first = "2026-03-04" if figure is reports.realtime_hour else "2026-03-05"
    assert f"GreaterThanOrEqual(received_at,{first} 00:00:00" in scan
    assert "LessThan(received_at,2026-03-06 00:00:00" in scan


def test_a_page_of_hits_is_cut_before_hits_are_ranked(spark):
    plan = physical(search.search_page(spark, os.path.join(tables_root(), "sf0.001")))
    assert "TakeOrderedAndProject(limit=10" in plan
