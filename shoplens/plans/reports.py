"""Dashboard queries: totals and hourly series for a day, per-day summaries, request replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import strict_date
from shoplens.operators import activity, orders, reports
from shoplens.plans import changes, logs
from shoplens.sources import read_search_requests, table_path

DEFAULT_DAY = "2026-03-05"


def realtime_totals(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The totals request for a day: active devices, new devices and order amount."""
    dau = logs.daily_active_devices(spark, root)
    facts = changes.order_facts(spark, root)
    return reports.daily_totals(
        activity.dau_total(dau, day), activity.new_devices(dau, day), orders.order_amount_total(facts, day)
    )


def _series(spark: SparkSession, root: str, metric: str, day=None) -> DataFrame:
    """A metric by day and hour: of all days or, for devices, only of ``day`` and the day before."""
    if metric == "dau":
        dau = logs.daily_active_devices(spark, root, day, days=2)
        return dau.groupBy(F.expr("log_date AS day"), F.expr("log_hour AS hour")).agg(F.expr("count(1) AS value"))
    facts = changes.order_facts(spark, root)
    return facts.groupBy(F.expr("create_date AS day"), F.expr("create_hour AS hour")).agg(
        F.expr("sum(total_amount) AS value")
    )


def realtime_hour(spark: SparkSession, root: str, metric: str = "dau", day: str = DEFAULT_DAY) -> DataFrame:
    """The hourly request: one metric by hour for a day and the day before, every hour filled.

    ``metric`` is ``dau`` or ``order_amount``; anything else raises ValueError.
    """
    reports.check_metric(metric)
    return reports.hourly_comparison(_series(spark, root, metric, day), day)


def daily_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """For every day with data: active devices, new devices, orders and order amount."""
    counts = activity.daily_counts(logs.daily_active_devices(spark, root))
    return reports.activity_summary(counts, orders.daily_order_figures(changes.order_facts(spark, root)))


def _hourly_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    dau = logs.daily_active_devices(spark, root).groupBy(F.expr("log_date AS day"), F.expr("log_hour AS hour")).agg(
        F.expr("count(1) AS dau")
    )
    return dau, orders.hourly_order_amounts(changes.order_facts(spark, root))


def hourly_series_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Every day with data, each of its 24 hours: first-seen devices and order amount."""
    return reports.full_hourly_series(*_hourly_parts(spark, root))


def _requests(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    req = read_search_requests(spark, table_path(root, "search_requests"))
    return req.where(f"endpoint = '{endpoint}'").selectExpr("*", f"{strict_date('for_date')} AS day").where(
        "day IS NOT NULL"
    )


def realtime_totals_all_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged totals request with a valid date, answered: dau, new_mid, order_amount."""
    summary = daily_activity_summary(spark, root)
    req = _requests(spark, root, "realtime-total").select("request_id", "day")
    return req.join(summary, "day", "left").selectExpr(
        "request_id",
        "CAST(coalesce(dau, 0) AS BIGINT) AS dau",
        "CAST(coalesce(new_mid, 0) AS BIGINT) AS new_mid",
        "order_amount",
    )


def realtime_hour_all_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged hourly request with a known metric and a valid date: its 24-hour series."""
    series = hourly_series_all_days(spark, root)
    req = (
        _requests(spark, root, "realtime-hour")
        .where("metric IN ('dau', 'order_amount')")
        .selectExpr("request_id", "metric", "day", "explode(transform(sequence(0, 23), h -> lpad(CAST(h AS STRING), 2, '0'))) AS hour")
    )
    value = "CASE WHEN metric = 'dau' THEN CAST({p}dau AS DOUBLE) ELSE CAST({p}order_amount AS DOUBLE) END"
    t = series.selectExpr("day AS t_day", "hour AS t_hour", "dau AS t_dau", "order_amount AS t_order_amount")
    y = series.selectExpr("day AS y_day", "hour AS y_hour", "dau AS y_dau", "order_amount AS y_order_amount")
    joined = req.join(t, (req["day"] == t["t_day"]) & (req["hour"] == t["t_hour"]), "left").join(
        y, (F.date_sub(req["day"], 1) == y["y_day"]) & (req["hour"] == y["y_hour"]), "left"
    )
    return joined.selectExpr(
        "request_id",
        "hour",
        f"coalesce({value.format(p='t_')}, 0.0D) AS today",
        f"coalesce({value.format(p='y_')}, 0.0D) AS yesterday",
    )


def dashboard_activity_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's activity tiles for every hour: startups, devices so far, new ones, those active in the hour."""
    return reports.activity_tiles(logs.startup_logs(spark, root))
