"""Queries over the app logs: ingest, typed logs, daily active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.operators import activity, ingest, sessions
from shoplens.operators.decode import typed_logs
from shoplens.sources import read_app_logs, table_path

DEFAULT_DAY = "2026-03-05"


def _logs(spark: SparkSession, root: str, day=None, days: int = 1) -> DataFrame:
    """Received logs: all, or those of the ``days`` UTC days that end with ``day``, a range that the scan can skip by."""
    found = read_app_logs(spark, table_path(root, "app_logs"))
    if day is None:
        return found
    start, end = (f"timestamp_seconds((unix_date({activity.day_literal(day)}) + {n}) * 86400L)" for n in (1 - days, 1))
    return found.where(f"received_at >= {start} AND received_at < {end}")


def _valid_logs(spark: SparkSession, root: str, topic: str, day=None, days: int = 1) -> DataFrame:
    c = ingest.classify_logs(_logs(spark, root, day, days))
    return c.where(f"{ingest.VALID_LOG} AND {ingest.LOG_TOPIC} = '{topic}'")


def startup_logs(spark: SparkSession, root: str, dedup: bool = True, day=None, days: int = 1) -> DataFrame:
    """Typed startup logs (with ``recv_id``), of all days or of the ``days`` that end with ``day``.

    ``dedup=False`` leaves request copies in.
    """
    t = typed_logs(_valid_logs(spark, root, ingest.STARTUP_TOPIC, day, days), schemas.STARTUP_FIELDS)
    return t.dropDuplicates(["recv_id"]) if dedup else t


def event_logs(spark: SparkSession, root: str, dedup: bool = True) -> DataFrame:
    """Typed event-topic logs (with ``recv_id``); ``dedup=False`` leaves request copies in."""
    t = typed_logs(_valid_logs(spark, root, ingest.EVENT_TOPIC), schemas.EVENT_FIELDS)
    return t.dropDuplicates(["recv_id"]) if dedup else t


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid logs stamped with their receive time and routed to the startup or event topic."""
    return ingest.ingest_logs(_logs(spark, root))


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose body is not a JSON object with a device id, with the reason."""
    return ingest.log_rejects(_logs(spark, root))


def log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON-object request, stamped, as an archive line with its UTC day."""
    return ingest.archive_lines(_logs(spark, root))


def typed_startup_logs(spark: SparkSession, root: str) -> DataFrame:
    """Startup-topic logs decoded into typed rows with UTC log date and hour."""
    return startup_logs(spark, root)


def typed_event_logs(spark: SparkSession, root: str) -> DataFrame:
    """Event-topic logs decoded into typed rows; page and item ids as strings."""
    return event_logs(spark, root)


def daily_active_devices(spark: SparkSession, root: str, day=None, days: int = 1) -> DataFrame:
    """One row per (UTC day, device): the device's first startup log that day; of all days or as :func:`startup_logs`."""
    # Copies of a request are identical, so the (tm, recv_id) minimum needs no prior dedup.
    return activity.first_per_device(startup_logs(spark, root, False, day, days)).select(*schemas.DAU_COLUMNS)


def dau_total(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices of one day."""
    return activity.dau_total(daily_active_devices(spark, root, day), day)


def dau_hourly(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices of one day by the hour each was first seen."""
    return activity.dau_hourly(daily_active_devices(spark, root, day), day)


def new_devices(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices whose first active day is the given day."""
    return activity.new_devices(daily_active_devices(spark, root), day)


def dau_dedup_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per day: startup logs before, and devices after, removing repeated devices."""
    return activity.dedup_metrics(startup_logs(spark, root, dedup=False))


def dau_approx_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: a cheap HyperLogLog estimate of distinct active devices (within 5%)."""
    return activity.approx_devices_by_day(startup_logs(spark, root, dedup=False))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Each day's new devices, and how many of them are active again on every later day."""
    return activity.retention(daily_active_devices(spark, root))


def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first active UTC day and the time of its first startup that day."""
    return activity.first_seen(daily_active_devices(spark, root))


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """App sessions of every device, cut at startups and at pauses of more than half an hour."""
    startups = startup_logs(spark, root, dedup=False).selectExpr(
        "recv_id", "mid", "tm", "true AS is_startup", "CAST(NULL AS STRING) AS evid", "CAST(NULL AS STRING) AS itemid"
    )
    events = event_logs(spark, root, dedup=False).selectExpr("recv_id", "mid", "tm", "false AS is_startup", "evid", "itemid")
    return sessions.device_sessions(startups.unionAll(events))
