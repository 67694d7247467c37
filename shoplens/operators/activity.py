"""Daily active devices and the figures read from them.

The daily-active table holds one row per (UTC day, device): the device's
first startup log that day, by smallest ``tm`` and then smallest ``recv_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas


def day_literal(day) -> str:
    """A date parameter as a SQL DATE literal (validated here, not in SQL)."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return f"DATE '{d.isoformat()}'"


def first_per_device(startups: DataFrame, extra: tuple[str, ...] = ("recv_id",)) -> DataFrame:
    """One row per (log_date, mid): the first startup log by (tm, recv_id).

    A grouped ``min_by`` is combined map-side, so a busy device is reduced
    before the shuffle instead of gathering all its logs in one task.
    """
    cols = list(schemas.DAU_COLUMNS) + [c for c in extra if c not in schemas.DAU_COLUMNS]
    payload = ", ".join(f"'{c}', {c}" for c in cols)
    return (
        startups.groupBy("log_date", "mid")
        .agg(F.expr(f"min_by(named_struct({payload}), named_struct('tm', tm, 'recv_id', recv_id)) AS _row"))
        .select("_row.*")
    )


def exclude_seen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Drops startup logs whose (log_date, mid) is already in the daily-active table."""
    return startups.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def dau_total(dau: DataFrame, day) -> DataFrame:
    """Number of active devices on ``day`` (0 when none)."""
    return dau.where(f"log_date = {day_literal(day)}").selectExpr("count(1) AS dau")


def dau_hourly(dau: DataFrame, day) -> DataFrame:
    """Active devices of ``day`` by the hour each was first seen; empty hours absent."""
    return dau.where(f"log_date = {day_literal(day)}").groupBy("log_hour").agg(F.expr("count(1) AS devices"))


def new_devices(dau: DataFrame, day) -> DataFrame:
    """Devices whose first active day is ``day``.

    Devices active on ``day`` minus those active on any earlier day; the
    date filters prune a stored, date-partitioned table to the days needed.
    """
    d = day_literal(day)
    today = dau.where(f"log_date = {d}").select("mid")
    earlier = dau.where(f"log_date < {d}").select("mid")
    return today.join(earlier, "mid", "left_anti").selectExpr("count(1) AS new_mid")


def dedup_metrics(startups: DataFrame) -> DataFrame:
    """Per day: startup logs (one per request) and the distinct devices among them."""
    return startups.groupBy("log_date").agg(
        F.expr("count(DISTINCT recv_id) AS startup_logs"), F.expr("count(DISTINCT mid) AS devices")
    )


def approx_devices_by_day(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: a HyperLogLog++ estimate of distinct devices (relative std. error ``rsd``).

    The sketches merge map-side, so the estimate costs one small shuffle no
    matter how many logs a device sends.
    """
    return startups.groupBy("log_date").agg(
        F.expr(f"CAST(approx_count_distinct(mid, {rsd}) AS DOUBLE) AS approx_devices")
    )


def device_sketches(startups: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per day: a small summary of its devices that can be merged with others.

    ``2 ** log2_size`` bytes a day keep estimates within about 1% (standard
    error). Devices summarised twice, in one batch or in two, count once.
    """
    return startups.groupBy("log_date").agg(F.expr(f"hll_sketch_agg(mid, {log2_size}) AS devices"))


def devices_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct devices of every run of days, estimated from stored summaries.

    ``sketches`` may hold several summaries of a day, one for each batch. Each
    day's merged summary goes to the periods that can hold it, and every
    period is the one that ends a day earlier, merged with one more day.
    """
    days = sketches.groupBy("log_date").agg(F.expr("hll_union_agg(devices) AS devices"))
    dates = sketches.selectExpr("collect_set(log_date) AS dates").select("dates").scalar()
    spread = days.withColumn("_dates", dates).selectExpr(
        "explode(filter(_dates, d -> d <= log_date)) AS from_date", "log_date AS to_date", "devices"
    )
    period = "(PARTITION BY from_date ORDER BY to_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    merged = spread.selectExpr("from_date", "to_date", f"hll_union_agg(devices) OVER {period} AS devices")
    return merged.selectExpr("from_date", "to_date", "CAST(hll_sketch_estimate(devices) AS DOUBLE) AS approx_devices")


def daily_counts(dau: DataFrame) -> DataFrame:
    """Per day with activity: ``dau`` (devices) and ``new_mid`` (devices first seen that day)."""
    firsts = dau.groupBy("mid").agg(F.expr("min(log_date) AS day"))
    new = firsts.groupBy("day").agg(F.expr("count(1) AS new_mid"))
    active = dau.groupBy(F.expr("log_date AS day")).agg(F.expr("count(1) AS dau"))
    return active.join(new, "day", "left").selectExpr("day", "dau", "CAST(coalesce(new_mid, 0) AS BIGINT) AS new_mid")


def retention(dau: DataFrame) -> DataFrame:
    """Per first active day and each later day with activity: the new devices and how many of them are back.

    Only the first step touches every device; after it there is one row per
    pair of days. Days on which none came back appear with 0.
    """
    first = "min(log_date) OVER (PARTITION BY mid) AS first_date"
    pairs = dau.selectExpr("log_date", first).groupBy("first_date", "log_date").agg(F.expr("count(1) AS returned"))
    cohorts = pairs.where("first_date = log_date").selectExpr("first_date", "returned AS devices")
    days = pairs.selectExpr("collect_set(log_date) AS days").select("days").scalar()
    grid = cohorts.withColumn("_days", days).selectExpr(
        "first_date", "devices", "explode(filter(_days, d -> d >= first_date)) AS log_date"
    )
    return grid.join(pairs, ["first_date", "log_date"], "left").selectExpr(
        "first_date",
        "log_date",
        "datediff(log_date, first_date) AS day_no",
        "devices",
        "coalesce(returned, 0L) AS returned",
        "coalesce(returned, 0L) / devices AS rate",
    )


def batch_figures(startups: DataFrame, dau: DataFrame) -> DataFrame:
    """Per day and hour: startup logs, those of devices not stored in an earlier hour, and the devices added.

    ``dau`` is the daily-active table after all batches: it keeps the hour in
    which each device was stored, so a log was unseen exactly in that hour.
    """
    stored = dau.selectExpr("log_date", "mid", "log_hour AS _stored")
    return (
        startups.groupBy("log_date", "log_hour", "mid")
        .agg(F.expr("count(1) AS _logs"))
        .join(stored, ["log_date", "mid"])
        .groupBy("log_date", "log_hour")
        .agg(
            F.expr("sum(_logs) AS logs_read"),
            F.expr("sum(if(_stored = log_hour, _logs, 0L)) AS logs_unseen"),
            F.expr("count_if(_stored = log_hour) AS devices_added"),
        )
    )


def first_seen(dau: DataFrame) -> DataFrame:
    """Each device's first active UTC day and the ``tm`` of its first startup that day.

    Kept as its own keyed table (smallest day wins), it answers "new devices
    on day D" from one partition instead of every earlier day.
    """
    return dau.groupBy("mid").agg(
        F.expr("min_by(named_struct('first_day', log_date, 'first_tm', tm), named_struct('d', log_date, 't', tm)) AS f")
    ).selectExpr("mid", "f.first_day AS first_day", "f.first_tm AS first_tm")
