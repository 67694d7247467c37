"""Alert queries over the app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import alerts
from shoplens.plans import logs


def _events(spark: SparkSession, root: str) -> DataFrame:
    # Request copies are collapsed inside the profile aggregates, so no dedup shuffle is needed.
    return logs.event_logs(spark, root, dedup=False)


def device_window_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every device in every five-minute sliding window: coupon accounts and items, actions, clicks."""
    return alerts.block_window_profiles(_events(spark, root))


def alert_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Device windows where three or more accounts claimed coupons and nobody viewed a product.

    Only blocks of time holding enough coupon accounts are cut into windows
    (see :func:`shoplens.operators.alerts.block_window_profiles`).
    """
    profiles = alerts.block_window_profiles(_events(spark, root), min_accounts=alerts.MIN_ACCOUNTS)
    return alerts.alert_candidates(profiles)


def coupon_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Coupon-abuse alerts, at most one per device per minute."""
    return alerts.throttle_alerts(alert_candidates(spark, root))


def coupon_abuse_rings(spark: SparkSession, root: str) -> DataFrame:
    """Accounts named in coupon-abuse alerts, grouped into rings that share alerting devices."""
    return alerts.abuse_rings(coupon_alerts(spark, root))


def alert_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: coupon-abuse alerts, alerting devices and accounts named in them."""
    return alerts.daily_alert_summary(coupon_alerts(spark, root))
