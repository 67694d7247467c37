"""Batch jobs: compute a result, store it the way the live system keeps it, and read it back.

Each job takes ``(spark, root)`` like the queries, writes its tables under a
fresh folder of the session's checkpoint root (``spark.checkpoint.dir``) and
returns what it stored, read back. The stored forms are:

* topics - Parquet folders partitioned by ``topic``;
* the log archive - JSON text lines, one folder per UTC day;
* quarantines - Parquet tables of rejected input with the reason;
* keyed tables (daily-active, orders, users, alerts, sales) - see
  :class:`shoplens.sources.KeyedTable`: appended batches that read as one row
  per key.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators import activity, ingest, orders, sales
from shoplens.operators.decode import VERSION, decode_users, latest_by_key
from shoplens.plans import alerts as alert_plans
from shoplens.plans import changes, logs
from shoplens.session import ensure_checkpoint_dir, work_dir
from shoplens.sources import KeyedTable, read_app_logs, read_log_lines, table_path, write_topic_files
from shoplens.sources.archive import archive_logs
from shoplens.sources.keyed import hash_bucket

USER_BUCKETS = 16


# -- keyed tables ---------------------------------------------------------------
def daily_active_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Daily-active table keyed by (log_date, mid); the earliest (tm, recv_id) row wins."""
    return KeyedTable(spark, path, rows.schema, ["log_date", "mid"], "log_date", ["tm", "recv_id"], rule="min")


def order_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Order table keyed by id, partitioned by written date; the newest insert wins."""
    return KeyedTable(spark, path, rows.schema, ["id"], "create_date", ["exec_ts", "change_id", "row_index"], rule="max")


def user_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """User table keyed by id, partitioned by a hash bucket of the id; the newest row wins."""
    return KeyedTable(spark, path, rows.schema, ["id"], "bucket", ["exec_ts", "change_id", "row_index"], rule="max")


def user_history_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Every version of every user with the times between which it holds; a later write replaces, since it may end one."""
    return KeyedTable(spark, path, rows.schema, ["id", *VERSION], "bucket", rule="incoming")


def alert_index(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Alert index keyed by alert_id, partitioned by the alert's UTC day; an incoming alert replaces."""
    return KeyedTable(spark, path, rows.schema, ["alert_id"], "alert_date", ["ts"], rule="incoming")


def sale_index(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Sale index keyed by order_detail_id, partitioned by order date; an incoming row replaces."""
    return KeyedTable(spark, path, rows.schema, ["order_detail_id"], "dt", [], rule="incoming")


def message_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Messages of the change feed, one folder per topic; an entry read again counts once."""
    return KeyedTable(spark, path, rows.schema, ["change_id", "row_index"], "topic", ["exec_ts"], rule="min")


def hourly_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Decoded orders or order lines by commit ``hour`` (since 1970) in folders by commit ``day``; the newest insert wins.

    A batch adds files of its own few hours to a day's folder, so a read of some hours skips all other files.
    """
    return KeyedTable(spark, path, rows.schema, ["id", "hour"], "day", ["exec_ts", "change_id", "row_index"], rule="max")


def first_seen_table(spark: SparkSession, path: str) -> KeyedTable:
    """Each device's first active day and first startup; the earliest row wins, in whatever order batches come."""
    schema = T.StructType.fromDDL("mid STRING, first_date DATE, first_tm BIGINT")
    return KeyedTable(spark, path, schema, ["mid"], "first_date", ["first_date", "first_tm"], rule="min")


def flagged_order_table(spark: SparkSession, path: str, rows: DataFrame) -> KeyedTable:
    """Order table with first-purchase flags; a later write replaces, since it may correct a flag."""
    return KeyedTable(spark, path, rows.schema, ["id"], "create_date", VERSION, rule="incoming")


def landed_table(spark: SparkSession, path: str, rows: DataFrame, partition_by: str) -> KeyedTable:
    """Requests read from landed files, by line_id; reading the same files again adds none."""
    return KeyedTable(spark, path, rows.schema, ["line_id"], partition_by, rule="min")


def with_user_bucket(users: DataFrame) -> DataFrame:
    return users.withColumn("bucket", hash_bucket(["id"], USER_BUCKETS))


def with_alert_date(alert_rows: DataFrame) -> DataFrame:
    return alert_rows.selectExpr("*", "date_from_unix_date(CAST(floor(ts / 86400000) AS INT)) AS alert_date")


# -- app logs ---------------------------------------------------------------------
def run_log_ingest(app_logs: DataFrame, out: str) -> dict[str, str]:
    """Stamp, route, archive and quarantine received logs; returns the output folders.

    Bodies are parsed once: the classified, stamped requests are
    checkpointed and the three outputs are written from that copy.
    """
    ensure_checkpoint_dir(app_logs.sparkSession)
    split = ingest.split_logs(ingest.classify_logs(ingest.dedup_requests(app_logs))).checkpoint(eager=True)
    paths = {k: os.path.join(out, k) for k in ("topics", "archive", "rejects")}
    write_topic_files(split.where("topic IS NOT NULL").select("recv_id", "value", "log_date", "topic"), paths["topics"])
    archive_logs(split.where("line IS NOT NULL").select("line", "log_date"), paths["archive"], 0)
    split.where("reason IS NOT NULL").select("recv_id", "received_at", "body", "reason").write.mode(
        "overwrite"
    ).parquet(paths["rejects"])
    return paths


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Runs the ingest job and returns the routed logs read back from their topics."""
    logs_in = read_app_logs(spark, table_path(root, "app_logs"))
    paths = run_log_ingest(logs_in, work_dir(spark, "log_ingest"))
    return spark.read.parquet(paths["topics"]).select("recv_id", "topic", "value", "log_date")


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Writes rejected requests to a quarantine table; returns it read back."""
    path = os.path.join(work_dir(spark, "log_rejects"), "rejects")
    logs.log_rejects(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives every JSON-object request as a text line in its day's folder; returns the lines with ids."""
    ensure_checkpoint_dir(spark)
    lines = logs.log_archive(spark, root).checkpoint(eager=True)
    archive_logs(lines, os.path.join(work_dir(spark, "log_archive"), "archive"), 0)
    return lines


def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the first startup of each device and day into the daily-active table; reads it back."""
    rows = activity.first_per_device(logs.startup_logs(spark, root, dedup=False))
    table = daily_active_table(spark, work_dir(spark, "daily_active"), rows)
    table.upsert(rows)
    return table.read().select(*schemas.DAU_COLUMNS)


def add_daily_active(table: KeyedTable, startups: DataFrame) -> None:
    """Adds a batch's devices that the daily-active table does not hold for their day yet."""
    table.upsert(activity.first_per_device(activity.exclude_seen(startups, table.read())))


def daily_active_batches(spark: SparkSession, root: str) -> DataFrame:
    """Builds the daily-active table hour by hour and reports each batch before and after dropping seen devices.

    Days do not depend on each other, so the same hour of all days is added in
    one step: 24 steps, however long the history.
    """
    ensure_checkpoint_dir(spark)
    startups = logs.startup_logs(spark, root).checkpoint(eager=True)
    table = daily_active_table(spark, work_dir(spark, "daily_active_batches"), activity.first_per_device(startups))
    for hour in range(24):
        add_daily_active(table, startups.where(f"log_hour = '{hour:02d}'"))
    return activity.batch_figures(startups, table.read())


def add_device_sketches(startups: DataFrame, path: str) -> None:
    """Adds a batch's summary of devices by day; what was summarised before is not read."""
    activity.device_sketches(startups).write.mode("append").parquet(path)


def active_devices_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of each day's devices and estimates the active devices of every run of days from them."""
    path = work_dir(spark, "device_sketches")
    add_device_sketches(logs.startup_logs(spark, root, dedup=False), path)
    return activity.devices_by_period(spark.read.parquet(path))


def run_landed_ingest(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Routes the lines of landed log files to their topics, quarantines the rest; returns all routed lines.

    Files whose lines are all stored already are compared with what is stored, and not stored again.
    """
    ensure_checkpoint_dir(spark)
    lines = read_log_lines(spark, landed)

    def requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = ingest.landed_requests(lines)
        return (rows.where("reason IS NULL").select("line_id", "topic", "value", "log_date"),
                rows.where("reason IS NOT NULL").select("line_id", "value", "reason"))

    routed, rejected = requests(lines)
    topics = landed_table(spark, os.path.join(out, "topics"), routed, "topic")
    rejects = landed_table(spark, os.path.join(out, "rejects"), rejected, "reason")
    if topics.exists():
        stored = topics.versions().select("line_id", "value").unionAll(rejects.versions().select("line_id", "value"))
        done = ingest.stored_files(lines, stored).checkpoint()
        routed, rejected = requests(lines.join(F.broadcast(done), "source_file", "left_anti"))
    rejects.upsert(rejected)
    topics.upsert(routed)
    return topics.read()


# -- alerts -------------------------------------------------------------------------
def device_window_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles every device window, writes them as a side output, and returns them read back."""
    path = os.path.join(work_dir(spark, "window_profiles"), "profiles")
    alert_plans.device_window_profiles(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def coupon_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Upserts coupon-abuse alerts into the alert index by alert_id; returns the index read back."""
    rows = with_alert_date(alert_plans.coupon_alerts(spark, root))
    index = alert_index(spark, work_dir(spark, "alert_index"), rows)
    index.upsert(rows)
    return index.read().select(*schemas.ALERT_COLUMNS)


# -- change feed ------------------------------------------------------------------
def change_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Writes each routed change row to the folder of its topic; returns them read back."""
    path = os.path.join(work_dir(spark, "change_topics"), "topics")
    write_topic_files(changes.change_ingest(spark, root), path)
    return spark.read.parquet(path).select("change_id", "row_index", "topic", "value", "exec_ts")


def change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Writes undecodable routed rows to a quarantine table; returns it read back."""
    path = os.path.join(work_dir(spark, "change_rejects"), "rejects")
    changes.change_rejects(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Upserts decoded orders into the order table (quarantining rejects); returns the table."""
    out = work_dir(spark, "orders")
    msgs = changes.messages(spark, root)
    ingest.change_rejects(msgs.where("topic = 'order_info'")).dropDuplicates(["change_id", "row_index"]).write.mode(
        "overwrite"
    ).parquet(os.path.join(out, "rejects"))
    rows = orders.order_facts(msgs, keep_version=True)
    table = order_table(spark, os.path.join(out, "orders"), rows)
    table.upsert(rows)
    return table.read().select(*schemas.ORDER_COLUMNS)


def store_first_purchases(table: KeyedTable, batch: DataFrame) -> None:
    """Adds a batch of orders with their first-purchase flags and corrects the stored flags that it changes.

    Only the orders of users whom the batch concerns are read again.
    """
    stored = table.read()
    known = stored.join(batch.select("id"), "id", "left_semi")
    users = batch.select("user_id").unionByName(known.select("user_id")).distinct()
    affected = known.unionByName(stored.join(users, "user_id", "left_semi")).select(*batch.columns).unionByName(batch)
    flagged = orders.first_purchases(latest_by_key(affected, "id"))
    same = [f"{c} <=> _{c}" for c in ("id", *VERSION, "is_first_consumer")]
    before = stored.selectExpr(*[f"{c} AS _{c}" for c in ("id", *VERSION, "is_first_consumer")])
    table.upsert(flagged.join(before, F.expr(" AND ".join(same)), "left_anti"))


def first_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stores every order with its first-purchase flag; returns the flags read back."""
    rows = orders.order_facts(changes.messages(spark, root), keep_version=True)
    table = flagged_order_table(spark, work_dir(spark, "first_purchases"), orders.first_purchases(rows))
    store_first_purchases(table, rows)
    return table.read().select("id", "user_id", "create_date", "is_first_consumer")


def _users(spark: SparkSession, msgs: DataFrame, name: str) -> DataFrame:
    rows = with_user_bucket(sales.latest_users(msgs))
    table = user_table(spark, work_dir(spark, name), rows)
    table.upsert(rows)
    return table.read().select(*schemas.USER_FIELDS)


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the latest row of each user into the user table; returns the table."""
    return _users(spark, changes.messages(spark, root), "users")


def user_dimension_with_updates(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`user_dimension`, with user UPDATE entries routed too."""
    return _users(spark, changes.user_messages(spark, root), "users_with_updates")


def add_user_versions(table: KeyedTable, versions: DataFrame) -> None:
    """Adds decoded user rows to the history, in whatever order they come, and ends the versions that they follow."""
    known = table.read().select(*versions.columns).join(versions.select("id").distinct(), "id", "left_semi")
    every = known.unionByName(versions).dropDuplicates(["id", *VERSION])
    table.upsert(with_user_bucket(sales.user_history(every)))


def sale_details_as_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows with each buyer as the stored user history has them at the time of the order."""
    msgs = changes.messages(spark, root)
    users = decode_users(changes.user_messages(spark, root))
    history = user_history_table(spark, work_dir(spark, "user_history"), with_user_bucket(sales.user_history(users)))
    add_user_versions(history, users)
    return sales.sale_details_as_of_order(orders.order_facts(msgs, keep_version=True), sales.order_lines(msgs), history.read())


def sale_details(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the wide sale rows into the sale index (partitioned by dt); returns the index."""
    rows = changes.sale_details(spark, root)
    index = sale_index(spark, work_dir(spark, "sale_index"), rows)
    index.upsert(rows)
    return index.read().select(*schemas.SALE_COLUMNS)


# -- upkeep ------------------------------------------------------------------------
def compact_tables(tables: dict[str, KeyedTable], out: str) -> dict[str, KeyedTable]:
    """Each table compacted into a folder of its name under ``out``; readers and writers go on with the returned ones."""
    return {name: table.compact(os.path.join(out, name)) for name, table in tables.items()}


def stored_files(tables: dict[str, KeyedTable]) -> DataFrame:
    """``table_name, day, stored_rows, files`` of tables that are partitioned by day."""
    parts = [
        table.files().selectExpr(f"'{name}' AS table_name", f"{table.partition_by} AS day", "stored_rows", "files")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)
