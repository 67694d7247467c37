"""Ingest: stamp, validate, route and archive app logs; filter, route and flatten database changes.

App logs
    A received request is one ``recv_id``; copies of a row share it and count
    once. A body is a valid log when it is a JSON object with a non-empty
    ``mid``. Valid logs are stamped with the receive time as ``tm`` (epoch ms)
    and routed: ``type`` exactly ``"startup"`` goes to the startup topic,
    everything else (other spellings, a missing type) to the event topic.
    Every JSON object is archived, valid or not; the rest is quarantined.

Database changes
    An entry is one ``change_id``; re-read copies count once. Only row data
    of the shop database is routed, by (table, event type) rules; each row of
    a routed entry becomes one message holding the row's JSON text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import epoch_millis, is_json_object, json_fields, quote, stamp_json, strict_datetime, utc_date

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

# (table_name, event_type) pairs routed by default: inserts of orders, order lines and users.
DEFAULT_ROUTES = (
    ("order_info", "INSERT"),
    ("order_detail", "INSERT"),
    ("user_info", "INSERT"),
)
SHOP_DATABASE = "mall"

# Every body field any decoder reads; a body is parsed once into a struct of these.
LOG_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "evid", "pgid", "npgid", "itemid")

# A valid log: a JSON object whose mid is present and not empty.
VALID_LOG = "(is_object AND mid IS NOT NULL AND mid != '')"
# Topic of a valid log: exactly "startup" goes to startup, anything else to event.
LOG_TOPIC = f"CASE WHEN log_type <=> '{STARTUP_TOPIC}' THEN '{STARTUP_TOPIC}' ELSE '{EVENT_TOPIC}' END"


# -- app logs -----------------------------------------------------------------
def classify_logs(app_logs: DataFrame) -> DataFrame:
    """Adds ``is_object``, ``_j`` (the body's fields), ``mid``, ``log_type``, ``tm`` and ``log_date``.

    ``tm`` is the receive time in epoch milliseconds; it replaces any client
    clock. ``log_date`` is its UTC date. The body is parsed once into ``_j``.
    """
    first = app_logs.selectExpr(
        "*",
        f"{is_json_object('body')} AS is_object",
        f"{epoch_millis('received_at')} AS tm",
    )
    return first.selectExpr(
        "*",
        f"CASE WHEN is_object THEN {json_fields('body', LOG_FIELDS)} END AS _j",
        f"{utc_date('tm')} AS log_date",
    ).selectExpr("*", "_j.mid AS mid", "_j.type AS log_type")


def dedup_requests(app_logs: DataFrame) -> DataFrame:
    """One row per ``recv_id`` (copies of a request are identical rows)."""
    return app_logs.dropDuplicates(["recv_id"])


def ingest_logs(app_logs: DataFrame) -> DataFrame:
    """Valid, stamped and routed logs: ``recv_id, topic, value, log_date``."""
    c = classify_logs(dedup_requests(app_logs))
    return c.where(VALID_LOG).selectExpr(
        "recv_id", f"{LOG_TOPIC} AS topic", f"{stamp_json('body', 'tm', 'tm')} AS value", "log_date"
    )


def log_rejects(app_logs: DataFrame) -> DataFrame:
    """Requests that are not JSON objects, or objects without a device id, with the reason."""
    c = classify_logs(dedup_requests(app_logs))
    return c.where(f"NOT {VALID_LOG}").selectExpr(
        "recv_id",
        "received_at",
        "body",
        "CASE WHEN is_object THEN 'no_device' ELSE 'unparsable' END AS reason",
    )


def archive_lines(app_logs: DataFrame) -> DataFrame:
    """Every request whose body is a JSON object, stamped: ``recv_id, log_date, line``."""
    c = classify_logs(dedup_requests(app_logs))
    return c.where("is_object").selectExpr("recv_id", "log_date", f"{stamp_json('body', 'tm', 'tm')} AS line")


def split_logs(classified: DataFrame) -> DataFrame:
    """All ingest outputs of classified logs in one pass.

    ``line`` is set for JSON objects, ``topic`` and ``value`` for valid logs,
    ``reason`` for rejects, so the archive, the topics and the quarantine can
    be written from one frame that parses each body once.
    """
    stamped = classified.selectExpr("*", f"{stamp_json('body', 'tm', 'tm')} AS _stamped")
    return stamped.selectExpr(
        "recv_id",
        "received_at",
        "body",
        "log_date",
        "CASE WHEN is_object THEN _stamped END AS line",
        f"CASE WHEN {VALID_LOG} THEN {LOG_TOPIC} END AS topic",
        f"CASE WHEN {VALID_LOG} THEN _stamped END AS value",
        f"CASE WHEN {VALID_LOG} THEN CAST(NULL AS STRING) WHEN is_object THEN 'no_device' ELSE 'unparsable' END AS reason",
    )


def landed_requests(lines: DataFrame) -> DataFrame:
    """Stamped lines of landed files as requests: ``line_id, value, topic, log_date`` and why a line is rejected.

    ``lines`` has ``source_file`` and ``body``. Equal lines of a file are
    counted, then numbered, so each keeps an id of its own that comes out the
    same whenever the file is read, and a line repeated very often costs no more.
    """
    numbered = (
        lines.groupBy("source_file", "body")
        .agg(F.expr("count(1) AS _n"))
        .selectExpr("source_file", "body", "explode(sequence(1L, _n)) AS _i")
    )
    parsed = numbered.selectExpr(
        "concat_ws('#', source_file, base64(unhex(sha2(body, 256))), _i) AS line_id", "body AS value", f"{is_json_object('body')} AS is_object"
    ).selectExpr("*", f"CASE WHEN is_object THEN {json_fields('value', ('mid', 'type', 'tm'))} END AS _j")
    return parsed.selectExpr(
        "*", "_j.mid AS mid", "_j.type AS log_type", "try_cast(_j.tm AS BIGINT) AS tm"
    ).selectExpr(
        "line_id", "value", f"{LOG_TOPIC} AS topic", f"{utc_date('tm')} AS log_date",
        f"CASE WHEN {VALID_LOG} THEN CAST(NULL AS STRING) WHEN is_object THEN 'no_device' ELSE 'unparsable' END AS reason",
    )


def stored_files(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """``source_file`` of the landed files whose lines are all ``stored`` (``line_id, value``), by number and hashes.

    Only one row per file is shuffled. A file that was stored in part, or has changed since, is not listed.
    """
    hashes = ("count(1) AS n", "sum(_h & 4294967295L) AS low", "sum(shiftrightunsigned(_h, 32)) AS high")
    file = "left(line_id, length(line_id) - length(substring_index(line_id, '#', -2)) - 1) AS source_file"
    landed, known = (
        rows.groupBy("source_file").agg(*map(F.expr, hashes))
        for rows in (lines.selectExpr("source_file", "xxhash64(body) AS _h"), stored.selectExpr(file, "xxhash64(value) AS _h"))
    )
    return landed.join(known, ["source_file", "n", "low", "high"]).select("source_file")


# -- database changes -----------------------------------------------------------
def dedup_entries(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (re-read entries are identical rows)."""
    return changes.dropDuplicates(["change_id"])


def route_condition(routes: Iterable[tuple[str, str]] = DEFAULT_ROUTES, database: str = SHOP_DATABASE) -> str:
    """SQL condition keeping row-data entries of one database that match a (table, event type) rule."""
    rules = " OR ".join(f"(table_name = {quote(t)} AND event_type = {quote(e)})" for t, e in routes)
    return f"database_name = {quote(database)} AND entry_type = 'ROWDATA' AND ({rules or 'false'})"


def flatten_changes(routed: DataFrame) -> DataFrame:
    """One message per changed row: ``change_id, row_index, topic, value, exec_ts``."""
    return routed.selectExpr(
        "change_id", "posexplode(after_images) AS (row_index, value)", "table_name AS topic", "exec_ts"
    ).selectExpr("change_id", "CAST(row_index AS INT) AS row_index", "topic", "value", "exec_ts")


def change_messages(
    changes: DataFrame,
    routes: Iterable[tuple[str, str]] = DEFAULT_ROUTES,
    database: str = SHOP_DATABASE,
    dedup: bool = True,
) -> DataFrame:
    """Filtered, routed and flattened change rows.

    With ``dedup=False`` re-read copies stay in; callers that keep one row
    per record key later absorb them and save a shuffle.
    """
    routed = changes.where(route_condition(routes, database))
    if dedup:
        routed = dedup_entries(routed)
    return flatten_changes(routed)


# Fields read from a routed change row by the reject rules and the decoders.
CHANGE_FIELDS = tuple(
    dict.fromkeys(
        ("id", "order_id", "create_time")
        + schemas.ORDER_FIELDS
        + schemas.ORDER_LINE_FIELDS
        + schemas.USER_FIELDS
    )
)

# Why a routed row cannot be decoded (null when it can), first rule first.
REJECT_REASON = f"""CASE
    WHEN NOT _obj THEN 'unparsable'
    WHEN _j.id IS NULL OR _j.id = '' THEN 'no_id'
    WHEN topic = 'order_detail' AND (_j.order_id IS NULL OR _j.order_id = '') THEN 'no_id'
    WHEN topic = 'order_info' AND ({strict_datetime('_j.create_time')}) IS NULL THEN 'no_time'
END"""


def check_messages(messages: DataFrame) -> DataFrame:
    """Adds ``_j`` (the row's fields, parsed once) and ``reason`` (null when the row decodes).

    ``unparsable`` - not a JSON object; ``no_id`` - ``id`` (or, for order
    lines, ``order_id``) absent or empty; ``no_time`` - an order whose
    ``create_time`` is not a real ``yyyy-MM-dd HH:mm:ss`` time.
    """
    parsed = messages.selectExpr("*", f"{is_json_object('value')} AS _obj").selectExpr(
        "*", f"CASE WHEN _obj THEN {json_fields('value', CHANGE_FIELDS)} END AS _j"
    )
    return parsed.selectExpr("*", f"{REJECT_REASON} AS reason").drop("_obj")


def change_rejects(messages: DataFrame) -> DataFrame:
    """Routed rows that cannot be decoded, with the first reason that applies."""
    return check_messages(messages).where("reason IS NOT NULL").select(
        "change_id", "row_index", "topic", "value", "reason"
    )


def accepted_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic that decode (the complement of :func:`change_rejects`), with ``_j``."""
    return check_messages(messages.where(f"topic = {quote(topic)}")).where("reason IS NULL")
