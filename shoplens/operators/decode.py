"""Decoders: JSON messages to typed records.

Every field is first read as a string, then cast: the change feed quotes all
values and app logs mix numbers and strings for the same field. A value that
cannot be cast becomes null; rows without their key or time were already
routed to the rejects by :mod:`shoplens.operators.ingest`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import json_fields, mask_phone, order_date, order_hour, strict_date, to_int, to_money, utc_hour
from shoplens.operators.ingest import STARTUP_TOPIC, accepted_messages

VERSION = ("exec_ts", "change_id", "row_index")


def _decode_log(logs: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = logs.selectExpr(
        "recv_id",
        "log_date",
        f"{json_fields('value', fields)} AS _j",
        "CAST(get_json_object(value, '$.tm') AS BIGINT) AS tm",
    )
    return parsed.selectExpr(
        "recv_id", *[f"_j.{n} AS {n}" for n in fields], "log_date", f"{utc_hour('tm')} AS log_hour", "tm"
    )


def decode_startups(ingested: DataFrame) -> DataFrame:
    """Typed startup logs from the startup topic, with UTC log date and hour of ``tm``."""
    return _decode_log(ingested.where(f"topic = '{STARTUP_TOPIC}'"), schemas.STARTUP_FIELDS)


def decode_events(ingested: DataFrame) -> DataFrame:
    """Typed event-topic logs; page and item ids stay strings (``7`` and ``"7"`` agree)."""
    return _decode_log(ingested.where(f"topic != '{STARTUP_TOPIC}'"), schemas.EVENT_FIELDS)


def typed_logs(classified_valid: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Typed columns straight from classified, valid logs (their ``_j`` struct).

    Equal to decoding the stamped value, because stamping only replaces
    ``tm`` with the receive time, which is already in ``tm``.
    """
    return classified_valid.selectExpr(
        "recv_id", *[f"_j.{n} AS {n}" for n in fields], "log_date", f"{utc_hour('tm')} AS log_hour", "tm"
    )


def latest_by_key(df: DataFrame, key: str, order_cols: Sequence[str] = VERSION) -> DataFrame:
    """One row per key: the one with the largest ``order_cols`` tuple.

    A grouped ``max_by`` is combined map-side before the shuffle, so a key
    with many versions never gathers in one place.
    """
    payload = ", ".join(f"'{c}', {c}" for c in df.columns)
    order = ", ".join(f"'{c}', {c}" for c in order_cols)
    return df.groupBy(key).agg(
        F.expr(f"max_by(named_struct({payload}), named_struct({order})) AS _row")
    ).select("_row.*")


def decode_orders(messages: DataFrame) -> DataFrame:
    """Accepted ``order_info`` rows as orders: phone masked, amount as money, date and hour added.

    Keeps ``exec_ts``, ``change_id`` and ``row_index`` so later steps can pick
    the newest version of an order.
    """
    rows = accepted_messages(messages, "order_info")
    cols = []
    for n in schemas.ORDER_FIELDS:
        if n == "consignee_tel":
            cols.append(f"{mask_phone('_j.consignee_tel')} AS consignee_tel")
        elif n == "total_amount":
            cols.append(f"{to_money('_j.total_amount')} AS total_amount")
        else:
            cols.append(f"_j.{n} AS {n}")
    return rows.selectExpr(
        *cols,
        f"{order_date('_j.create_time')} AS create_date",
        f"{order_hour('_j.create_time')} AS create_hour",
        *VERSION,
    )


def decode_order_lines(messages: DataFrame) -> DataFrame:
    """Accepted ``order_detail`` rows as typed lines, ``arrival_ts`` = the entry's commit time."""
    return accepted_messages(messages, "order_detail").selectExpr(
        "_j.id AS id",
        "_j.order_id AS order_id",
        "_j.sku_name AS sku_name",
        "_j.sku_id AS sku_id",
        "_j.img_url AS img_url",
        f"{to_money('_j.order_price')} AS order_price",
        f"{to_int('_j.sku_num')} AS sku_num",
        "exec_ts AS arrival_ts",
        *VERSION,
    )


def decode_users(messages: DataFrame) -> DataFrame:
    """Accepted ``user_info`` rows as users; birthday is a DATE or null."""
    return accepted_messages(messages, "user_info").selectExpr(
        "_j.id AS id",
        "_j.login_name AS login_name",
        "_j.user_level AS user_level",
        f"{strict_date('_j.birthday')} AS birthday",
        "_j.gender AS gender",
        *VERSION,
    )
