"""Declared schemas of the raw inputs and the field lists of decoded records.

Readers always pass these schemas, so nothing is inferred from data and a
streaming reader can start before any file exists.
"""

from __future__ import annotations

from pyspark.sql import types as T

APP_LOGS = T.StructType(
    [
        T.StructField("recv_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DB_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("exec_ts", T.TimestampType()),
        T.StructField("after_images", T.ArrayType(T.StringType())),
        T.StructField("before_images", T.ArrayType(T.StringType())),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("for_date", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
    ]
)

# Fields read from a startup log body.
STARTUP_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
# Fields read from an event log body.
EVENT_FIELDS = ("mid", "uid", "os", "appid", "area", "ch", "type", "evid", "pgid", "npgid", "itemid")

# Columns of the daily-active table.
DAU_COLUMNS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date", "log_hour", "tm")

# The eighteen order fields, in table order.
ORDER_FIELDS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
ORDER_COLUMNS = ORDER_FIELDS + ("create_date", "create_hour")

ORDER_LINE_FIELDS = ("id", "order_id", "sku_name", "sku_id", "img_url", "order_price", "sku_num")
ORDER_LINE_COLUMNS = ("id", "order_id", "sku_name", "sku_id", "img_url", "order_price", "sku_num", "arrival_ts")

USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "dt",
)

ALERT_COLUMNS = ("alert_id", "mid", "uids", "item_ids", "events", "ts")

PROFILE_COLUMNS = ("mid", "window_start", "window_end", "uids", "item_ids", "events", "clicked")
