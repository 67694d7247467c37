"""The order table and the revenue figures read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import is_json_object, json_fields, order_date, order_hour, strict_datetime, to_money
from shoplens.operators.activity import day_literal
from shoplens.operators.decode import VERSION, decode_orders, latest_by_key
from shoplens.operators.ingest import route_condition

AMOUNT = "DECIMAL(28,2)"
# Every change of an order, in contrast to the inserts that feed the order table.
ORDER_CHANGES = tuple(("order_info", event) for event in ("INSERT", "UPDATE", "DELETE"))


def order_facts(messages: DataFrame, keep_version: bool = False) -> DataFrame:
    """One row per order id: the newest accepted insert by (exec_ts, change_id, row_index).

    With ``keep_version`` the ``exec_ts``, ``change_id`` and ``row_index`` of
    the kept row stay as columns (the sale join and the upserts need them).
    """
    latest = latest_by_key(decode_orders(messages), "id")
    return latest.select(*schemas.ORDER_COLUMNS, *(VERSION if keep_version else ()))


def order_amount_total(orders: DataFrame, day) -> DataFrame:
    """Sum of ``total_amount`` on ``day``, any status; null when no order has an amount."""
    return orders.where(f"create_date = {day_literal(day)}").selectExpr(
        f"CAST(sum(total_amount) AS {AMOUNT}) AS order_amount"
    )


def order_amount_hourly(orders: DataFrame, day) -> DataFrame:
    """Sum of ``total_amount`` on ``day`` by written hour; hours without orders absent."""
    return (
        orders.where(f"create_date = {day_literal(day)}")
        .groupBy("create_hour")
        .agg(F.expr(f"CAST(sum(total_amount) AS {AMOUNT}) AS order_amount"))
    )


def daily_order_figures(orders: DataFrame) -> DataFrame:
    """Per written date: ``day, orders, order_amount``."""
    return orders.groupBy(F.expr("create_date AS day")).agg(
        F.expr("count(1) AS orders"), F.expr(f"CAST(sum(total_amount) AS {AMOUNT}) AS order_amount")
    )


def province_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per written date and province: orders, units sold and order amount.

    Lines are added up per order before they meet the orders, so an order
    counts once however many lines it has. A null province is the empty one.
    """
    units = lines.groupBy("order_id").agg(F.expr("sum(sku_num) AS _units"))
    return (
        orders.join(units, F.expr("id = order_id"), "left")
        .groupBy("create_date", F.expr("coalesce(province_id, '') AS province_id"))
        .agg(
            F.expr("count(1) AS orders"),
            F.expr("CAST(coalesce(sum(_units), 0) AS BIGINT) AS units"),
            F.expr(f"CAST(sum(total_amount) AS {AMOUNT}) AS order_amount"),
        )
    )


def first_purchases(orders: DataFrame) -> DataFrame:
    """``orders`` with ``is_first_consumer``: 1 for a user's earliest order, 0 for later ones, null without a user.

    Ties in ``create_time`` go to the smaller id. The winners are joined back
    on the order id, so a user with very many orders does not gather in one task.
    """
    firsts = (
        orders.where("user_id != ''")
        .groupBy("user_id")
        .agg(F.expr("min_by(id, struct(create_time, id)) AS _first"))
        .select("_first")
    )
    return orders.join(firsts, F.expr("id = _first"), "left").selectExpr(
        *orders.columns, "CASE WHEN user_id != '' THEN int(_first IS NOT NULL) END AS is_first_consumer"
    )


def order_versions(changes: DataFrame) -> DataFrame:
    """Every row that the shop database wrote for an order; a deletion's is the row that it removed.

    ``create_date`` and ``create_hour`` are null where the creation time is not a real time.
    """
    images = "CASE WHEN event_type = 'DELETE' THEN before_images ELSE after_images END"
    real = f"({strict_datetime('_j.create_time')}) IS NOT NULL"
    return (
        changes.where(route_condition(ORDER_CHANGES))
        .selectExpr("change_id", "exec_ts", "event_type", f"posexplode({images}) AS (row_index, value)")
        .where(is_json_object("value"))
        .selectExpr("*", f"{json_fields('value', ('id', 'order_status', 'total_amount', 'create_time'))} AS _j")
        .where("_j.id != ''")
        .selectExpr(
            "_j.id AS id", "_j.order_status AS order_status", f"{to_money('_j.total_amount')} AS total_amount",
            f"CASE WHEN {real} THEN {order_date('_j.create_time')} END AS create_date",
            f"CASE WHEN {real} THEN {order_hour('_j.create_time')} END AS create_hour",
            "event_type", *VERSION,
        )
    )


def shop_orders(changes: DataFrame) -> DataFrame:
    """Orders as the shop database has them now: each id's newest row, unless that was a deletion."""
    newest = latest_by_key(order_versions(changes), "id")
    return newest.where("event_type != 'DELETE'").select(*[c for c in newest.columns if c != "event_type"])


def reconcile(stored: DataFrame, shop: DataFrame) -> DataFrame:
    """Orders that differ between the order table and the shop: ``deleted``, ``missing`` or ``changed``."""
    ours = stored.selectExpr("id AS _ours", "order_status AS stored_status", "total_amount AS stored_amount")
    theirs = shop.selectExpr("id AS _theirs", "order_status AS shop_status", "total_amount AS shop_amount")
    issue = (
        "CASE WHEN _theirs IS NULL THEN 'deleted' WHEN _ours IS NULL THEN 'missing' "
        "WHEN NOT (stored_status <=> shop_status AND stored_amount <=> shop_amount) THEN 'changed' END"
    )
    return (
        ours.join(theirs, F.expr("_ours = _theirs"), "full_outer")
        .selectExpr("coalesce(_ours, _theirs) AS id", f"{issue} AS issue", "stored_status", "shop_status", "stored_amount", "shop_amount")
        .where("issue IS NOT NULL")
    )


def hourly_order_amounts(orders: DataFrame) -> DataFrame:
    """Per written date and hour: ``day, hour, order_amount``."""
    return orders.groupBy(F.expr("create_date AS day"), F.expr("create_hour AS hour")).agg(
        F.expr(f"CAST(sum(total_amount) AS {AMOUNT}) AS order_amount")
    )
