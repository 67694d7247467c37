"""Queries over the change feed: routing, rejects, orders, order lines, users and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas
from shoplens.functions import token_counts, tokenize
from shoplens.operators import ingest, orders, sales
from shoplens.sources import read_db_changes, table_path

DEFAULT_DAY = "2026-03-05"

# Routing that also sends user updates, so level changes reach the user table.
USER_UPDATE_ROUTES = (("user_info", "INSERT"), ("user_info", "UPDATE"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_db_changes(spark, table_path(root, "db_changes"))


def messages(spark: SparkSession, root: str, dedup: bool = False) -> DataFrame:
    """Routed change rows. Without dedup, copies of re-read entries stay (keyed steps absorb them)."""
    return ingest.change_messages(_changes(spark, root), dedup=dedup)


def user_messages(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and updated user rows; copies of re-read entries stay."""
    return ingest.change_messages(_changes(spark, root), routes=USER_UPDATE_ROUTES, dedup=False)


def change_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Inserted order, order-line and user rows of the shop database, one message per row."""
    return ingest.change_messages(_changes(spark, root), dedup=True)


def change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Routed rows that cannot be decoded or lack their key or time, with the reason."""
    return ingest.change_rejects(change_ingest(spark, root))


def typed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decoded order lines, one per line id, with their arrival time."""
    return sales.order_lines(messages(spark, root)).select(*schemas.ORDER_LINE_COLUMNS)


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded orders, phone masked, with written date and hour; one row per order id."""
    return orders.order_facts(messages(spark, root))


def order_amount_total(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Sum of one day's order amounts, any status."""
    return orders.order_amount_total(order_facts(spark, root), day)


def order_amount_hourly(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's order amounts by the hour written in the creation time."""
    return orders.order_amount_hourly(order_facts(spark, root), day)


def province_sales_map(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units sold and order amount by written date and province, for the dashboard's map."""
    msgs = messages(spark, root)
    return orders.province_sales(orders.order_facts(msgs), sales.order_lines(msgs))


def first_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order, and whether it is its user's first purchase."""
    return orders.first_purchases(order_facts(spark, root)).select("id", "user_id", "create_date", "is_first_consumer")


def order_table_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored row no longer agrees with the shop database, which also updates and deletes orders."""
    return orders.reconcile(order_facts(spark, root), orders.shop_orders(_changes(spark, root)))


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The latest decoded row of each user from the inserted user rows."""
    return sales.latest_users(messages(spark, root)).select(*schemas.USER_FIELDS)


def user_dimension_with_updates(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of each user when user updates are routed too."""
    return sales.latest_users(user_messages(spark, root)).select(*schemas.USER_FIELDS)


def sale_details(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined to their order committed within an hour, with the buyer's attributes."""
    msgs = messages(spark, root)
    return sales.sale_details(
        orders.order_facts(msgs, keep_version=True),
        sales.order_lines(msgs),
        sales.latest_users(msgs),
    )


def order_line_pairing(spark: SparkSession, root: str) -> DataFrame:
    """All orders and lines paired by order id, keeping either side alone."""
    msgs = messages(spark, root)
    return sales.pair_orders(orders.order_facts(msgs), sales.order_lines(msgs))


def unjoined_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines the one-hour bound leaves without a sale row, and why."""
    msgs = messages(spark, root)
    return sales.unjoined_lines(orders.order_facts(msgs, keep_version=True), sales.order_lines(msgs))


def sale_detail_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Search tokens of each sale row's product name, with counts and name length."""
    return tokens_of(sale_details(spark, root))


def tokens_of(sale_rows: DataFrame) -> DataFrame:
    """``order_detail_id, token, tf, doc_len`` for each distinct token of each name (no shuffle)."""
    toks = tokenize("sku_name")
    return sale_rows.selectExpr(
        "order_detail_id", f"CAST(size({toks}) AS INT) AS doc_len", f"inline({token_counts(toks)})"
    ).selectExpr("order_detail_id", "token", "CAST(tf AS INT) AS tf", "doc_len")
