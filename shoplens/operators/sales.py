"""Sale detail: order lines joined to their orders within a time bound, enriched with the buyer.

Order lines carry no time of their own; their ``arrival_ts`` is the commit
time of their change entry. A line matches its order when the two commits
are at most ``within_seconds`` apart either way (inclusive), whichever came
first, which is what a stream-stream join with one-hour state keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions import age_years
from shoplens.operators.decode import VERSION, decode_order_lines, decode_users, latest_by_key

JOIN_BOUND_SECONDS = 3600
MICROS = 1_000_000


def order_lines(messages: DataFrame) -> DataFrame:
    """One typed line per line id (a re-read entry's copy collapses), with version columns."""
    return latest_by_key(decode_order_lines(messages), "id")


def latest_users(messages: DataFrame) -> DataFrame:
    """The user table: the newest accepted row per user id by (exec_ts, change_id, row_index)."""
    return latest_by_key(decode_users(messages), "id")


def gap_micros(line_ts: str, order_ts: str) -> str:
    """Line commit minus order commit, in microseconds."""
    return f"(unix_micros({line_ts}) - unix_micros({order_ts}))"


def join_orders(orders: DataFrame, lines: DataFrame, within_seconds: int = JOIN_BOUND_SECONDS, more: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of lines to orders on id, with commit times at most the bound apart.

    ``orders`` needs ``id`` and ``exec_ts``; ``lines`` needs ``id``,
    ``order_id``, ``arrival_ts``, ``sku_id``, ``sku_name`` and
    ``order_price``, which come out prefixed with ``l_``, like any ``more``
    columns of theirs.
    """
    l = lines.selectExpr(
        "id AS l_id", "order_id AS l_order_id", "arrival_ts AS l_arrival_ts",
        "sku_id AS l_sku_id", "sku_name AS l_sku_name", "order_price AS l_order_price",
        *[f"{c} AS l_{c}" for c in more],
    )
    # Written as a range on the raw timestamps so a streaming join can derive
    # from it how long each side's rows must be kept.
    cond = (
        f"l_order_id = id AND l_arrival_ts >= exec_ts - INTERVAL {within_seconds} SECONDS "
        f"AND l_arrival_ts <= exec_ts + INTERVAL {within_seconds} SECONDS"
    )
    return orders.join(l, F.expr(cond), "inner")


def project_sale_detail(joined: DataFrame, *more: str) -> DataFrame:
    """Sale columns from a joined (order, line) row, and any ``more``; quantity is ignored."""
    return joined.selectExpr(
        "l_id AS order_detail_id",
        "id AS order_id",
        "order_status",
        "create_time",
        "user_id",
        "l_sku_id AS sku_id",
        "l_order_price AS sku_price",
        "l_sku_name AS sku_name",
        "create_date AS dt",
        *more,
    )


def user_history(versions: DataFrame) -> DataFrame:
    """Decoded user rows with ``valid_from`` and ``valid_to``, the times between which each is the user's newest.

    Of rows committed at the same time the last holds; the others' times are
    empty. A row finds its successor among the user's rows of its day, and only
    the outer rows of a day are lined up over all days, so a user who changes
    very often does not gather in one task.
    """
    version = f"struct({', '.join(VERSION)})"
    in_day = f"(PARTITION BY id, day ORDER BY {', '.join(VERSION)})"
    return (
        versions.selectExpr("*", "DATE(exec_ts) AS day")
        .selectExpr("*", f"lag(exec_ts) OVER {in_day} AS before_ts", f"lead(exec_ts) OVER {in_day} AS next_ts")
        .selectExpr("*", f"CASE WHEN before_ts IS NOT NULL AND next_ts IS NOT NULL THEN {version} END AS alone")
        .selectExpr("*", f"lead(exec_ts) OVER (PARTITION BY id, alone ORDER BY {', '.join(VERSION)}) AS next_day_ts")
        .selectExpr(*versions.columns, "exec_ts AS valid_from", "coalesce(next_ts, next_day_ts) AS valid_to")
    )


def enrich_users(sales: DataFrame, users: DataFrame, unknown_age: int | None = 0, at: str | None = None) -> DataFrame:
    """Adds the buyer's gender, level and day-count age at the order date.

    With ``at``, a time column of the sales, ``users`` is a
    :func:`user_history` and the buyer's row in force at that time counts.

    A sale whose user is unknown keeps its row with null gender and level and
    age ``unknown_age``; a known user without a birthday gets a null age.
    A few busy buyers own many rows; adaptive execution splits their skewed
    join partitions.
    """
    u = users.selectExpr("id AS _uid", "gender AS user_gender", "user_level", "birthday AS _birthday", "true AS _known",
                         *(["valid_from AS _from", "valid_to AS _to"] if at else []))
    in_force = f" AND {at} >= _from AND ({at} < _to OR _to IS NULL)" if at else ""
    joined = sales.join(u, F.expr(f"user_id = _uid{in_force}"), "left")
    unknown = f"CAST({unknown_age} AS INT)" if unknown_age is not None else "CAST(NULL AS INT)"
    return joined.selectExpr(
        *sales.columns,
        "user_gender",
        "user_level",
        f"CASE WHEN _known IS NULL THEN {unknown} ELSE {age_years('_birthday', 'dt')} END AS user_age",
    )


def sale_details(orders: DataFrame, lines: DataFrame, users: DataFrame, within_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Wide sale rows: matched (line, order) pairs enriched with the buyer."""
    sales = project_sale_detail(join_orders(orders, lines, within_seconds))
    return enrich_users(sales, users).select(*schemas.SALE_COLUMNS)


def sale_details_as_of_order(orders: DataFrame, lines: DataFrame, history: DataFrame, within_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """:func:`sale_details` with each buyer as they were when the order was inserted; ``history`` as :func:`user_history`."""
    sales = project_sale_detail(join_orders(orders, lines, within_seconds), "exec_ts AS ordered_at")
    return enrich_users(sales, history, at="ordered_at").select(*schemas.SALE_COLUMNS)


def pair_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer pairing of orders and lines by id, with no time bound."""
    o = orders.selectExpr("id AS _oid")
    l = lines.selectExpr("id AS _lid", "order_id AS _loid")
    return o.join(l, o["_oid"] == l["_loid"], "full_outer").selectExpr(
        "coalesce(_oid, _loid) AS order_id",
        "_lid AS order_detail_id",
        "_oid IS NOT NULL AS has_order",
        "_lid IS NOT NULL AS has_line",
    )


def unjoined_lines(orders: DataFrame, lines: DataFrame, within_seconds: int = JOIN_BOUND_SECONDS) -> DataFrame:
    """Lines the time bound leaves without a sale row, with the reason and the gap in seconds."""
    o = orders.selectExpr("id AS _oid", "exec_ts AS _ots")
    j = lines.join(o, lines["order_id"] == o["_oid"], "left")
    gap = gap_micros("arrival_ts", "_ots")
    bound = within_seconds * MICROS
    reason = (
        f"CASE WHEN _oid IS NULL THEN 'no_order' "
        f"WHEN {gap} < -{bound} THEN 'too_early' WHEN {gap} > {bound} THEN 'too_late' END"
    )
    return (
        j.selectExpr("*", f"{reason} AS reason")
        .where("reason IS NOT NULL")
        .selectExpr(
            "id AS order_detail_id",
            "order_id",
            "reason",
            f"CASE WHEN _oid IS NOT NULL THEN CAST({gap} DIV {MICROS} AS BIGINT) END AS gap_seconds",
        )
    )
