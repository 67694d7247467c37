"""App sessions: a device's logs cut at startups and at long pauses.

A device may send a large share of all logs, so its logs never gather in one
task. Sessions are first cut inside blocks of time. Only the first and the last
piece of a block can belong to a session that crosses its border; those few are
then put together along each device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAUSE_MS = 30 * 60 * 1000
BLOCK_MS = 60 * 60 * 1000


def device_sessions(logs: DataFrame, pause_ms: int = PAUSE_MS, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per session, named by the ``recv_id`` of the log that opens it.

    ``logs`` has ``recv_id, mid, tm, is_startup, evid, itemid``. A log opens a
    session when it is a startup, the device's first log, or more than
    ``pause_ms`` after the one before it (by ``tm``, then ``recv_id``). Copies
    of a request count once. ``items_viewed`` needs each session's distinct
    products, so a session's row holds at most the catalogue until it is counted.
    """
    in_block = "(PARTITION BY mid, block ORDER BY tm, recv_id)"
    cut = (
        logs.selectExpr("*", f"tm DIV {block_ms} AS block")
        .selectExpr("*", f"lag(struct(recv_id, tm)) OVER {in_block} AS before")
        .where("before IS NULL OR before.recv_id != recv_id")
        .selectExpr("*", f"is_startup OR coalesce(tm - before.tm > {pause_ms}, false) AS opens")
        .selectExpr("*", f"sum(int(opens)) OVER {in_block} AS piece")
    )
    pieces = cut.groupBy("mid", "block", "piece").agg(
        F.expr("min(struct(tm, recv_id)) AS first"),
        F.expr("max(tm) AS end_tm"),
        F.expr("count(1) AS logs"),
        F.expr("collect_set(CASE WHEN evid = 'clickItem' THEN itemid END) AS items"),
        F.expr("coalesce(bool_or(evid = 'addCart'), false) AS added"),
    )
    # A piece within a block is a whole session and stays by itself; the outer ones line up by device.
    inner = "piece > 0 AND piece < max(piece) OVER (PARTITION BY mid, block)"
    by_device = "(PARTITION BY mid, alone ORDER BY first)"
    joined = (
        pieces.selectExpr("*", f"CASE WHEN {inner} THEN struct(block, piece) END AS alone")
        .selectExpr("*", f"lag(end_tm) OVER {by_device} AS before_tm")
        .selectExpr("*", f"piece > 0 OR before_tm IS NULL OR first.tm - before_tm > {pause_ms} AS opens")
        .selectExpr("*", f"sum(int(opens)) OVER {by_device} AS session")
    )
    return (
        joined.groupBy("mid", "alone", "session")
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(end_tm) AS end_tm"),
            F.expr("sum(logs) AS logs"),
            F.expr("size(array_distinct(flatten(collect_list(items)))) AS items_viewed"),
            F.expr("bool_or(added) AS added_to_cart"),
        )
        .selectExpr(
            "first.recv_id AS recv_id", "mid", "first.tm AS start_tm", "end_tm", "logs",
            "CAST(items_viewed AS BIGINT) AS items_viewed", "added_to_cart",
        )
    )
