"""Running order counts and amounts by day, hour and status, kept while orders change.

Each order's newest row is keyed state. A newer row takes the order out of its
old group and puts it into its new one, so a micro-batch touches only the orders
and groups that it changes, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.operators.orders import order_versions
from shoplens.sources.keyed import KeyedTable
from shoplens.streaming.jobs import start_writer

GROUP = ("create_date", "create_hour", "order_status")
VERSION = ("exec_us", "change_id", "row_index")
# ``counts`` is 1 for an order that belongs to a group; ``priced`` is 1 for one with an amount.
PLACE = ("day", "create_hour", "order_status", "counts", "priced", "cents")
PLACE_TYPES = "day int, create_hour string, order_status string, counts long, priced long, cents long"
STATE_TYPES = f"exec_us long, change_id long, row_index long, {PLACE_TYPES}"
TOTALS = "create_date date, create_hour string, order_status string, orders long, priced long, cents decimal(38,0)"


def move_order(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What an order's new rows change: minus its old place, plus its new one; nothing where an older row arrives late."""
    old = state.get if state.exists else None
    # Most orders come with a row or two: lists cost half of what selecting and building whole frames does.
    rows = (row for f in frames for row in zip(*[f[c].tolist() for c in (*VERSION, *PLACE)], strict=True))
    new = max(rows, key=lambda r: r[:3])
    if old is not None and tuple(old[:3]) >= new[:3]:
        return
    state.update(new)
    moves = [new[3:]]
    if old is not None:
        *place, counts, priced, cents = old[3:]
        moves.append((*place, -counts, -priced, -cents))
    moves = [m for m in moves if m[3]]
    if moves:
        yield pd.DataFrame(dict(zip(PLACE, map(list, zip(*moves, strict=True)), strict=True)))


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Totals by group in folders by day; the latest micro-batch's wins."""
    return KeyedTable(spark, path, T.StructType.fromDDL(TOTALS), GROUP, "create_date", rule="incoming")


def start_order_status_totals(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the totals of all current orders from a stream of shop changes, in whatever order they come.

    A micro-batch adds its differences to the totals as they were before it, so
    one that runs twice counts once.
    """
    rows = order_versions(changes).selectExpr(
        "id", "unix_micros(exec_ts) AS exec_us", "change_id", "CAST(row_index AS BIGINT) AS row_index",
        "coalesce(unix_date(create_date), 0) AS day", "coalesce(create_hour, '') AS create_hour",
        "coalesce(order_status, '') AS order_status",
        "CAST(event_type != 'DELETE' AND create_date IS NOT NULL AS BIGINT) AS counts",
        "CAST(total_amount IS NOT NULL AS BIGINT) AS priced", "CAST(coalesce(total_amount, 0) * 100 AS BIGINT) AS cents",
    )
    moves = rows.groupBy("id").applyInPandasWithState(move_order, PLACE_TYPES, STATE_TYPES, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        table = totals_table(batch.sparkSession, path)
        changed = batch.groupBy("day", *GROUP[1:]).agg({"counts": "sum", "priced": "sum", "cents": "sum"}).selectExpr(
            "date_from_unix_date(day) AS create_date", *GROUP[1:], "`sum(counts)` AS orders", "`sum(priced)` AS priced",
            "CAST(`sum(cents)` AS DECIMAL(38,0)) AS cents",
        ).persist()
        days = [f"DATE '{row.create_date}'" for row in changed.select("create_date").distinct().collect()]
        if days:
            before = table.read(f"create_date IN ({', '.join(days)}) AND _upsert <= {batch_id}")
            kept = before.join(changed.select(*GROUP), [*GROUP], "left_semi")
            totals = kept.unionByName(changed).groupBy(*GROUP).agg({"orders": "sum", "priced": "sum", "cents": "sum"})
            table.upsert(totals.selectExpr(*GROUP, *[f"`sum({c})` AS {c}" for c in ("orders", "priced", "cents")]), batch_id + 1)
        changed.unpersist()

    return start_writer(moves, moves.writeStream.foreachBatch(write), checkpoint, trigger)


def read_order_status_totals(spark: SparkSession, path: str) -> DataFrame:
    """``create_date, create_hour, order_status, orders, order_amount`` of the groups that hold orders now."""
    amount = "CASE WHEN priced > 0 THEN CAST(cents / 100 AS DECIMAL(28,2)) END AS order_amount"
    return totals_table(spark, path).read().where("orders > 0").selectExpr(*GROUP, "orders", amount)
