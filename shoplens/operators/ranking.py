"""Distributed ranking: 1-based positions in a total order, without one-task windows.

``row_number()`` over a window with no partition (or one huge partition)
sends every row to a single task. Here rows are range-partitioned on the
sort keys and sorted inside each partition; each row's position inside its
partition comes from ``monotonically_increasing_id`` (consecutive within a
partition); the small table of per-partition counts gives each partition its
starting offset. The sorted rows are checkpointed first, so the sampled range
bounds and the positions are fixed before they are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def rank_rows(
    df: DataFrame,
    order: Sequence[str],
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row within its group under ``order``.

    ``order`` holds SQL sort expressions such as ``"score DESC"`` and must be
    a total order within a group (end it with a unique key). A group may be
    any size: a large group spans several partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.expr(g) for g in group_by] + [_sort_key(o) for o in order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .selectExpr("*", "spark_partition_id() AS _pid", "monotonically_increasing_id() AS _pos")
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid", *group_by).agg(F.expr("count(1) AS _n"), F.expr("min(_pos) AS _first"))
    part = f"PARTITION BY {', '.join(group_by)} " if group_by else ""
    offsets = counts.selectExpr(
        "*",
        f"coalesce(sum(_n) OVER ({part}ORDER BY _pid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset",
    ).drop("_n")
    joined = tagged.join(offsets, ["_pid", *group_by])
    return joined.selectExpr("*", f"CAST(_offset + _pos - _first + 1 AS INT) AS {rank_col}").drop(
        "_pid", "_pos", "_offset", "_first"
    )


def _sort_key(text: str):
    """A sort expression such as ``"round(score, 6) DESC"`` as a Column."""
    t = text.strip()
    upper = t.upper()
    if upper.endswith(" DESC"):
        return F.expr(t[:-5]).desc()
    if upper.endswith(" ASC"):
        return F.expr(t[:-4]).asc()
    return F.expr(t).asc()
