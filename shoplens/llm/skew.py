"""Joins whose frequent keys are known beforehand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key is frequent that holds more than one in so many rows


def join_counted(rows: DataFrame, facts: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per key and how many ``rows`` have it in ``count``.

    Frequent keys, of which there can be no more than ``HOT_SHARE``, are sent to where their rows are; only the
    others are shuffled, so that no task gets more than its share. Both inputs are read twice: pass stored ones.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    hot = F.expr(f"{count} > {total // HOT_SHARE + 1}")
    frequent = F.broadcast(facts.where(hot))
    others = rows.join(F.broadcast(facts.where(hot).select(*keys)), list(keys), "left_anti")
    return rows.join(frequent, list(keys)).unionByName(others.join(facts.where(~hot), list(keys)))
