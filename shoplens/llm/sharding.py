"""Splits a table over weighted shards by rendezvous hashing of a stable record key.

Every shard bids for every key with ``-weight / ln(u)``, u being a hash of key
and shard name in (0, 1); the highest bid wins. A key's shard thus depends on
the key and the shards alone, shares follow the weights, and a further shard
takes over only the keys it now wins; no key moves between old shards. All work
is done by Spark's own functions.

A null key counts as one key of its own. Rows with equal keys share a shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def rendezvous_shard(key: str, weights: Mapping[int, float]) -> Column:
    """Number of the shard that wins column ``key``; shards without a positive weight take part in nothing."""
    bids = ", ".join(
        f"struct(-{float(w)!r}D / ln((shiftrightunsigned(xxhash64(k, {int(shard)}), 11) + 0.5D) / 9007199254740992D) AS bid,"
        f" {int(shard)} AS shard)"
        for shard, w in weights.items()
        if w > 0
    )
    if not bids:
        raise ValueError("At least one shard needs a positive weight.")
    # The key is hashed once; each bid hashes eight bytes, however long the key is.
    return F.expr(f"array_max(transform(array(xxhash64(CAST(`{key}` AS STRING))), k -> array_max(array({bids}))).shard)")


def number_slots(rows: DataFrame, shard: str, slot: str) -> DataFrame:
    """``rows`` with places 0, 1, 2, ... within each value of ``shard``, without gathering a shard anywhere.

    Rows are numbered within each piece of the input that falls into a shard,
    and every piece begins where the shard's earlier pieces end. The rows are
    stored first, so that both steps see the same pieces.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.withColumns(
        {"_piece": F.expr("shiftright(monotonically_increasing_id(), 33)"), "_place": F.monotonically_increasing_id()}
    ).checkpoint()
    sizes = placed.groupBy(shard, "_piece").count()
    before = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(shard, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    within = F.row_number().over(Window.partitionBy(shard, "_piece").orderBy("_place"))
    numbered = placed.withColumn("_within", within).join(begins, [shard, "_piece"])
    return numbered.withColumn(slot, F.expr("_begin + _within - 1")).drop("_piece", "_place", "_begin", "_within")


def assign_shards(docs: DataFrame, key: str, weights: Mapping[int, float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``docs`` with each row's shard and its gapless place in it."""
    return number_slots(docs.withColumn(shard, rendezvous_shard(key, weights)), shard, slot)
