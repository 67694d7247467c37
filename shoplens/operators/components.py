"""Connected components of a large graph by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def _nearest(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with ``m``, the smallest of a and all its partners; combined before the shuffle."""
    least = pairs.groupBy("a").agg(F.expr("least(min(b), a)").alias("m"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node named in ``edges`` (columns a, b); root is the smallest node it reaches.

    Alternates two star steps until nothing changes: every node first hands its
    larger partners, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the graph's size, and no step
    gathers a node's partners in one place. Self links and nulls are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    seen = None
    while True:
        both = links.unionAll(links.selectExpr("b AS a", "a AS b"))
        links = _nearest(both).where("b > a").selectExpr("b AS a", "m AS b").where("a != b").distinct()
        down = _nearest(links)
        links = down.selectExpr("b AS a", "m AS b").unionAll(down.selectExpr("a", "m AS b")).where("a != b").distinct()
        links = links.checkpoint()
        state = links.selectExpr("count(*) AS n", "bit_xor(xxhash64(a, b)) AS x", "sum(hash(a, b)) AS s").first()
        if state == seen:
            roots = links.selectExpr("a AS node", "b AS root")
            return roots.unionAll(links.selectExpr("b AS node", "b AS root").distinct())
        seen = state
