"""A Merkle manifest: one hash for a whole table, and for every row a proof that it belongs to it.

Each row is hashed to a leaf. Within a group of rows, leaves stand in the order
of their key, and every ``fanout`` consecutive nodes are hashed to a node of the
next level until one is left, the group's root. The groups' roots, in the order
of the groups, make up a second tree whose root stands for the table.

Every level is one equijoin of the nodes with themselves: a node finds each
sibling at a place computed from its own (with two nodes to a parent, the place
with its last bit flipped), and the nodes in slot zero emit the parents. The
levels are stored, so that a lost task repeats one level only. Proofs are handed
down from the roots, each level joining the next smaller one, so their cost is
that of the last level. All work is done by Spark's own functions.

Null groups and null keys come first. Nulls and empty texts have different
leaves. Rows with equal keys are ordered by their leaves; equal rows each have a
place of their own. An empty table has no rows and thus no root. Columns of the
input keep their values whatever their names, unless the manifest adds one of
the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir, work_dir

ADDED = ("subroot", "root", "proof")
STEP = 6  # levels whose joins share a plan


def leaf_digest(values: Sequence[str]) -> Column:
    """SHA-256 over SQL expressions, each written as its length in bytes and its text, or ``-`` where null."""
    texts = [f"CAST({v} AS STRING)" for v in values]
    return F.expr(f"sha2(concat({', '.join(f'''coalesce(concat(octet_length({t}), ':', {t}), '-')''' for t in texts)}), 256)")


def _text(digest: str) -> str:
    return f"lower(hex({digest}))"


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf leads to by its proof; equal to the table's root if the row is the one that was hashed."""
    step = f"sha2(concat({_text('level.before')}, node, {_text('level.after')}), 256)"
    return F.expr(f"aggregate({proof}, {leaf}, (node, level) -> {step})")


def siblings_of(proof: str = "proof") -> Column:
    """All digests of a proof, from the leaf's siblings to the root's children, as one text."""
    return F.expr(f"array_join(transform({proof}, level -> {_text('concat(level.before, level.after)')}), '')")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds ``before`` and ``after``: the digests of a node's siblings on its left and on its right, in order."""
    found = nodes
    for i in range(1, fanout):
        place = "at ^ 1" if fanout == 2 else f"at - at % {fanout} + (at + {i}) % {fanout}"
        other = nodes.selectExpr("part AS part_", "at AS at_", f"digest AS digest_{i}")
        found = found.join(other, F.expr(f"part = part_ AND {place} = at_"), "left").drop("part_", "at_")
    # The sibling in each slot, and nothing for the node itself and for slots that are not taken.
    slots = [
        f"coalesce({', '.join(f'if((at + {i}) % {fanout} = {slot}, digest_{i}, NULL)' for i in range(1, fanout))}, X'')"
        for slot in range(fanout)
    ]
    sides = (
        f"concat({', '.join(f'if({slot} {side} at % {fanout}, {digest}, X{chr(39) * 2})' for slot, digest in enumerate(slots))}) AS {name}"
        for name, side in (("before", "<"), ("after", ">"))
    )
    return found.selectExpr(*nodes.columns, *sides)


def _tree(leaves: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with ``top``, the root of their part, and ``path``, the siblings on the way there.

    ``leaves`` has part, at (0, 1, 2, ... within a part), digest and any other
    columns. A node in place 0 that has no sibling is its part's root.
    """
    spark, folder = leaves.sparkSession, work_dir(leaves.sparkSession, "merkle")
    last, levels, nodes = leaves.agg(F.max("at")).first()[0] or 0, [], leaves
    while True:
        path = f"{folder}/{len(levels)}"
        _with_siblings(nodes, fanout).write.parquet(path)
        levels.append(spark.read.parquet(path))
        if last == 0:
            break
        nodes = levels[-1].where(f"at % {fanout} = 0 AND (at > 0 OR after != X'')").selectExpr(
            "part", f"at DIV {fanout} AS at", f"unhex(sha2(concat({_text('digest')}, {_text('after')}), 256)) AS digest"
        )
        last //= fanout
    known = None
    for number, level in reversed([*enumerate(levels)]):
        own = [c for c in level.columns if c not in ("before", "after")]
        found = level.where("at = 0 AND after = X''").selectExpr(
            *own, "digest AS top", "CAST(array() AS ARRAY<STRUCT<before: BINARY, after: BINARY>>) AS path"
        )
        if known is not None:
            above = known.selectExpr("part", "at AS above", "top", "path AS rest")
            below = level.where("at > 0 OR after != X''").withColumn("above", F.expr(f"at DIV {fanout}"))
            found = found.unionAll(below.join(above, ["part", "above"]).selectExpr(
                *own, "top", "concat(array(struct(before, after)), rest) AS path"
            ))
        if number and number % STEP == 0:  # keeps the plan short, however many levels there are
            found.write.parquet(f"{folder}/paths_{number}")
            found = spark.read.parquet(f"{folder}/paths_{number}")
        known = found
    return known


def _places(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within ``part`` in the order of the columns ``order``.

    Rows are sorted into ranges; a part's rows are consecutive within a range, so it is enough to know how many
    of them earlier ranges hold.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    placed = ordered.selectExpr("*", "spark_partition_id() AS range", "monotonically_increasing_id() AS place").checkpoint()
    pieces = placed.groupBy("part", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = pieces.select("part", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(begins, ["part", "range"]).withColumn("at", F.expr("place + shift")).drop("range", "place", "shift")


def with_manifest(rows: DataFrame, leaf: str, group: str, key: str, fanout: int = 2) -> DataFrame:
    """``rows`` with their group's root (``subroot``), the table's ``root`` and each row's ``proof``.

    ``leaf`` is the column of leaf digests. A proof lists, level by level, the
    digests ``before`` and ``after`` the row's own node under their parent.
    """
    part = f"coalesce(concat('=', CAST(`{group}` AS STRING)), '') AS part"
    kept = [c for c in rows.columns if c not in (*ADDED, leaf)]
    packed = rows.selectExpr(
        part, f"`{key}` AS key", f"unhex(`{leaf}`) AS digest", f"struct({', '.join(f'`{c}`' for c in kept)}) AS row"
    )
    leaves = _tree(_places(packed, ["key", "digest"]).drop("key"), fanout)
    tops = leaves.where("at = 0").selectExpr("'' AS part", "part AS member", "top AS digest")
    table = _tree(_places(tops, ["member"]), fanout).selectExpr("member AS part", "top AS root", "path AS rest")
    return leaves.join(table, "part").select(
        "row.*", F.expr(_text("digest")).alias(leaf), F.expr(_text("top")).alias("subroot"),
        F.expr(_text("root")).alias("root"), F.expr("concat(path, rest)").alias("proof"),
    )
