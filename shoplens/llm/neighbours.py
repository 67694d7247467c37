"""Approximate nearest neighbours by stable low-dimensional projections.

Vectors are projected to ``PROJECTED`` Gaussian directions. The squared ratio of
projected to true distance then follows a chi-square distribution, so once the
next projected neighbour lies so far out that the chi-square test finds it
unlikely to hide a true neighbour nearer than the k-th best verified one, the
search may stop. A kd-tree over the projections, its planes fitted on a bounded
sample, deals all vectors into cells; within a cell a finer kd-tree yields
projected neighbours leaf by leaf, and each is verified by its true distance.

A query is answered in two steps. Its own cell gives k neighbours and with
them a radius; the test turns this into a reach in the projection, and only
cells within that reach are searched. Cells are cut into blocks of bounded
size. Equal vectors are indexed as one entry with their smallest ids, as many
as any answer can hold, which keeps ties exact.

Vectors that are null, zero, or hold null or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

PROJECTED = 8
SURE = 0.995  # chance of the stopping test that a true neighbour has been seen
SAMPLE = 20_000  # vectors on which the planes are fitted
BLOCK = 20_000  # most distinct vectors, and most queries, worked on together
LEAF = 64


def chi_square_quantile(p: float, degrees: int) -> float:
    """Quantile of the chi-square distribution for an even number of degrees of freedom, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        term = total = exp(-x / 2)
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - total < p else (low, x)
    return high


REACH = chi_square_quantile(SURE, PROJECTED)


@dataclass
class Cells:
    """Projection and a balanced kd-tree whose leaves are the cells; lows and highs bound each cell."""

    directions: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    depth: int
    low: np.ndarray
    high: np.ndarray

    def place(self, points: np.ndarray) -> np.ndarray:
        """Cell of each projected point."""
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - (2**self.depth - 1)

    def gap(self, points: np.ndarray) -> np.ndarray:
        """Squared projected distance of each point to each cell."""
        out = np.zeros((len(points), len(self.low)))
        for j in range(points.shape[1]):
            x = points[:, j, None]
            out += np.maximum(np.maximum(self.low[:, j] - x, x - self.high[:, j]), 0) ** 2
        return out


def fit_cells(sample: np.ndarray, cells: int, seed: int = 11) -> Cells:
    """Median cuts along the widest axis, down to about ``cells`` cells."""
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], PROJECTED))
    points = sample @ directions
    depth = max(0, int(np.ceil(np.log2(max(1, cells)))))
    axis, cut = np.zeros(2**depth - 1, dtype=np.int64), np.zeros(2**depth - 1)
    low, high = np.full((2 ** (depth + 1) - 1, PROJECTED), -np.inf), np.full((2 ** (depth + 1) - 1, PROJECTED), np.inf)
    members = {0: np.arange(len(points))}
    for node in range(len(axis)):
        where = members.pop(node)
        own = points[where]
        axis[node] = np.argmax(np.ptp(own, axis=0)) if len(own) else node % PROJECTED
        cut[node] = np.median(own[:, axis[node]]) if len(own) else 0.0
        for side in (1, 2):
            child = 2 * node + side
            low[child], high[child] = low[node], high[node]
        high[2 * node + 1, axis[node]] = cut[node]
        low[2 * node + 2, axis[node]] = cut[node]
        above = own[:, axis[node]] > cut[node]
        members[2 * node + 1], members[2 * node + 2] = where[~above], where[above]
    return Cells(directions, axis, cut, depth, low[len(axis) :], high[len(axis) :])


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of a block in the leaves of a kd-tree of its own."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        axis = np.argmax(np.ptp(points[rows], axis=0))
        order = rows[np.argsort(points[rows, axis], kind="stable")]
        todo += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def search_block(vectors: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int, cells: Cells):
    """(query, row, squared distance): up to k nearest rows of the block for each query.

    ``bound`` is the squared distance within which k neighbours are already known (infinite: none).
    """
    points, asked = vectors @ cells.directions, queries @ cells.directions
    own = [rows for rows in leaves(points) if len(rows)]
    low = np.array([points[rows].min(axis=0) for rows in own])
    high = np.array([points[rows].max(axis=0) for rows in own])
    found = []
    for q, (query, point) in enumerate(zip(queries, asked, strict=True)):
        gap = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)
        order = np.argsort(gap, kind="stable")
        rows, distance, kth, at = np.zeros(0, dtype=np.int64), np.zeros(0), bound[q], 0
        while at < len(order) and gap[order[at]] <= REACH * kth:
            more = np.concatenate([own[i] for i in order[at : at + 16]])
            at += 16
            rows = np.concatenate([rows, more])
            distance = np.concatenate([distance, ((vectors[more] - query) ** 2).sum(axis=1)])
            if len(rows) > k:
                best = np.argpartition(distance, k - 1)[:k]
                best = np.flatnonzero(distance <= distance[best].max())  # ties stay until ids decide
                rows, distance = rows[best], distance[best]
            if len(rows) >= k:
                kth = min(kth, distance.max())
        found.append((np.full(len(rows), q), rows, distance))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(vectors: DataFrame, queries: str, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest other rows of every row that meets the condition ``queries``.

    Returns query_id, rank (from 1), ``key`` of the neighbour and score, the Euclidean distance in double
    precision; ties go to the smaller key. Fewer rows come back where fewer candidates exist. Null keys take no part.
    At most about ``block`` distinct vectors, and as many queries, are worked on together.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = (
        f"`{key}` IS NOT NULL AND `{vector}` IS NOT NULL AND exists(`{vector}`, x -> x != 0)"
        f" AND forall(`{vector}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    rows = vectors.where(usable).selectExpr(f"`{key}` AS id", f"transform(`{vector}`, x -> double(x) + 0D) AS v", f"{queries} AS asks")
    # An answer holds at most k of several equal vectors, and one more may be the query itself.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    entries = (
        rows.select("id", "v").distinct().withColumn("n", first).where(f"n <= {k + 1}")
        .groupBy("v").agg(F.expr("array_sort(collect_list(id)) AS ids"), F.expr("min(id) AS entry"))
    ).checkpoint()
    total = entries.count()
    if not total:
        return rows.selectExpr("id AS query_id", "1 AS rank", f"id AS `{key}`", "0D AS score").limit(0)
    share = min(1.0, SAMPLE / total)
    sample = entries.where(f"pmod(xxhash64(entry), 1000000) < {share * 1_000_000}").select("v").limit(2 * SAMPLE).toPandas()
    cells = fit_cells(np.array((sample if len(sample) else entries.select("v").limit(1).toPandas())["v"].tolist()),
                      min(1024, -(-total // block)))

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            yield pd.Series(cells.place(np.array(v.tolist()).reshape(-1, len(cells.directions)) @ cells.directions))

    def reached(v: pd.Series, bound: pd.Series) -> pd.Series:
        points = np.array(v.tolist()).reshape(-1, len(cells.directions)) @ cells.directions
        near = cells.gap(points) <= REACH * bound.to_numpy()[:, None]
        return pd.Series([np.flatnonzero(row) for row in near], dtype=object)

    cell = F.pandas_udf(place, "long")
    indexed = entries.withColumn("cell", cell("v")).checkpoint()
    asked = rows.where("asks").selectExpr("v AS point").distinct()
    asked = asked.withColumn("cell", cell("point")).withColumn("query", F.expr("xxhash64(point)")).checkpoint()
    parts = indexed.groupBy("cell").agg(F.expr(f"int(ceil(count(*) / {block})) AS blocks"))
    indexed = indexed.join(parts, "cell").withColumn("block", F.expr("int(pmod(xxhash64(entry), blocks))"))
    slices = -(-asked.count() // block)

    def search(of: DataFrame) -> DataFrame:
        """The k best entries of each (query, cell) pair in ``of``; blocks and slices of queries meet in turn."""
        left = indexed.withColumn("slice", F.explode(F.expr(f"sequence(0, {max(0, slices - 1)})")))
        right = (
            of.join(parts, "cell").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("slice", F.expr(f"int(pmod(query, {max(1, slices)}))"))
        )
        on = ["cell", "block", "slice"]

        def pair(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
            if not len(a) or not len(b):
                return pd.DataFrame({"query": [], "ids": pd.Series([], dtype=object), "d": []})
            q, r, d = search_block(np.array(a["v"].tolist()), np.array(b["point"].tolist()), b["bound"].to_numpy(), k + 1, cells)
            return pd.DataFrame({"query": b["query"].to_numpy()[q], "ids": a["ids"].to_numpy()[r], "d": np.sqrt(d)})

        found = left.select(*on, "v", "ids").groupBy(*on).cogroup(right.select(*on, "point", "query", "bound").groupBy(*on))
        return found.applyInPandas(pair, "query long, ids array<long>, d double")

    own = search(asked.withColumn("bound", F.lit(float("inf")))).checkpoint()
    ranked = own.selectExpr("query", "explode(ids) AS id", "d").withColumn(
        "n", F.row_number().over(Window.partitionBy("query").orderBy("d", "id")))
    radius = ranked.where(f"n = {k + 1}").selectExpr("query", "d * d AS bound")
    further = (
        asked.withColumnRenamed("cell", "home").join(radius, "query", "left")
        .withColumn("bound", F.expr("coalesce(bound, double('infinity'))"))
        .withColumn("cell", F.explode(F.pandas_udf(reached, "array<long>")("point", "bound"))).where("cell != home")
    )
    both = own.unionAll(search(further.drop("home"))).selectExpr("query", "explode(ids) AS near", "d")
    best = both.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("d", "near"))).where(f"n <= {k + 1}")
    answers = rows.where("asks").selectExpr("id AS query_id", "xxhash64(v) AS query").distinct().join(best, "query").where("near != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("d", "near"))
    return answers.withColumn("rank", rank).where(f"rank <= {k}").selectExpr("query_id", "rank", f"near AS `{key}`", "d AS score")
