"""Near-duplicate texts by SimHash, compared bit plane by bit plane.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at
most ``radius`` bits are linked, and links are followed to whole groups. Equal
fingerprints are merged first. The others meet in buckets: of ``radius + 2``
bands of bits at least two are untouched between linked fingerprints, so one
bucket for each pair of bands loses no link. Within a bucket the fingerprints
lie as vertical bit planes, 64 of them to a machine word; carry-save counters
add up the differing bits of all of them at once and a block is abandoned when
all its distances exceed the radius. A bucket passes on one link per member,
not its pairs. A very large bucket is cut into parts, and every two parts are
compared.

Null and empty texts have no words and the fingerprint zero, linked like any
other. Repeated rows belong to one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import free_names, matched_rows, spaced_words, text_key, utf8
from shoplens.operators.components import connected_components
from shoplens.session import ensure_checkpoint_dir

SEED = 42
PART = 8192  # members of a bucket compared in one piece
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a text: a bit is set if more than half of its shingles' XXH64 hashes have it set."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle - 1 :] or ends[-1:]
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, last, strict=False)], dtype=np.uint64)
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 15):
        block = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view(np.uint64)[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 to a word; the last word is filled with zeros."""
    bits = np.zeros((64, -(-len(prints) // 64) * 64), dtype=np.uint8)
    bits[:, : len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def within(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Bitmaps, a row per query, of the fingerprints in ``planes`` at most ``radius`` bits away.

    The counters start so that they overflow exactly at ``radius`` + 1.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    shape = (len(queries), planes.shape[1])
    counter = [np.full(shape, ONES if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
    over = np.zeros(shape, dtype=np.uint64)
    for b in range(64):
        flip = np.where(queries >> np.uint64(b) & np.uint64(1), ONES, np.uint64(0))
        carry = planes[b] ^ flip[:, None]
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if b % 8 == 7 and (over == ONES).all():
            break
    return ~over


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of near fingerprints, one fewer than the group has members."""
    planes, root = bit_planes(prints), np.arange(len(prints))
    members, roots = [], []
    for at in range(0, len(prints), 256):
        near = within(planes, prints[at : at + 256], radius)
        for row in near[np.bitwise_count(near).sum(axis=1) > 1]:
            bits = np.unpackbits(row.view(np.uint8), bitorder="little")[: len(prints)]
            first, *others = np.unique(root[np.flatnonzero(bits)])
            for other in others:
                members.append(other)
                roots.append(first)
                root[root == other] = first
    return prints[np.array(members, dtype=np.int64)], prints[np.array(roots, dtype=np.int64)]


def _compare_buckets(radius: int):
    """Links within each run of equal keys; runs may continue over batches."""

    def links(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.diff(key)) + 1
        starts, stops = np.concatenate([[0], bounds]), np.concatenate([bounds, [len(key)]])
        size = stops - starts
        two = starts[size == 2]
        near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius
        a, b = [prints[two][near]], [prints[two + 1][near]]
        for i in np.flatnonzero(size > 2):
            x, y = spanning_links(prints[starts[i] : stops[i]], radius)
            a.append(x)
            b.append(y)
        columns = [np.concatenate(x).view(np.int64) for x in (a, b)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.concatenate([key, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fp").to_numpy().view(np.uint64)])
            done = int(np.searchsorted(key == key[-1], True))  # the last run may go on in the next batch
            if done:
                yield links(key[:done], prints[:done])
                key, prints = key[done:], prints[done:]
        if len(key):
            yield links(key, prints)

    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (distinct, column ``fp``) within ``radius`` bits of each other."""
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    band = [f"shiftright(fp, {lo}) & {(1 << (hi - lo)) - 1}L" for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = ", ".join(f"xxhash64({n}, {band[i]}, {band[j]})" for n, (i, j) in enumerate(combinations(range(bands), 2)))
    rows = prints.selectExpr("fp", f"explode(array({keys})) AS bucket")
    sizes = rows.groupBy("bucket").count().where("count > 1")
    cut = (
        rows.join(sizes, "bucket")
        .selectExpr("fp", "bucket", f"CAST(ceil(count / {PART}) AS INT) AS parts")
        .selectExpr("fp", "bucket", "parts", "pmod(xxhash64(fp, 7), parts) AS part")
        .selectExpr("fp", "bucket", "part", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr("fp", "xxhash64(bucket, least(part, other), greatest(part, other)) AS key")
    )
    return cut.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_buckets(radius), "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, fingerprint (as a signed long) and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included; null only where a whole group has null ids.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            prints = np.fromiter((simhash(t, shingle) for t in utf8(column)), dtype=np.uint64, count=len(column))
            yield pa.array(prints.view(np.int64))

    rows = docs.select("doc_id", text_key().alias("text_key"), F.arrow_udf(run, "long")("text").alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(prints.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").selectExpr("fp", "first_id", "coalesce(root, fp) AS root")
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id", "root")
    return rows.join(groups, "fp").selectExpr("doc_id", "text_key", "fp AS fingerprint", "component_id", "root AS group")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Columns and texts stay as they are; of repeated rows with one id and text a single one stays.
    """
    groups = simhash_groups(docs, shingle, radius)
    first = F.expr("min(struct(doc_id IS NULL AS missing, doc_id, text_key))").alias("first")
    kept = groups.groupBy("group").agg(first).select("first.doc_id", "first.text_key")
    (own,) = free_names(docs, "own_key")
    rows = matched_rows(docs, kept, "left_semi").withColumn(own, text_key())
    return rows.dropDuplicates(["doc_id", own]).drop(own)
