"""The trie of all conversation prefixes: who shares which beginning, and what storing it once would save.

A node stands for the first turns of at least one conversation. Every turn
becomes a key of fixed length, a conversation the sequence of its turns' keys,
and equal sequences are counted before anything else. The sequences are sorted
and cut into shards by range. A shard numbers its turn keys and puts its
sequences into a ternary search tree, the median first, so that the tree stays
balanced although they come sorted; one pass over its nodes, children first,
adds up members, leaves and savings. Shards work through their range a block at
a time. Only nodes on the path between two neighbouring blocks occur in both;
each block leaves out what the one before has counted, so these boundary nodes
are merged by adding them up.

A null role or text counts as empty. Turns are ordered by number, null first,
and by their keys where numbers are equal; a repeated row is a repeated turn.
Rows without a conversation id are left out. No conversations make no nodes. A
conversation's keys (20 bytes a turn) have to fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

UNIT = 20  # bytes of a turn's key: an MD5 digest and the number of characters
BLOCK_BYTES = 8_000_000  # sequences put into one tree at a time
IDS = 4096  # conversation ids written into one piece of text

NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved long, boundary boolean"
)


def turn_keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, unit) for conversations (conv_id, turn, role, text); ``unit`` tells apart role and text."""
    role, text = "coalesce(role, '')", "coalesce(text, '')"
    return conversations.where("conv_id IS NOT NULL").selectExpr(
        "CAST(conv_id AS LONG) AS conv_id", "turn",
        f"unhex(concat(md5(concat(octet_length({role}), ':', {role}, {text})), lpad(hex(char_length({text})), 8, '0'))) AS unit",
    )


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(middle + 1, stop), (start, middle)]


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences have in common at their beginning; -1 where there is no sequence."""
    if a is None or b is None:
        return -1
    n = 0
    while n < min(len(a), len(b)) and a[n : n + UNIT] == b[n : n + UNIT]:
        n += UNIT
    return n // UNIT


def trie_nodes(block: list[tuple[bytes, int, int]], before: bytes | None, after: bytes | None) -> list[tuple]:
    """Nodes (as ``NODE``) of a block of (sequence, members, smallest id), sorted, between its neighbouring sequences."""
    units = sorted({s[i : i + UNIT] for s, _, _ in block for i in range(0, len(s), UNIT)})
    codes = {unit: code for code, unit in enumerate(units)}
    # One entry per node; node 0 is the root, and 0 also says that a link leads nowhere.
    split, less, more, below, up, depth, chars = [-1], [0], [0], [0], [0], [0], [0]
    keys, members, lowest = [hashlib.md5(b"").digest()], [0], [2**63 - 1]
    paths = {0: [0], len(block) - 1: [0]}
    for i in median_order(len(block)):
        sequence, count, conv_id = block[i]
        node, digest = 0, hashlib.md5()
        for start in range(0, len(sequence), UNIT):
            unit = sequence[start : start + UNIT]
            code = codes[unit]
            digest.update(unit)
            links, owner = below, node
            while links[owner] and split[links[owner]] != code:
                owner = links[owner]
                links = less if code < split[owner] else more
            if not links[owner]:
                links[owner] = len(split)
                for column, value in (
                    (split, code), (less, 0), (more, 0), (below, 0), (up, node), (depth, depth[node] + 1),
                    (chars, int.from_bytes(unit[-4:])), (keys, digest.digest()), (members, 0), (lowest, 2**63 - 1),
                ):
                    column.append(value)
            node = links[owner]
            if i in paths:
                paths[i].append(node)
        members[node], lowest[node] = count, conv_id
    counted = set(paths[0][: shared_turns(before, block[0][0]) + 1])
    going_on = paths[len(block) - 1][: shared_turns(block[-1][0], after) + 1]
    boundary = counted.union(going_on)
    children, leaves, saved = [0] * len(split), [0] * len(split), [0] * len(split)
    for node in range(len(split) - 1, -1, -1):  # children were added after their parents
        new = node not in counted
        leaves[node] += not below[node] and not (going_on and node == going_on[-1] and len(after) > depth[node] * UNIT)
        saved[node] += (members[node] - new) * chars[node]
        if node:
            parent = up[node]
            members[parent] += members[node]
            lowest[parent] = min(lowest[parent], lowest[node])
            children[parent] += new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    return [
        (
            keys[n], keys[up[n]] if n else None, lowest[n], depth[n], lowest[up[n]] if n and up[n] not in boundary else None,
            members[n], children[n], leaves[n], saved[n], n in boundary,
        )
        for n in range(len(split))
    ]


def _end_digests(members: DataFrame) -> DataFrame:
    """(key, ends_sha256) for (key, conv_id): a digest over each key's ids in order, joined by commas.

    Ids are first joined in pieces of up to ``IDS``, wherever they lie; the digest then runs over a key's pieces
    one after the other, so no list of ids is ever held whole.
    """
    pieces = members.groupBy("key", F.expr(f"floor(conv_id / {IDS}D)").alias("piece")).agg(
        F.expr("array_join(array_sort(collect_list(conv_id)), ',')").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(ids.encode())
            yield _batch(done, "key binary, ends_sha256 string")
        if last is not None:
            yield _batch([(last, digest.hexdigest())], "key binary, ends_sha256 string")

    ordered = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")
    return ordered.mapInArrow(run, "key binary, ends_sha256 string")


TYPES = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=TYPES[kind]) for values, (_, kind) in zip(columns, fields, strict=True)],
        names=[name for name, _ in fields],
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every beginning that conversations share or have; ``turns`` as :func:`turn_keys` returns them.

    conv_id (the smallest member's), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves,
    saved_tokens (characters that one copy of each node would save below and at it) and ends_sha256 (digest of the
    ids of the conversations that end there). ``conversations`` (conv_id) may name some that have no turns.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ordered = "array_sort(collect_list(struct(turn IS NOT NULL AS known, turn, unit)))"
    if conversations is not None:
        none = conversations.where("conv_id IS NOT NULL").selectExpr(
            "CAST(conv_id AS LONG) AS conv_id", "NULL AS turn", "CAST(NULL AS BINARY) AS unit"
        )
        turns = turns.unionByName(none.distinct())
    whole = turns.groupBy("conv_id").agg(F.expr(f"transform(filter({ordered}, t -> t.unit IS NOT NULL), t -> hex(t.unit))").alias("units"))
    whole = whole.selectExpr("conv_id", "unhex(array_join(units, '')) AS sequence").checkpoint()
    distinct = whole.groupBy("sequence").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
    shards = distinct.repartitionByRange("sequence").sortWithinPartitions("sequence").checkpoint()
    # Two sequences a shard, by which it knows where its neighbours end and begin.
    ends = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("sequence").alias("a"), F.max("sequence").alias("b"))
    ranges = [(row.shard, bytes(row.a), bytes(row.b)) for row in ends.orderBy("shard").collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        before = max(((s, b) for s, _, b in ranges if s < shard), default=(0, None))[1]
        after = min(((s, a) for s, a, _ in ranges if s > shard), default=(0, None))[1]
        block, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > BLOCK_BYTES:
                    yield _batch(trie_nodes(block, before, row[0]), NODE)
                    before, block, size = block[-1][0], [], 0
                block.append(row)
                size += len(row[0]) + UNIT
        if block:
            yield _batch(trie_nodes(block, before, after), NODE)

    found = shards.select("sequence", "members", "conv_id").mapInArrow(run, NODE).checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    merged = found.where("boundary").groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    inner = found.where("NOT boundary").drop("boundary")
    parents = merged.selectExpr("key AS parent_key", "conv_id AS parent_conv_id")
    open_ = inner.where("parent_conv_id IS NULL AND parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged)
    nodes = inner.where("parent_conv_id IS NOT NULL OR parent_key IS NULL").unionByName(open_.join(parents, "parent_key", "left"))
    digests = _end_digests(whole.selectExpr("unhex(md5(sequence)) AS key", "conv_id"))
    return nodes.join(digests, "key", "left").selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
