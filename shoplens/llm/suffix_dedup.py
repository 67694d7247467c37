"""Removes every string of a given length that starts at more than one place, in any document or the same one.

This is what neighbours in a suffix array with a long common prefix show. Nothing
here holds all suffixes, which would take many times the corpus: some are sorted
first, and the order of those between is induced from them.

*Samples.* Every string of ``length`` bytes chooses the eight bytes in it with
the smallest hash; equal strings choose alike. The strings that chose one place
are taken in blocks of neighbouring starts. All strings of a block have a core in
common, and the hash of the core is the block's name.

*Induction.* Blocks are tuples of a name and the bytes around the core. Spark
sorts them, on disk where they exceed memory. A block whose name occurs once holds no
repeat; equal tuples repeat in all their strings. Blocks that share the name only
are split: the parts' names, for longer cores, are made from the old name and the
bytes that join it, until the common core is as long as the strings themselves.
Only the ends of repeated passages get that far, one tuple for equal ones.

Texts are taken as UTF-8 bytes, null as empty. Texts shorter than ``length`` stay
as they are. A row that is repeated with its id and text repeats itself as any
other copy does. Very long texts are read in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.decontaminate import filter_of, passing
from shoplens.llm.skew import join_counted
from shoplens.llm.text import text_key, utf8
from shoplens.session import work_dir

SPLIT = 7  # parts that a block is split into
GRAM = 8  # bytes whose hash makes a place a sample
PIECE = 1 << 20  # starts looked at together
BLOCK = pa.struct([("at", pa.int32()), ("name", pa.int64()), ("whole", pa.int64())])
PLACE = ("doc_id", "text_key", "at")


def block_sizes(length: int) -> list[int]:
    """Starts in a block, from the first blocks to single strings."""
    sizes = [1]
    while sizes[0] * SPLIT <= length // 3:
        sizes.insert(0, sizes[0] * SPLIT)
    return sizes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64, and a random number for every byte value."""
    base = 0x9E3779B97F4A7C15
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, factor, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return *both, np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chosen(text: bytes, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, where the first of its eight bytes with the smallest hash begin."""
    grams = np.ndarray(len(text) - GRAM + 1, dtype="<u8", buffer=text, strides=(1,))
    order = (_mixed(grams) >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
    width = length - GRAM + 1
    rows = -(-len(order) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(order)] = order
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    back = np.minimum.accumulate(table, axis=1).ravel()
    n = len(text) - length + 1
    return (np.minimum(ahead[:n], back[width - 1 : width - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)


def blocks(text: bytes, length: int, size: int) -> np.ndarray:
    """(first start, name, hash of the whole block) of all blocks of a text; the first start may lie before it."""
    found, last = [np.zeros((0, 3), dtype=np.int64)], len(text) - length
    for piece in range(0, last + 1, PIECE):
        begin = max(0, piece - size)
        part = text[begin : piece + PIECE + length + size]
        starts = np.arange(piece, min(last + 1, piece + PIECE)) - begin
        place = chosen(part, length)[starts]
        first = np.unique(place - ((place - starts) // size + 1) * size + 1)
        power, inverse, values = _powers(PIECE + length + 2 * size + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[np.frombuffer(part, dtype=np.uint8)] * power[: len(part)], out=sums[1:])
        low, high = np.maximum(first, 0), np.minimum(first + size - 1 + length, len(part))
        name = _mixed((sums[first + length] - sums[first + size - 1]) * inverse[first + size - 1])
        # Blocks that the text's ends cut short differ from whole ones.
        cut = ((low - first) * (size + length) + (high - first)).astype(np.uint64)
        whole = _mixed((sums[high] - sums[low]) * inverse[low] + _mixed(cut))
        found.append(np.stack([first + begin, name.view(np.int64), whole.view(np.int64)], axis=1))
    every = np.concatenate(found)
    return every[np.unique(every[:, 0], return_index=True)[1]]


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read again."""
    path = work_dir(rows.sparkSession, "suffixes")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filter_for(keys: DataFrame, key: str) -> Broadcast:
    """A bit map of fixed size that all values of ``key`` pass, and some others."""
    return keys.sparkSession.sparkContext.broadcast(filter_of(keys.select(F.col(key).alias("word"))))


def block_names(docs: DataFrame, length: int, size: int) -> DataFrame:
    """(name): the names of all blocks of all texts."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [blocks(text, length, size)[:, 1] for text in utf8(column)]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), type=pa.int32()), pa.array(np.concatenate(found)))

    return docs.select(F.explode(F.arrow_udf(run, "array<bigint>")("text")).alias("name"))


def sampled_blocks(docs: DataFrame, length: int, size: int, names: Broadcast) -> DataFrame:
    """(doc_id, text_key, at, name, whole) of the blocks of all texts whose names pass the filter."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [blocks(text, length, size) for text in utf8(column)]
            found = [b[passing(names.value, b[:, 1])] for b in found]
            offsets = pa.array(np.cumsum([0, *map(len, found)]), type=pa.int32())
            values = np.concatenate(found)
            fields = [pa.array(values[:, i], type=pa.int64()).cast(field.type) for i, field in enumerate(BLOCK)]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(BLOCK)))

    cut = F.arrow_udf(run, "array<struct<at:int, name:bigint, whole:bigint>>")("text")
    return docs.select("doc_id", text_key().alias("text_key"), cut.alias("blocks")).selectExpr("doc_id", "text_key", "inline(blocks)")


def compared(blocks_: DataFrame) -> DataFrame:
    """The blocks that matter further, with ``same`` (it repeats as a whole) and ``open`` (parts of it may repeat).

    Of equal blocks one stays open, for those that share the name with it.
    """
    pick = f"xxhash64({', '.join(PLACE)})"
    equal = stored(blocks_.groupBy("name", "whole").agg(F.count("*").alias("n"), F.expr(f"min({pick}) AS pick")))
    names = stored(equal.groupBy("name").agg(F.count("*").alias("kinds"), F.sum("n").alias("found")).where("found > 1"))
    facts = stored(join_counted(equal, names, ["name"], "kinds").drop("found").where("n > 1 OR kinds > 1"))
    marked = join_counted(blocks_, facts, ["name", "whole"], "n")
    return marked.withColumns({"same": F.expr("n > 1"), "open": F.expr(f"kinds > 1 AND {pick} = pick")}).drop("n", "kinds", "pick")


def _around(texts: pa.Array, places: pa.Array, length: int, size: int) -> pa.Array:
    """For every place the bytes before and after its block's core."""
    sides = []
    for text, found in zip(utf8(texts), places, strict=True):
        sides.append([
            {"at": p["at"], "name": p["name"],
             "left": text[max(0, p["at"]) : p["at"] + size - 1], "right": text[p["at"] + length : p["at"] + length + size - 1]}
            for p in found.as_py()
        ])
    kind = pa.struct([("at", pa.int32()), ("name", pa.int64()), ("left", pa.binary()), ("right", pa.binary())])
    return pa.array(sides, type=pa.list_(kind))


def with_places(docs: DataFrame, places: DataFrame, fields: str, others: bool) -> DataFrame:
    """``docs`` (with text_key) and ``places``: each row's own places as an array of structs of ``fields``.

    Texts without any place are left where they are, as far as a filter can tell; with ``others``, they are kept.
    """
    mine = places.groupBy("doc_id", "text_key").agg(F.expr(f"collect_list(struct({fields})) AS places"))
    mine = stored(mine.withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"}))
    keys = filter_for(mine, "own_key")
    concerned = F.arrow_udf(lambda column: pa.array(passing(keys.value, column.to_numpy())), "boolean")("text_key")
    on = F.expr("text_key = own_key AND doc_id <=> own_id")
    found = docs.where(concerned).join(mine, on, "left" if others else "inner").drop("own_id", "own_key")
    if others:
        found = found.unionByName(docs.where(~concerned).withColumn("places", F.lit(None).cast(mine.schema["places"].dataType)))
    return found


def split(tuples: DataFrame, size: int) -> DataFrame:
    """The parts of blocks of ``size`` starts, named after their own, longer cores."""
    part = size // SPLIT
    # Part i begins i * part starts later; its core reaches further to the left by ``before`` and to the right by ``i * part``.
    return (
        tuples.withColumn("i", F.expr(f"explode(sequence(0, {SPLIT - 1}))"))
        .withColumns({"before": F.expr(f"{size - part} - i * {part}"), "rest": F.expr(f"octet_length(left) - ({size - part} - i * {part})")})
        .where(f"rest >= 0 AND octet_length(right) >= i * {part}")
        .selectExpr(
            "doc_id", "text_key", f"at + i * {part} AS at",
            f"unhex(md5(concat(name, unhex(hex(i)), substring(left, rest + 1, before), substring(right, 1, i * {part})))) AS name",
            f"substring(left, greatest(rest - {part - 1}, 0) + 1, least(rest, {part - 1})) AS left",
            f"substring(right, i * {part} + 1, {part - 1}) AS right",
        )
        .withColumn("whole", F.expr("xxhash64(left, right)"))
    )


def repeated_starts(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, text_key, at, size): runs of ``size`` starts from ``at`` whose strings all start elsewhere too.

    A run may reach beyond the places where a string fits into the text.
    """
    size, *smaller = block_sizes(length)
    names = stored(block_names(docs, length, size).groupBy("name").count().where("count > 1").select("name"))
    found = stored(compared(stored(sampled_blocks(docs, length, size, filter_for(names, "name")))))
    repeated = [found.where("same").selectExpr(*PLACE, f"{size} AS size")]
    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    sides = F.arrow_udf(
        lambda texts, places: _around(texts, places, length, size),
        "array<struct<at:int, name:bigint, left:binary, right:binary>>",
    )
    tuples = with_places(texts, found.where("open"), "at, name", others=False).select("doc_id", "text_key", sides("text", "places").alias("t"))
    tuples = tuples.selectExpr("doc_id", "text_key", "inline(t)").withColumn("name", F.expr("unhex(lpad(hex(name), 16, '0'))"))
    for part in smaller:
        found = stored(compared(stored(split(tuples, part * SPLIT))))
        repeated.append(found.where("same").selectExpr(*PLACE, f"{part} AS size"))
        tuples = found.where("open")
    runs = repeated[0]
    for more in repeated[1:]:
        runs = runs.unionByName(more)
    return runs


def _kept(texts: pa.Array, places: pa.Array, length: int) -> pa.Array:
    """What is left of each text, how many bytes went and in how many runs."""
    rows = []
    for text, runs in zip(utf8(texts), places, strict=True):
        if not runs.is_valid:
            rows.append({"bytes": text, "n_removed": 0, "n_spans": 0})
            continue
        run = pa.array(runs.values)
        at, size = (run.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        steps = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(steps, np.maximum(at, 0), 1)
        np.add.at(steps, np.minimum(at + size - 1 + length, len(text)), -1)
        gone = np.cumsum(steps[:-1]) > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        rows.append({"bytes": kept, "n_removed": len(text) - len(kept), "n_spans": spans})
    return pa.array(rows, type=pa.struct([("bytes", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(row, kept): every row of ``docs`` as a struct, and ``kept`` with ``bytes``, ``n_removed`` and ``n_spans``.

    A byte goes when any string of ``length`` bytes that covers it starts at another place too; the strings are
    those of the texts as given. What is left may begin or end inside a character, so it is returned as bytes.
    """
    rows = docs.select("doc_id", "text", text_key().alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    cut = F.arrow_udf(lambda texts, places: _kept(texts, places, length), "struct<bytes:binary, n_removed:bigint, n_spans:bigint>")
    found = with_places(rows, repeated_starts(docs, length), "at, size", others=True)
    return found.select("row", "text", cut("text", "places").alias("kept"))
