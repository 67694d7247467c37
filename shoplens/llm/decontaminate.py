"""Finds benchmark passages inside documents by a prefix-filtered set join.

An item is matched window by window: ``window`` consecutive words, or the whole
item where it has fewer. A document can only contain a window if it contains
every word of it, so one necessary word is enough to find all candidates: the
window's rarest by the words' frequency in the corpus. Document positions of
such words are joined with the windows, candidates whose window would begin
before the text or end after it are skipped, and the rest are verified word by
word. The words are picked out of the documents with a bit map of fixed size,
so neither side is ever sent whole to every task.

Null and empty texts, and items without words, match nothing. Repeated items
count once per item_id; repeated documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import alnum_words, matched_rows, text_key, utf8
from shoplens.session import ensure_checkpoint_dir

SLOTS = 1 << 22  # entries of the word filter; more words only let more false candidates through


class WordHashes(dict):
    """64-bit hash of each word, kept for the words met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) - (1 << 63)
        return value


def filter_of(words: DataFrame) -> np.ndarray:
    """A bit map with the slots of all word hashes in column ``word`` set, put together 64 bits at a time."""
    bits = (
        words.selectExpr(f"word & {SLOTS - 1}L AS slot")
        .groupBy(F.expr("shiftright(slot, 6)").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63L AS INT)))").alias("bits"))
        .collect()
    )
    packed = np.zeros(SLOTS // 64, dtype=np.int64)
    for row in bits:
        packed[row["at"]] = row["bits"]
    return packed


def passing(packed: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which word hashes have their slot set."""
    slots = words & (SLOTS - 1)
    return (packed[slots >> 6] >> (slots & 63) & 1) == 1


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words): the distinct windows of every item as arrays of word hashes."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for column in batches:
            found = []
            for text in utf8(column):
                words = [known[w] for w in alnum_words(text)]
                found.append([words[i : i + window] for i in range(max(1, len(words) - window + 1))] if words else [])
            yield pa.array(found, type=pa.list_(pa.list_(pa.int64())))

    cut = F.arrow_udf(run, "array<array<bigint>>")("text")
    return items.select("item_id", F.explode(cut).alias("words")).distinct()


def word_counts(docs: DataFrame, packed: Broadcast) -> DataFrame:
    """(word, n): how often the corpus holds each word that passes the filter, added up per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            hashes = np.fromiter((known[w] for t in utf8(batch.column(0)) for w in alnum_words(t)), dtype=np.int64)
            words, n = np.unique(hashes[passing(packed.value, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, packed: Broadcast, window: int) -> DataFrame:
    """docs' doc_id and text_key with n_words and, for each word that passes the filter, its surroundings."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        reach = window - 1
        for column in batches:
            totals, offsets, at, near = [], [0], [], []
            for text in utf8(column):
                hashes = np.array([known[w] for w in alnum_words(text)], dtype=np.int64)
                spots = np.flatnonzero(passing(packed.value, hashes))
                totals.append(len(hashes))
                offsets.append(offsets[-1] + len(spots))
                at.append(spots)
                near += [hashes[max(0, i - reach) : i + window] for i in spots]
            spots = np.concatenate(at) if at else np.zeros(0, dtype=np.int64)
            lengths = np.cumsum([0, *map(len, near)])
            around = pa.ListArray.from_arrays(
                pa.array(lengths, type=pa.int32()), pa.array(np.concatenate(near) if near else spots[:0])
            )
            hits = pa.StructArray.from_arrays([pa.array(spots), around], names=["at", "near"])
            yield pa.StructArray.from_arrays(
                [pa.array(totals, type=pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), hits)],
                names=["n_words", "hits"],
            )

    kind = "struct<n_words: bigint, hits: array<struct<at: bigint, near: array<bigint>>>>"
    found = docs.select("doc_id", text_key().alias("text_key"), F.arrow_udf(run, kind)("text").alias("found"))
    return found.select("doc_id", "text_key", "found.n_words", "found.hits")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit (words inside found windows) and the sorted ``items`` found."""
    ensure_checkpoint_dir(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    windows = item_windows(items, window).checkpoint()
    words = windows.select(F.explode("words").alias("word")).distinct()
    counts = word_counts(docs, share(filter_of(words)))
    # The prefix of a window under the rarity order, which for whole containment is its first word.
    rarest = (
        windows.selectExpr("item_id", "words", "posexplode(words) AS (shift, word)")
        .join(counts, "word")  # a word that the corpus lacks rules its windows out
        .groupBy("item_id", "words")
        .agg(F.expr("count(*) AS present"), F.expr("min(struct(n, word, shift)) AS first"))
        .where("present = size(words)")
        .selectExpr("item_id", "words", "first.word AS word", "first.shift AS shift")
        .checkpoint()
    )
    rows = candidates(docs, share(filter_of(rarest)), window).checkpoint()
    # ``near`` starts at most window - 1 words before the found word, fewer at the start of the text.
    begin = f"least(at, {window - 1}) - shift"
    found = (
        rows.selectExpr("doc_id", "text_key", "n_words", "inline(hits)")
        .withColumn("word", F.expr(f"element_at(near, CAST(least(at, {window - 1}) + 1 AS INT))"))
        .join(rarest, "word")
        .where(f"{begin} >= 0 AND at - shift + size(words) <= n_words")
        .where(f"slice(near, CAST({begin} + 1 AS INT), size(words)) = words")
        .selectExpr("doc_id AS _id", "text_key AS _key", "item_id", "at - shift AS start", "at - shift + size(words) AS stop")
        .distinct()
    )
    # Every word is counted once: a run counts from where all earlier ones in its document ended.
    hit = found.groupBy("_id", "_key").agg(
        F.expr("array_sort(collect_set(struct(start, stop)))").alias("runs"),
        F.expr("array_sort(collect_set(CAST(item_id AS STRING)))").alias("items"),
    )
    covered = (
        "aggregate(runs, struct(0L AS n, 0L AS upto), (s, r) -> struct("
        "s.n + greatest(0L, r.stop - greatest(r.start, s.upto)) AS n, greatest(s.upto, r.stop) AS upto), s -> s.n)"
    )
    hit = hit.selectExpr("_id", "_key", f"{covered} AS n_hit", "items")
    return rows.join(hit, F.expr("doc_id <=> _id AND text_key = _key"), "left").selectExpr(
        "doc_id", "text_key", "n_words", "coalesce(n_hit, 0L) AS n_hit", "coalesce(items, array()) AS items"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item."""
    return matched_rows(docs, benchmark_hits(docs, items, window).where("n_hit > 0"), "left_anti")
