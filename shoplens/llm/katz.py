"""Scores texts by a Katz back-off language model over runs of words.

A word's probability after the words before it (its context) comes from the
run's Good-Turing discounted count. A run never seen falls back on the context
without its farthest word, weighted so that every context's probabilities sum
to one, down to the single word's share of all words; words never met share one
count. Contexts whose counts leave nothing to discount count one more than they
hold.

*Numbers.* Frequent words are numbered by how often they occur, at most ``NUMBERED``
of them; all others go by their 64-bit hash. Most numbers are small, so that runs
pack into few bytes.

*Parts.* Runs are dealt out by the word before the last one, as packed columns. A
part so holds all runs of a context and all shorter runs that they fall back on, and
works out counts, weights and probabilities by sorting. A frequent word's runs are
spread over several parts by the word before it; each of them is told how often
every word follows it (*follower counts*). Parts are also told the counts of the
words without a number. What comes back is one sum per text and part.

The counts are stored in the shared folder, part by part, so that later texts can be
scored without counting again; the weights follow from a part's counts.

Null and empty texts consist of the end token only. Repeated rows are counted
and scored each for itself. Documents marked as held out are scored but lend no
counts; where all are held out, every word is one never met.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import RDD, TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import utf8
from shoplens.session import work_dir

DISCOUNTED = 5  # counts up to this are discounted
START, END = -1, -2  # stand for the places before the first and after the last word
BLOCK_BYTES = 4_000_000
NUMBERED = 1 << 20  # most words that get a number
SLOTS = 1 << 22  # places by hash where most numbers are found at once
PART_WORDS = 1_000_000  # words in a part, about
SHARES = 4  # a part's contexts are looked at in so many shares, to sort little at once
TEXTS, RUNS, FOLLOWERS, WORDS, ROWS = range(5)  # what a message to a part holds
MESSAGE = "part int, kind int, block long, data binary"


def before(order: int) -> list[str]:
    """Columns of the words before the last one of a run of ``order`` words, the farthest first."""
    return [f"before_{i}" for i in range(order - 1, 0, -1)]


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where their texts exceed ``BLOCK_BYTES`` together."""
    for batch in batches:
        size = np.cumsum([len(t) for t in utf8(batch.column("text"))])
        cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers, compressed byte by byte: all lowest bytes of a column, then all second ones, and so on."""
    sizes = np.array([len(columns), *map(len, columns)], dtype=np.int64)
    planes = [np.ascontiguousarray(c, dtype=np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return sizes.tobytes() + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    """The columns that were packed."""
    count = int(np.frombuffer(data, np.int64, 1)[0])
    sizes = np.frombuffer(data, np.int64, count, 8).tolist()
    raw = pa.decompress(data[8 * (count + 1) :], decompressed_size=8 * sum(sizes), codec="zstd", asbytes=True)
    ends = np.cumsum([0, *sizes]).tolist()
    return [
        np.ascontiguousarray(np.frombuffer(raw, np.uint8, 8 * n, 8 * at).reshape(8, n).T).view(np.int64).ravel()
        for n, at in zip(sizes, ends, strict=False)
    ]


def messages(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns' rows of each part, in their order."""
    order = np.argsort(part.astype(np.min_scalar_type(part.max(initial=0))), kind="stable")  # short ones sort faster
    found, starts = np.unique(part[order], return_index=True)
    for p, rows in zip(found.tolist(), np.split(order, starts[1:]), strict=False):
        yield p, [c[rows] for c in columns]


def batch_of(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "kind", "block", "data"])


@dataclass
class Numbers:
    """Hash and count of each numbered word, by number, and how the runs are dealt out."""

    hashes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    parts: int

    def __post_init__(self) -> None:
        self.slots = np.zeros(SLOTS, dtype=np.int32)
        self.slots[self.hashes[::-1] & (SLOTS - 1)] = np.arange(len(self.hashes))[::-1]  # the most frequent word gets a slot
        self.order = np.argsort(self.hashes).astype(np.int32)

    def rare(self, words: np.ndarray) -> np.ndarray:
        return words.view(np.uint64) >= np.uint64(len(self.hashes))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers, or their hashes where they have none."""
        found = self.slots[hashes & (SLOTS - 1)].astype(np.int64)
        left = np.flatnonzero(self.hashes[found] != hashes)
        others = hashes[left]
        at = self.order[np.minimum(np.searchsorted(self.hashes, others, sorter=self.order), len(self.order) - 1)]
        found[left] = np.where(self.hashes[at] == others, at, others)
        return found

    def count(self, words: np.ndarray) -> np.ndarray:
        rare = self.rare(words)
        return np.where(rare, 0, self.counts[np.where(rare, 0, words)])

    def spreads(self, words: np.ndarray) -> np.ndarray:
        """Over how many parts the runs are spread that have the word before their last one."""
        return np.minimum(1 + self.count(words) * self.parts // (self.total + 1), self.parts)

    def first_part(self, words: np.ndarray) -> np.ndarray:
        return (mixed(words) % np.uint64(self.parts)).astype(np.int64)

    def part(self, words: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The part of runs with the word before their last one, spread by another word."""
        part, spread = self.first_part(words), self.spreads(words)
        several = np.flatnonzero(spread > 1)
        step = mixed(other[several]) % spread[several].astype(np.uint64)
        part[several] = (part[several] + step.astype(np.int64)) % self.parts
        return part

    def base(self, n: np.ndarray) -> np.ndarray:
        """The smoothed score of words that were counted ``n`` times by themselves."""
        return np.log10((n + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


def mixed(words: np.ndarray) -> np.ndarray:
    x = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


def hashed(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' hashes with ``order`` - 1 starts before each text, where the texts' own words are, and whose they are."""
    column, lead = pc.fill_null(batch.column("text"), ""), order - 1
    found = pc.ascii_split_whitespace(pc.ascii_lower(column))
    full = pc.greater(pc.binary_length(found.flatten()), 0)  # space at a text's ends leaves an empty word
    texts = found.flatten().filter(full).dictionary_encode()
    size = np.bincount(pc.list_parent_indices(found).filter(full).to_numpy(), minlength=len(column)) + 1
    doc = np.repeat(np.arange(len(size)), size)
    at, inner = np.arange(len(doc)) + lead * (doc + 1), np.ones(len(doc), dtype=bool)
    inner[np.cumsum(size) - 1] = False
    words = np.full(len(doc) + lead * len(size), START, dtype=np.int64)
    words[at] = END
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    distinct = texts.dictionary.cast(kind).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), dtype=np.uint64, count=len(distinct))
    words[at[inner]] = (hashes ^ np.uint64(1 << 63)).view(np.int64)[texts.indices.to_numpy()]
    return words, at, doc


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word's hash occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(hashed(batch, 1)[0], return_counts=True)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def text_messages(docs: DataFrame, order: int, numbers: Broadcast) -> DataFrame:
    """Every word of every text with the ``order`` - 1 words before it, for its part, and each text's own figures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own = TaskContext.get().partitionId() << 32, numbers.value
        for batch in in_blocks(batches):
            words, at, doc = hashed(batch, order)
            words, size = own.of(words), batch.num_rows
            run_ = [words[at - i] for i in range(order - 1, -1, -1)]
            held = np.array(batch.column("held").to_pylist(), dtype=np.int64)
            rows = [
                (p, TEXTS, block, pack(np.bincount(of, minlength=size), held, *columns))
                for p, (of, *columns) in messages(own.part(run_[-2], run_[-3 if order > 2 else -1]), doc, *run_)
            ]
            n, ids = own.count(run_[-1]), batch.column("doc_id")
            figures = [np.bincount(doc, minlength=size), np.bincount(doc[n > 0], minlength=size)]
            base = np.bincount(doc, own.base(n), minlength=size).view(np.int64)
            ids = [ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_null().to_numpy(zero_copy_only=False)]
            yield batch_of([*rows, (block % own.parts, ROWS, block, pack(*ids, held, *figures, base))])
            block += 1

    return docs.select("doc_id", "text", "held").mapInArrow(run, MESSAGE)


def told(docs: DataFrame, order: int, numbers: Broadcast) -> DataFrame:
    """(context, word, n): followers of frequent words with their counts, and, as context -1 - part, each part's words without a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = numbers.value
        frequent = np.flatnonzero(own.spreads(np.arange(len(own.hashes))) > 1)
        for batch in in_blocks(batches):
            words, at, doc = hashed(batch, order)
            words = own.of(words)
            held = np.array(batch.column("held").to_pylist(), dtype=bool)
            last, context = words[at], words[at - 1]
            spread, rare = np.flatnonzero(np.isin(context, frequent) & ~held[doc]), np.flatnonzero(own.rare(last))
            part = own.part(context[rare], words[at[rare] - 2] if order > 2 else last[rare])
            followers, which = np.unique(last[spread], return_inverse=True)
            pairs, n = np.unique(context[spread] << 32 | which, return_counts=True)
            columns = np.append(pairs >> 32, -1 - part), np.append(followers[pairs & 0xFFFFFFFF], last[rare]), np.append(n, 0 * rare)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "n"])

    found = docs.select("text", "held").mapInArrow(run, "context long, word long, n long")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n"))


def told_messages(facts: DataFrame, numbers: Broadcast) -> DataFrame:
    """What :func:`told` found, for all parts that it concerns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = numbers.value
        for batch in batches:
            context, word, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            single = context < 0
            rows = [(p, WORDS, 0, pack(*c)) for p, c in messages(-1 - context[single], word[single], n[single])]
            copies = own.spreads(context[~single])
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            context, word, n = (np.repeat(c[~single], copies) for c in (context, word, n))
            part = (own.first_part(context) + nth) % own.parts
            yield batch_of([*rows, *((p, FOLLOWERS, 0, pack(*c)) for p, c in messages(part, context, word, n))])

    return facts.select("context", "word", "n").mapInArrow(run, MESSAGE)


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Katz's discount ratio for each count up to ``DISCOUNTED``; half a count where the formula has no valid value."""
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        least = (DISCOUNTED + 1) * of_counts[DISCOUNTED] / of_counts[0]
        ratio = ((r + 1) * of_counts[1:] / of_counts[:-1] / r - least) / (1 - least)
    return np.where((ratio > 0) & (ratio < 1), ratio, 1 - 0.5 / r)


class Part:
    """The runs of one part. Words get numbers of their own here, those without one after all others."""

    def __init__(self, rows: Iterator[tuple[int, int, int, bytes]], order: int, numbers: Numbers) -> None:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker held
        empty = np.zeros(0, dtype=np.int64)
        self.numbers, self.order, self.texts, self.rows = numbers, order, [], []
        runs, followers, words = [[empty] for _ in range(order + 1)], [[empty] * 3], [[empty] * 2]
        at = 0
        for _, kind, block, data in rows:
            if kind == ROWS:
                self.rows.append((block, bytes(data)))
            elif kind in (FOLLOWERS, WORDS):
                (followers if kind == FOLLOWERS else words).append(unpack(data))
            else:
                found = unpack(data)
                if kind == TEXTS:
                    sizes, held, *found = found
                    self.texts.append((block, sizes.astype(np.int32), at))
                    found.append(np.repeat(1 - held, sizes))
                at += len(found[0])
                for column, values in zip(runs, found, strict=True):
                    column.append(values)
        *columns, self.n = (np.concatenate(runs.pop(0)) for _ in range(order + 1))
        self.context, follower, self.follower_n = (np.concatenate(c) for c in zip(*followers, strict=True))
        word, count = (np.concatenate(c) for c in zip(*words, strict=True))
        self.others = np.unique(np.concatenate([c[numbers.rare(c)] for c in (*columns, follower, word)]))
        self.columns = [self.local(columns.pop(0)).astype(np.int32) for _ in range(order)]
        self.follower = self.local(follower)
        self.counts = np.concatenate([numbers.counts, np.zeros(len(self.others), dtype=np.int64)])
        self.counts[self.local(word)] = count

    def local(self, words: np.ndarray) -> np.ndarray:
        rare = self.numbers.rare(words)
        found = words.copy()
        found[rare] = len(self.numbers.hashes) + np.searchsorted(self.others, words[rare])
        return found

    def word(self, local: np.ndarray) -> np.ndarray:
        rare = local >= len(self.numbers.hashes)
        found = local.astype(np.int64)
        found[rare] = self.others[local[rare] - len(self.numbers.hashes)]
        return found

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Which runs, and which of the follower counts, belong to each share of the contexts."""
        for i in range(SHARES):
            yield np.flatnonzero(self.columns[-2] % SHARES == i), np.flatnonzero(self.context % SHARES == i)

    def levels(self, runs: np.ndarray, told: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of two words and more: each distinct run's farthest word, the rest of it (as its place among the
        shorter runs) and count, and which of them every run of the share is. They are sorted by context."""
        rest, own_n = self.columns[-1][runs], self.n[runs]
        for k in range(2, self.order + 1):
            keys, n = self.columns[-k][runs].astype(np.int64) << 32 | rest, own_n
            if k == 2 and len(told):
                spread = self.numbers.spreads(self.word(self.columns[-2][runs])) > 1
                n = np.concatenate([np.where(spread, 0, n), self.follower_n[told]])
                keys = np.concatenate([keys, self.context[told] << 32 | self.follower[told]])
            found, which = np.unique(keys, return_inverse=True)
            rest = which[: len(runs)]
            yield found >> 32, found & 0xFFFFFFFF, np.bincount(which, n, len(found)).astype(np.int64), rest

    def counted(self, part: int) -> Iterator[tuple[int, list[int], bytes]]:
        """For each share: the part, how many runs of each length have each small count, and all longest runs with their counts."""
        for share in self.shares():
            of_counts, words = [], [np.arange(len(self.counts))]
            for far, rest, n, _ in self.levels(*share):
                words, own = [far, *(c[rest] for c in words)], n > 0
                if len(words) == 2 and len(share[1]):  # each of the parts that share a word has all its followers
                    context = self.word(far)
                    own &= (self.numbers.spreads(context) == 1) | (self.numbers.part(context, self.word(rest)) == part)
                of_counts += np.bincount(np.minimum(n[own], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:-1].tolist()
            yield part, of_counts, pack(*(self.word(c[own]) for c in words), n[own])

    def chances(self, ratios: np.ndarray) -> np.ndarray:
        """The probability of each run's last word."""
        single = np.maximum(self.counts, 1) / (self.numbers.total + 1)
        found = single[self.columns[-1]]
        for share in self.shares() if len(ratios) and len(found) else ():
            chance, context, which = single, np.zeros(len(single), dtype=np.int64), None
            for ratio, (far, rest, n, which) in zip(ratios, self.levels(*share), strict=True):
                if not len(n):
                    break
                new = np.append(True, (np.diff(far) != 0) | (np.diff(context[rest]) != 0))
                starts, context = np.flatnonzero(new), np.cumsum(new) - 1
                kept = n * np.concatenate([[1], ratio, [1]])[np.minimum(n, DISCOUNTED + 1)]
                size, seen = np.add.reduceat(n, starts), np.add.reduceat(np.where(n > 0, chance[rest], 0), starts)
                more = ~np.logical_or.reduceat((n > 0) & (n <= DISCOUNTED), starts)
                free = np.add.reduceat(n - kept, starts) + more
                weight = np.where(size > 0, free / (size + more) / (1 - seen), 1)
                chance = np.where(n > 0, kept / (size + more)[context], weight[context] * chance[rest])
            found[share[0]] = chance[which]
        return found

    def scored(self, ratios: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """(block, kind, data): for each block of texts, each text's sums over the words that are in this part."""
        chance = self.chances(ratios)
        for block, sizes, at in self.texts:
            doc, here = np.repeat(np.arange(len(sizes)), sizes), slice(at, at + int(sizes.sum()))
            word = self.columns[-1][here]
            known = self.counts[word]
            more_known = (word >= len(self.numbers.hashes)) & (known > 0)
            more_base = np.where(more_known, self.numbers.base(known) - self.numbers.base(np.zeros(1)), 0)
            sums = [np.bincount(doc, values, len(sizes)) for values in (np.log10(chance[here]), more_base, more_known)]
            yield block, TEXTS, np.concatenate(sums).tobytes()
        for block, data in self.rows:
            yield block, ROWS, data


@dataclass
class KatzModel:
    """A model's tables in ``folder``; ``ratios`` are the discounts by length of run."""

    spark: SparkSession
    folder: str
    order: int
    numbers: Broadcast
    least: int  # words that occur less often have no number
    ratios: np.ndarray | None = None

    def stored(self) -> DataFrame:
        return self.spark.read.schema("part int, of_counts array<long>, runs binary").parquet(f"{self.folder}/runs")

    def words(self) -> DataFrame:
        """(word, n) of all words."""
        return self.spark.read.schema("word long, n long").parquet(f"{self.folder}/words")

    def counts(self, order: int) -> DataFrame:
        """(before_..., word, n) of all runs of ``order`` words."""
        if order == 1:
            return self.words()
        names, numbers = [*before(self.order), "word", "n"], self.numbers

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = numbers.value
            for data in chain.from_iterable(b.column("runs") for b in batches):
                *words, n = unpack(data.as_py())
                words = [np.where(own.rare(c), c, own.hashes[np.where(own.rare(c), 0, c)]) for c in words]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*words, n)], names)

        found = self.stored().select("runs").mapInArrow(run, ", ".join(f"{c} long" for c in names))
        return found if order == self.order else found.groupBy(*before(order), "word").agg(F.sum("n").alias("n"))

    def told(self, docs: DataFrame, name: str) -> DataFrame:
        """What parts must be told to count and score ``docs``, stored under ``name``."""
        path, own = f"{self.folder}/{name}", self.numbers.value
        if self.least > 1 or own.spreads(np.arange(len(own.hashes))).max() > 1:
            rare = self.words().where(f"n < {self.least}").withColumnRenamed("n", "own_n")
            facts = told(docs, self.order, self.numbers).join(rare, "word", "left").where("context >= 0 OR own_n IS NOT NULL")
            facts = facts.selectExpr("context", "word", "if(context < 0, own_n, n) AS n")
            told_messages(facts, self.numbers).write.parquet(path)
        else:
            self.spark.createDataFrame([], MESSAGE).write.parquet(path)
        return self.spark.read.schema(MESSAGE).parquet(path)


def dealt(rows: DataFrame, parts: int) -> RDD:
    """The messages, each at its part. They are shuffled once, however often they are read."""
    return rows.repartitionById(parts, F.col("part")).rdd


def number_words(docs: DataFrame, order: int) -> KatzModel:
    """A model that knows single words only."""
    spark = docs.sparkSession
    model = KatzModel(spark, work_dir(spark, "katz"), order, None, 1)
    word_counts(docs.where("NOT held")).write.parquet(f"{model.folder}/words")
    of = np.array(model.words().groupBy("n").count().orderBy(F.desc("n")).collect(), dtype=np.int64).reshape(-1, 2)
    total, fit = int((of[:, 0] * of[:, 1]).sum()), np.cumsum(of[:, 1]) <= NUMBERED
    model.least = 1 if fit.all() else int(of[~fit][0, 0]) + 1
    frequent = model.words().where(f"n >= {model.least}").toArrow()
    hashes, counts = (frequent.column(c).to_numpy() for c in ("word", "n"))
    by = np.argsort(-counts, kind="stable")
    texts = counts[hashes == END].sum()  # as often as a text ends one starts
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_WORDS + 1)
    numbers = Numbers(np.append(START, hashes[by]), np.append(texts, counts[by]), total, int(of[:, 1].sum()), parts)
    model.numbers = spark.sparkContext.broadcast(numbers)
    return model


def count_runs(model: KatzModel, runs: RDD) -> None:
    """Store the longest runs' counts, and take the discounts from how many runs have each small count."""
    order, numbers = model.order, model.numbers

    def run(part: int, rows: Iterator) -> Iterator[tuple]:
        yield from Part(rows, order, numbers.value).counted(part)

    found = model.spark.createDataFrame(runs.mapPartitionsWithIndex(run), "part int, of_counts array<long>, runs binary")
    found.write.option("compression", "none").parquet(f"{model.folder}/runs")
    sums = model.stored().selectExpr("posexplode(of_counts) AS (at, n)").groupBy("at").agg(F.sum("n")).orderBy("at").collect()
    of_counts = np.array([n for _, n in sums], dtype=float).reshape(order - 1, DISCOUNTED + 1)
    model.ratios = np.array([discounts(c) for c in of_counts])


def score_runs(model: KatzModel, runs: RDD) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, base_score and score of all texts among the messages."""
    order, numbers, ratios = model.order, model.numbers, model.ratios

    def run(rows: Iterator) -> Iterator[tuple]:
        yield from Part(rows, order, numbers.value).scored(ratios)

    def join(block: pa.Table) -> pa.Table:
        kinds, data = block.column("kind").to_pylist(), block.column("data")
        ids, null, held, n, known, base = unpack(data[kinds.index(ROWS)].as_py())
        sums = np.zeros((3, len(ids)))
        for kind, value in zip(kinds, data, strict=True):
            if kind == TEXTS:
                sums += np.frombuffer(value.as_py()).reshape(3, -1)
        columns = [pa.array(ids, mask=null == 1), held == 1, n, known + np.rint(sums[2]).astype(np.int64), base.view(float) + sums[1], sums[0]]
        return pa.table([pa.array(c) for c in columns], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    found = model.spark.createDataFrame(runs.mapPartitions(run), "block long, kind int, data binary")
    return found.groupBy("block").applyInArrow(
        join, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )


def marked(docs: DataFrame, held: str) -> DataFrame:
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text", f"coalesce({held}, false) AS held")


def fit_and_deal(docs: DataFrame, order: int) -> tuple[KatzModel, RDD]:
    """The model of all documents that are not held out, and the runs of all documents."""
    model = number_words(docs, max(order, 2))
    rows = text_messages(docs, model.order, model.numbers).unionAll(model.told(docs, "told"))
    runs = dealt(rows, model.numbers.value.parts)
    count_runs(model, runs)
    model.ratios = model.ratios[: order - 1]
    return model, runs


def fit_katz(docs: DataFrame, order: int = 2) -> KatzModel:
    """Count all runs of up to ``order`` words and store the counts."""
    return fit_and_deal(marked(docs, "false"), order)[0]


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probability) of any texts."""
    docs = marked(docs, "true")
    rows = text_messages(docs, model.order, model.numbers).unionAll(model.told(docs, f"told-{uuid.uuid4().hex[:12]}"))
    rows = rows.unionAll(model.spark.read.schema(MESSAGE).parquet(f"{model.folder}/told"))
    rows = rows.unionAll(model.stored().selectExpr("part", f"{RUNS} AS kind", "0L AS block", "runs AS data"))
    return score_runs(model, dealt(rows, model.numbers.value.parts)).drop("held_out")


def katz_scores(docs: DataFrame, held: str, order: int = 2) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10 probability) of every row.

    ``held`` is the condition under which a document lends no counts, ``order`` the longest run of words counted.
    """
    model, runs = fit_and_deal(marked(docs, held), order)
    total = F.lit(model.numbers.value.total).cast("long").alias("train_tokens")
    return score_runs(model, runs).select("doc_id", "held_out", "n_tokens", "n_known", total, "base_score", "score")
