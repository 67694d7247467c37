"""Byte-level BPE: encodes whole texts to token ids and decodes them, a batch of texts at a time.

The split pattern of the rank files,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

is applied without a regular expression. Every character becomes a symbol
(letter, number, white space, ...) by a table over all code points and a look at
its neighbours. A symbol acts on the eight states of a small automaton; such
actions compose associatively, so blocks of text are reduced to one action
each, the blocks' start states follow from a scan over those, and then all
blocks run at once. The slices between the boundaries found are merged pair by
pair, and the ids of slices met lately are kept. Every token's byte offset is
returned with its id; decoding lays the tokens' bytes out by those offsets.

Null and empty texts give no ids and decode to an empty text. Special tokens
are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER, NUMBER, OTHER, SHORT, LONG, JOINING, LONE, SPACE, END = range(9)
FRESH, PENDING, LETTERS, NUMBERS, OTHERS, SPACES, ONE_LEFT, TWO_LEFT = range(8)
BLOCK = 256
CACHED = 250_000


def automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a slice starts, for each (state, symbol).

    SHORT and LONG are apostrophes before s, t, m, d and before re, ve, ll;
    JOINING is a space before a visible character, LONE any other white space
    before one, SPACE all further white space, END what stands between texts.
    """
    after = np.zeros((8, 9), dtype=np.uint8)
    starts = np.ones((8, 9), dtype=bool)
    for symbol, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SPACE, SPACES)):
        after[:, symbol] = run
        starts[run, symbol] = False
        starts[PENDING, symbol] = symbol == SPACE
    after[:, SHORT], after[:, LONG] = ONE_LEFT, TWO_LEFT
    for state in (PENDING, OTHERS):  # an apostrophe inside a run of signs is one of them
        after[state, [SHORT, LONG]] = OTHERS
        starts[state, [SHORT, LONG]] = False
    after[:, JOINING], after[:, LONE], after[:, END] = PENDING, FRESH, FRESH
    after[TWO_LEFT, LETTER], after[ONE_LEFT, LETTER] = ONE_LEFT, FRESH
    starts[[TWO_LEFT, ONE_LEFT], LETTER] = False
    return after, starts


def compositions(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All actions on states that symbols generate, as rows, and the table of their compositions.

    The first rows are the symbols' own actions, then the one that changes nothing.
    """
    actions = [tuple(after[:, s].tolist()) for s in range(after.shape[1])] + [tuple(range(len(after)))]
    number = {a: i for i, a in reversed(list(enumerate(actions)))}
    for action in actions:  # grows while it is walked
        for symbol in range(after.shape[1]):
            both = tuple(int(after[state, symbol]) for state in action)
            if both not in number:
                number[both] = len(actions)
                actions.append(both)
    table = [[number[tuple(b[state] for state in a)] for b in actions] for a in actions]
    return np.array(actions, dtype=np.uint8), np.array(table, dtype=np.uint16)


AFTER, STARTS = automaton()
ACTIONS, COMPOSED = compositions(AFTER)
NOTHING = AFTER.shape[1]


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol, starting fresh."""
    n = len(symbols)
    if n <= BLOCK:
        out = np.empty(n, dtype=np.uint8)
        state = FRESH
        for i, symbol in enumerate(symbols.tolist()):
            out[i] = state
            state = AFTER[state, symbol]
        return out
    lanes = -(-n // BLOCK)
    grid = np.full(lanes * BLOCK, END, dtype=symbols.dtype)
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    whole = grid[0].astype(np.uint16)
    for row in grid[1:]:
        whole = COMPOSED[whole, row]
    state = block_starts(whole)
    out = np.empty(grid.shape, dtype=np.uint8)
    for i, row in enumerate(grid):
        out[i] = state
        state = AFTER[state, row]
    return out.T.reshape(-1)[:n]


def block_starts(whole: np.ndarray) -> np.ndarray:
    """State before each block, by doubling spans of composed actions."""
    upto = np.concatenate([[NOTHING], whole[:-1]]).astype(np.uint16)
    span = 1
    while span < len(upto):
        upto[span:] = COMPOSED[upto[:-span], upto[span:]]
        span *= 2
    return ACTIONS[upto, FRESH]


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, as the tokenizer library's Unicode tables have them."""
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)], dtype="<u4")
    everything = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        single = {bytes([i]): i for i in range(256)}
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        matched = bytes(found.encode_ordinary(everything)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), dtype="<u4")] = symbol
    return classes


def symbols_of(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Symbols of a row of texts; ``ends`` are the places of the characters that part them."""
    symbol = classes[points]
    symbol[ends] = END
    visible = np.append(symbol[1:] < JOINING, False)
    last = np.flatnonzero((symbol == SPACE) & visible)
    symbol[last] = np.where(points[last] == 32, JOINING, LONE)
    quote = np.flatnonzero(points == 39)
    padded = np.concatenate([points, [0, 0]])
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbol[quote[short]] = SHORT
    symbol[quote[np.logical_or.reduce(pairs)]] = LONG
    return symbol


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a long slice: the neighbouring pair of lowest rank is joined, leftmost first, by a priority queue."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    after = [*range(1, len(parts)), -1]
    before = [*range(-1, len(parts) - 1)]
    heap = [(r, i, 2) for i in range(len(parts) - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, size = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j < 0 or len(parts[i]) + len(parts[j]) != size:
            continue  # one of the two has been joined to another since
        parts[i] += parts[j]
        parts[j] = b""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (r := ranks.get(parts[a] + parts[b])) is not None:
                heapq.heappush(heap, (r, a, len(parts[a]) + len(parts[b])))
    return [ranks[p] for p in parts if p]


class PairRanks:
    """Looks up what many pairs of ids join to: small hash tables, each for the pairs that collided in the last."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[a] << 32 | ranks[b]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (a := token[:i]) in ranks and (b := token[i:]) in ranks
        }
        keys, values = np.array([*pairs], dtype=np.uint64), np.array([*pairs.values()], dtype=np.int64)
        self.none = max(ranks.values()) + 1
        self.levels = []
        while len(keys):
            shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
            slot = self.slots(keys, shift, len(self.levels))
            held = np.full(1 << (64 - int(shift)), 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
            joined = np.full(len(held), self.none, dtype=np.int64)
            held[slot], joined[slot] = keys, values
            left = held[slot] != keys
            self.levels.append((shift, held, joined))
            keys, values = keys[left], values[left]

    @staticmethod
    def slots(keys: np.ndarray, shift: np.uint64, level: int) -> np.ndarray:
        return (keys + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) >> shift

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``none`` where there is no such token."""
        keys = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
        out = np.full(len(keys), self.none, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (shift, held, joined) in enumerate(self.levels):
            slot = self.slots(keys[open_], shift, level)
            hit = held[slot] == keys[open_]
            out[open_[hit]] = joined[slot[hit]]
            open_ = open_[~hit & (held[slot] != 0xFFFFFFFFFFFFFFFF)]
        return out


def merge_all(pieces: list[bytes], single: np.ndarray, pairs: PairRanks) -> list[tuple[int, ...]]:
    """Ids of many slices at once: each round joins every slice's pair of lowest rank wherever it stands."""
    size = np.array([len(p) for p in pieces])
    ids = single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), size)
    done: list[tuple[int, ...]] = [()] * len(pieces)
    while len(ids):
        rank = np.append(pairs.find(ids[:-1], ids[1:]), pairs.none)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        rank[np.append(first[1:], len(ids)) - 1] = pairs.none  # no pair reaches over into the next slice
        best = np.minimum.reduceat(rank, first)
        spread = np.repeat(best, np.diff(np.append(first, len(ids))))
        finished = spread == pairs.none
        values = ids[finished].tolist()
        ends = np.cumsum(np.diff(np.append(first, len(ids)))[best == pairs.none]).tolist()
        for piece, a, b in zip(owner[first[best == pairs.none]].tolist(), [0, *ends], ends, strict=False):
            done[piece] = tuple(values[a:b])
        hit = (rank == spread) & ~finished
        # Of overlapping pairs in a row, the first, third, ... are joined.
        place = np.arange(len(ids))
        fresh = hit & ~np.append(False, hit[:-1])
        join = hit & ((place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0)
        ids[join] = rank[join]
        keep = ~finished & ~np.append(False, join[:-1])
        ids, owner = ids[keep], owner[keep]
    return done


class Vocabulary:
    """Ranks, the bytes of every token laid end to end, and the character classes."""

    def __init__(self, lines: list[str]):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.length = np.array([len(t) for t in tokens], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.classes = character_classes()
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs = PairRanks(self.ranks)

    def merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        return merge_all(pieces, self.single, self.pairs)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a base64 token and its rank on each line."""
        with open(path, encoding="ascii") as lines:
            return cls([line for line in lines if line.strip()])


class SliceIds(dict):
    """Token ids of the slices met lately."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def learn(self, slices: list[str]) -> None:
        """Make sure that the ids of all ``slices`` are known."""
        if len(self) > CACHED:
            self.clear()
        new = [s for s in dict.fromkeys(slices) if s not in self]
        pieces = [s.encode() for s in new]
        short = [i for i, p in enumerate(pieces) if len(p) <= 512]
        self.update(zip([new[i] for i in short], self.vocabulary.merge_all([pieces[i] for i in short]), strict=True))
        for text, piece in zip(new, pieces, strict=True):
            if len(piece) > 512:
                self[text] = tuple(merge_long(piece, self.vocabulary.ranks))


def encode_texts(texts: list[str], vocabulary: Vocabulary, known: SliceIds) -> list[np.ndarray]:
    """Token ids of each text."""
    joined = "\0".join([*texts, ""])
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = symbols_of(points, ends, vocabulary.classes)
    bounds = np.flatnonzero(STARTS[states_before(symbols), symbols])
    first = np.searchsorted(bounds, np.concatenate([[0], ends[:-1] + 1]))
    last = np.searchsorted(bounds, ends)
    places = bounds.tolist()
    slices = [
        [joined[x:y] for x, y in zip(places[a:b], places[a + 1 : b + 1], strict=True)]
        for a, b in zip(first.tolist(), last.tolist(), strict=True)
    ]
    known.learn([*chain.from_iterable(slices)])
    return [np.fromiter(chain.from_iterable(map(known.__getitem__, own)), dtype=np.int32) for own in slices]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> bytes:
    """The bytes of the tokens, each laid at its offset."""
    length = vocabulary.length[ids]
    source = np.repeat(vocabulary.start[ids] - offsets, length)
    return vocabulary.bytes[source + np.arange(len(source))].tobytes()


def grouped(column: pa.Array, size: int = 1_000_000) -> Iterator[list[str]]:
    """Texts (null as empty) in groups of about ``size`` characters."""
    group, held = [], 0
    for value in column:
        group.append(value.as_py() or "")
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def token_offsets(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Byte offset of each token in the text."""
    length = vocabulary.length[ids]
    return (np.cumsum(length) - length).astype(np.int32)


def list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """One list per row; there is at least one row."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), type=pa.int32()), pa.array(np.concatenate(rows)))


def encode(docs: DataFrame, vocabulary: Broadcast, text: str = "text", into: str = "tokens", decoded: bool = False) -> DataFrame:
    """``docs`` with a struct column ``into``: the ids of the whole text and each token's byte offset in it.

    With ``decoded`` the struct also holds the bytes that the ids decode to, as
    :func:`decode` gives them, without sending the ids to Python a second time.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = SliceIds(vocabulary.value)
        for group in chain.from_iterable(map(grouped, batches)):
            ids = encode_texts(group, vocabulary.value, known)
            offsets = [token_offsets(x, vocabulary.value) for x in ids]
            columns = {"ids": list_array(ids), "offsets": list_array(offsets)}
            if decoded:
                columns["decoded"] = pa.array(
                    [decode_ids(i, o, vocabulary.value) for i, o in zip(ids, offsets, strict=True)], type=pa.binary()
                )
            yield pa.StructArray.from_arrays([*columns.values()], names=[*columns])

    kind = "ids: array<int>, offsets: array<int>" + ", decoded: binary" * decoded
    return docs.withColumn(into, F.arrow_udf(run, f"struct<{kind}>")(F.col(text)))


def decode(docs: DataFrame, vocabulary: Broadcast, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``docs`` with a binary column ``into``: the bytes that the tokens stand for."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, offsets in batches:
            for at in range(0, len(ids), 256):
                both = zip(ids[at : at + 256], offsets[at : at + 256], strict=True)
                texts = [decode_ids(i.values.to_numpy(), o.values.to_numpy(), vocabulary.value) for i, o in both]
                yield pa.array(texts, type=pa.binary())

    return docs.withColumn(into, F.arrow_udf(run, "binary")(F.col(f"{tokens}.ids"), F.col(f"{tokens}.offsets")))
