"""Token counts of every prefix of a text under a sentence-piece BPE model.

No piece of such a model holds a space after another character, so a text falls
into chunks (spaces, then a word) that are encoded independently. Within a
chunk, the encoding of each prefix is the encoding of a shorter prefix and one
last piece: the piece that the merge rules would leave standing next to the
shorter prefix's own last piece. Prefix by prefix this gives the exact count
of tokens at every character, from which truncation and budget questions are
answered without encoding again. Chunks met lately are kept with their counts.

Null and empty texts have no tokens. Special strings in a text are plain text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import free_names

GAP = "▁"  # how the model writes a space
CACHED = 500_000


class PieceModel:
    """Pieces with their merge order; built from the model file's content."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(library.vocab_size()) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.score = {library.id_to_piece(i): library.get_score(i) for i in usual}
        self.longest = max(map(len, self.score))
        self.stands: dict[tuple[str, str], bool] = {}
        self.known = {"": ("", 0)}

    def pieces(self, chunk: str) -> list[str]:
        """The merge rules themselves: join the neighbours of highest score, leftmost first."""
        parts = [*chunk]
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def neighbours(self, a: str, b: str) -> bool:
        """Whether the merge rules leave pieces a and b standing side by side."""
        if (found := self.stands.get((a, b))) is None:
            if len(self.stands) >= CACHED:
                self.stands.clear()
            found = self.stands[a, b] = self.pieces(a + b) == [a, b]
        return found

    def last_and_count(self, chunk: str, known: dict[str, tuple[str, int]]) -> tuple[str, int]:
        """The last piece and the number of tokens of a chunk; ``known`` gains those of its prefixes."""
        if found := known.get(chunk):
            return found
        done = len(chunk) - 1
        while chunk[:done] not in known:
            done -= 1
        score, stands = self.score, self.stands
        for end in range(done + 1, len(chunk) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = chunk[start:end]
                if piece in score:
                    before, count = known[chunk[:start]]
                    if not start or stands.get((before, piece)) or self.neighbours(before, piece):
                        found = piece, count + 1
                        break
            else:  # a character the model lacks is spelt in bytes
                piece = chunk[end - 1]
                found = piece, known[chunk[: end - 1]][1] + len(piece.encode())
            known[chunk[:end]] = found
        return found

    def count(self, chunk: str) -> int:
        """Tokens of a chunk."""
        if len(chunk) > 64:
            return self.prefixes(chunk)[-1]
        if len(self.known) >= CACHED:
            self.known = {"": ("", 0)}
        return self.last_and_count(chunk, self.known)[1]

    def prefixes(self, chunk: str) -> list[int]:
        """Tokens of the chunk's first 0, 1, 2, ... characters."""
        last, count = [""], [0]
        for end in range(1, len(chunk) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = chunk[start:end]
                if piece in self.score and (not start or self.neighbours(last[start], piece)):
                    count.append(count[start] + 1)
                    break
            else:
                piece = chunk[end - 1]
                count.append(count[-1] + len(piece.encode()))
            last.append(piece)
        return count


@lru_cache(maxsize=1)
def piece_model(content: bytes) -> PieceModel:
    """The model of a file, kept with all chunks it has met for the next tasks of the same worker."""
    return PieceModel(content)


def chunks(text: str) -> list[str]:
    """Spaces followed by a word each, in the model's spelling, which puts one space before the text."""
    if not text:
        return []
    words = text.replace(GAP, " ").split(" ")
    if "" not in words:
        return [GAP + w for w in words]
    found, gaps = [], ""
    for word in words:
        gaps += GAP
        if word:
            found.append(gaps + word)
            gaps = ""
    return [*found, gaps] if gaps else found


def prefix_counts(text: str, model: PieceModel) -> np.ndarray:
    """Tokens of the text's first 0, 1, 2, ... characters."""
    out, total = [0], 0
    for i, chunk in enumerate(chunks(text)):
        counts = model.prefixes(chunk)
        # The first chunk's first space is the model's own; a prefix without any character has no tokens.
        out += [total + n for n in (counts[2:] if i == 0 else counts[1:])]
        total += counts[-1]
    return np.array(out, dtype=np.int64)


def count_and_fit(text: str, limit: int, model: PieceModel) -> tuple[int, int]:
    """Tokens of the whole text, and the length in characters of its longest prefix of at most ``limit`` tokens."""
    own = chunks(text)
    known = model.known
    totals = [*accumulate((k[1] if (k := known.get(c)) else model.count(c) for c in own), initial=0)]
    if totals[-1] <= limit:
        return totals[-1], len(text)
    at = int(np.searchsorted(totals, limit, side="right")) - 1  # the first chunk that does not fit whole
    fits = max(i for i, n in enumerate(model.prefixes(own[at])) if totals[at] + n <= limit)
    return totals[-1], max(0, sum(map(len, own[:at])) + fits - 1)


def with_token_counts(docs: DataFrame, model: Broadcast, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens (of the whole text) and fit_chars (characters of the longest prefix within ``limit``).

    ``model`` is the broadcast content of the model file. Existing columns of these names are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model.value)
        for column in batches:
            found = np.array([count_and_fit(t.as_py() or "", limit, pieces) for t in column], dtype=np.int64)
            yield pa.StructArray.from_arrays(list(map(pa.array, found.reshape(-1, 2).T)), names=["n_tokens", "fit_chars"])

    found = F.arrow_udf(run, "struct<n_tokens: bigint, fit_chars: bigint>")(F.col(text))
    (counts,) = free_names(docs, "counts")
    rows = docs.withColumn(counts, found)
    return rows.withColumns({c: F.col(f"{counts}.{c}") for c in ("n_tokens", "fit_chars")}).drop(counts)


def prefix_table(docs: DataFrame, model: Broadcast, text: str = "text", into: str = "prefix_tokens") -> DataFrame:
    """``docs`` with an array of the token counts at every prefix; entry i + 1 (from 1) is for i characters."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model.value)
        for column in batches:
            yield pa.array([prefix_counts(t.as_py() or "", pieces) for t in column], type=pa.list_(pa.int64()))

    return docs.withColumn(into, F.arrow_udf(run, "array<bigint>")(F.col(text)))
