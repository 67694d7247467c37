"""Removes passages that repeat across documents, by winnowing over line hashes.

A passage is a run of consecutive lines holding at least ``min_words`` words.
Every line starts the shortest such run (and ends one, so that runs extend both
ways up to their last line). Each run chooses its smallest line hash as its
fingerprint, so equal runs always choose the same one. Only runs whose
fingerprint was chosen at two or more places go on; they are matched whole, the
earliest place keeps its copy, and at all later places the run's lines are
deleted. What is deleted is thus exactly the union of all later copies of
passages, however long, but for lines of the copy's own first place: where a
text repeats itself without a break, the first of the overlapping copies stays.

Order is by doc_id (nulls first), then text hash, then line. Lines compare by
their text without surrounding white space. Null and empty texts stay as they
are. A row repeated with its id and text is one document delivered twice: both
copies come out alike. A document made up of earlier passages only keeps its
row with an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import free_names, text_key, utf8
from shoplens.session import ensure_checkpoint_dir

RUN = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("mark", pa.int64()), ("run", pa.int64())])


def passages(text: bytes, min_words: int) -> list[tuple[int, int, int, int]]:
    """(first line, line after the last, fingerprint, hash of the run) of the shortest runs from and to every line."""
    lines = text.split(b"\n")
    total = np.cumsum([0, *(len(line.split()) for line in lines)])
    if total[-1] < min_words:
        return []
    hashes = np.array([xxhash.xxh64_intdigest(line.strip()) for line in lines], dtype=np.uint64).view(np.int64)
    stops = np.searchsorted(total, total[:-1] + min_words)
    runs = {(i, int(stop)) for i, stop in enumerate(stops) if stop <= len(lines)}
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    runs |= {(int(start), i + 1) for i, start in enumerate(starts) if start >= 0}
    return [
        (a, b, int(hashes[a:b].min()), xxhash.xxh64_intdigest(hashes[a:b].tobytes()) - (1 << 63))
        for a, b in sorted(runs)
    ]


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts without the lines covered by their (start, stop) runs; null where there are none."""
    kept = []
    for text, runs in zip(texts, cuts, strict=True):
        if not runs.is_valid or not text.is_valid:
            kept.append(None)
            continue
        gone = {i for run in runs.as_py() for i in range(run["start"], run["stop"])}
        kept.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone))
    return pa.array(kept, type=texts.type)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text_key, start, stop): the line runs that repeat a passage of an earlier place."""
    ensure_checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [passages(text, min_words) for text in utf8(column)]
            offsets = pa.array(np.cumsum([0, *map(len, found)]), type=pa.int32())
            values = np.array([x for runs in found for x in runs], dtype=np.int64).reshape(-1, len(RUN))
            columns = [pa.array(values[:, i], type=field.type) for i, field in enumerate(RUN)]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(RUN)))

    kind = "array<struct<start:int, stop:int, mark:bigint, run:bigint>>"
    runs = (
        docs.select("doc_id", text_key().alias("text_key"), F.arrow_udf(run, kind)("text").alias("runs"))
        .selectExpr("doc_id", "text_key", "inline(runs)")
        .checkpoint()
    )
    place = "struct(doc_id IS NOT NULL AS known, doc_id, text_key, start)"
    marks = runs.groupBy("mark").agg(F.expr(f"min({place}) AS low"), F.expr(f"max({place}) AS high")).where("low < high")
    shared = runs.join(marks.select("mark"), "mark", "left_semi")
    first = shared.groupBy("run").agg(F.expr(f"min({place}) AS low"), F.expr(f"max({place}) AS high")).where("low < high")
    # A copy that begins inside the first one, as in a text that repeats itself, loses only what lies behind that.
    own = "doc_id <=> low.doc_id AND text_key = low.text_key"
    return shared.join(first, "run").where(f"{place} > low").selectExpr(
        "doc_id", "text_key", f"if({own}, greatest(start, low.start + stop - start), start) AS start", "stop"
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with every later copy of a passage of ``min_words`` words or more deleted from its text.

    All rows and columns stay; where a column ``n_chars`` holds the text's length, it is brought up to date.
    """
    own, key, other, runs = free_names(docs, "own_key", "cut_key", "cut_id", "cuts")
    cuts = repeated_passages(docs, min_words).selectExpr(f"doc_id AS {other}", f"text_key AS {key}", "start", "stop")
    cuts = cuts.distinct().groupBy(other, key).agg(F.expr("collect_list(struct(start, stop))").alias(runs))
    found = docs.withColumn(own, text_key()).join(cuts, F.expr(f"doc_id <=> {other} AND {own} = {key}"), "left")
    shorter = F.arrow_udf(_without, "string")(F.expr(f"if({runs} IS NULL, NULL, text)"), F.col(runs))
    found = found.withColumn("text", F.when(F.col(runs).isNull(), F.col("text")).otherwise(shorter))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.expr(f"if({runs} IS NULL, n_chars, length(text))").cast(kind))
    return found.select(*[f"`{c}`" for c in docs.columns])
