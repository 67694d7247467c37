"""Small helpers that the text operators share: word rules, row keys, hash folds, Arrow access."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps ASCII capitals to small letters and every other ASCII byte that is no letter or digit to a space.
ALNUM_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) runs of anything but space and the control characters tab to carriage return."""
    return text.lower().split()


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(ALNUM_FOLD).split()


def utf8(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow string column as UTF-8 bytes; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py() or b""


def fold(key: str, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a row by the CRC-32 of its key as text; a null key counts as empty text."""
    return F.expr(f"pmod(crc32(coalesce(CAST(`{key}` AS STRING), '')), {folds})")


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of a text that, beside the document id, names a row without carrying its text."""
    return F.expr(f"xxhash64(coalesce(`{text}`, ''))")


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``rows`` has it, for columns added for a while."""
    taken = {c.lower() for c in rows.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def matched_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` semi- or anti-joined (``how``) with ``rows`` by doc_id and text_key; all columns stay as they are."""
    own, other_id, other_key = free_names(docs, "own_key", "other_id", "other_key")
    others = rows.selectExpr(f"doc_id AS {other_id}", f"text_key AS {other_key}")
    same = F.expr(f"doc_id <=> {other_id} AND {own} = {other_key}")
    return docs.withColumn(own, text_key()).join(others, same, how).drop(own)
