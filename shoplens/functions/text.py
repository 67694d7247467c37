"""String expressions: phone masking, alert ids and search tokens."""

from __future__ import annotations

# Asterisks that replace the tail of a phone number.
PHONE_MASK = "*******"

# One token per Han character, or per maximal run of other letters and digits
# (Java regular-expression syntax, applied to lower-cased text).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def quote(text: str | None) -> str:
    """A Python string as a Spark SQL string literal (NULL for None)."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def mask_phone(tel: str, keep: int = 4) -> str:
    """First ``keep`` characters followed by exactly seven asterisks; null stays null."""
    return f"CASE WHEN ({tel}) IS NOT NULL THEN concat(substring({tel}, 1, {keep}), '{PHONE_MASK}') END"


def alert_id(mid: str, ts: str) -> str:
    """Device id, an underscore, then the epoch minute of ``ts`` (epoch ms)."""
    return f"concat({mid}, '_', CAST(CAST(floor(({ts}) / 60000) AS BIGINT) AS STRING))"


def tokenize(text: str) -> str:
    """Search tokens of a text: lower-cased, Han characters one by one, other words whole."""
    return f"coalesce(regexp_extract_all(lower({text}), r'{TOKEN_PATTERN}', 0), array())"


def token_counts(tokens: str) -> str:
    """Array of ``struct(token, tf)``: each distinct token with its count in the array."""
    return f"transform(array_distinct({tokens}), t -> named_struct('token', t, 'tf', size(filter({tokens}, x -> x = t))))"
