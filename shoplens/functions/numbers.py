"""Numeric expressions: money, counts, percents and age bands."""

from __future__ import annotations

MONEY = "DECIMAL(18,2)"
# A decimal number as text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

# Age band labels: under 20, 20 to 29, and 30 and over.
AGE_BANDS = ("20", "20_30", "30_")


def to_money(text: str) -> str:
    """Decimal text to DECIMAL(18,2); null when the text is not a decimal number."""
    return f"CASE WHEN ({text}) RLIKE r'{DECIMAL_TEXT}' THEN try_cast(trim({text}) AS {MONEY}) END"


def to_int(text: str) -> str:
    """Integer text to INT; null when the text is not an integer."""
    return f"CASE WHEN ({text}) RLIKE r'{INTEGER_TEXT}' THEN try_cast(trim({text}) AS INT) END"


def percent(n: str, total: str) -> str:
    """Percent with one decimal, halves rounded up, computed in doubles.

    ``floor(n * 1000 / total + 0.5) / 10``: 1 of 16 gives 6.3 and 23 of 80
    gives 28.8. A zero or missing total gives 0.0.
    """
    ratio = f"try_divide(CAST({n} AS DOUBLE) * 1000.0D, CAST({total} AS DOUBLE))"
    return f"coalesce(CAST(floor({ratio} + 0.5D) AS DOUBLE) / 10.0D, 0.0D)"


def age_band(age: str) -> str:
    """Band label of an age; null ages have no band."""
    return (
        f"CASE WHEN ({age}) IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN ({age}) < 20 THEN '20' WHEN ({age}) < 30 THEN '20_30' ELSE '30_' END"
    )
