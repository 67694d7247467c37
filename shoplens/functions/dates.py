"""Date and time expressions.

Log times are instants; their day and hour are taken in UTC from the epoch
milliseconds, so results do not depend on the session time zone. Order and
user times are wall-clock text written by the shop database and are split as
written, with no zone conversion.
"""

from __future__ import annotations

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Exact layouts accepted for database text: a date, and a date with time.
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}$"
DATETIME_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def epoch_millis(ts: str) -> str:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return f"unix_millis(CAST({ts} AS TIMESTAMP))"


def utc_date(ms: str) -> str:
    """UTC calendar date of an epoch-millisecond value."""
    return f"date_from_unix_date(CAST(floor(({ms}) / {MS_PER_DAY}) AS INT))"


def utc_hour(ms: str) -> str:
    """Two-digit UTC hour ("00" to "23") of an epoch-millisecond value."""
    return f"lpad(CAST(CAST(floor(pmod({ms}, {MS_PER_DAY}) / {MS_PER_HOUR}) AS INT) AS STRING), 2, '0')"


def strict_date(text: str) -> str:
    """``yyyy-MM-dd`` text to a DATE; null unless exactly that layout and a real day."""
    return (
        f"CASE WHEN ({text}) RLIKE r'{DATE_LAYOUT}' "
        f"THEN CAST(try_to_timestamp({text}, 'yyyy-MM-dd') AS DATE) END"
    )


def strict_datetime(text: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; null unless exactly that layout and a real time."""
    return (
        f"CASE WHEN ({text}) RLIKE r'{DATETIME_LAYOUT}' "
        f"THEN try_to_timestamp({text}, 'yyyy-MM-dd HH:mm:ss') END"
    )


def order_date(create_time: str) -> str:
    """Date written in a valid ``yyyy-MM-dd HH:mm:ss`` creation time (null otherwise)."""
    return f"CASE WHEN ({strict_datetime(create_time)}) IS NOT NULL THEN CAST(substring({create_time}, 1, 10) AS DATE) END"


def order_hour(create_time: str) -> str:
    """Two-digit hour written in a valid creation time (null otherwise)."""
    return f"CASE WHEN ({strict_datetime(create_time)}) IS NOT NULL THEN substring({create_time}, 12, 2) END"


def age_years(birthday: str, as_of: str) -> str:
    """Whole days from birthday to ``as_of`` divided by 365, rounded down.

    This is the day-count age the dashboard has always shown, not calendar age.
    """
    return f"CAST(floor(datediff({as_of}, {birthday}) / 365) AS INT)"


def previous_day(day: str) -> str:
    """The calendar day before ``day``."""
    return f"date_sub({day}, 1)"


def report_date(day: str, today: str = "current_date()") -> str:
    """The day a report is for: the given day, or ``today`` when it is missing."""
    return f"coalesce(CAST({day} AS DATE), {today})"
