"""Time-zone-independent arithmetic on wall-clock timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These functions count
seconds from a fixed midnight origin instead.
"""

import re
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

# The origin precedes all real timestamps, so offsets are non-negative and truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def tick(time_sql: str, unit: int = SECOND) -> Column:
    """Return the index of the ``unit``-second time bucket containing the SQL timestamp expression ``time_sql``."""
    return expr(f"CAST({time_sql} - {_ORIGIN} AS BIGINT) DIV {unit:d}")


def tick_start(tick_index: Column, unit: int = SECOND) -> Column:
    """Return the start timestamp of a :func:`tick` bucket."""
    return expr(_ORIGIN) + (tick_index * unit).cast("interval second")


def truncate_time(time_column: str, unit: int) -> Column:
    """Truncate a timestamp to a whole ``unit``, such as a second, minute or hour."""
    return tick_start(tick(time_column, unit), unit)


def descending_time_key(time_column: str) -> Column:
    """Return a full-precision sort key that orders timestamps from latest to earliest."""
    return expr(f"{_ORIGIN} - {time_column}")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds for full-precision timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {count:d} SECONDS")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def week_start(date_column: str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_column, "week")


def is_among_days(day: Column, days: Collection[date]) -> Column:
    """Return whether a date is in ``days``. Avoids ``F.lit``, which rejects the year 1 dates sent by unset clocks."""
    return day.isin(*(expr(f"DATE '{target_day.isoformat()}'") for target_day in days))


def days_before(run_date: date, count: int = 7) -> list[date]:
    """Return the ``count`` calendar days before ``run_date`` (exclusive), oldest first."""
    return [run_date - timedelta(days=offset) for offset in range(count, 0, -1)]


def parse_date(text: str) -> date:
    """Parse a date in strict yyyy-MM-dd format. Raise ``ValueError`` if it is invalid."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"Expected a date written yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


def parse_days(text: str) -> list[date]:
    """Parse a single date or an inclusive FIRST..LAST range. Raise ``ValueError`` if it is invalid."""
    bounds = [parse_date(part) for part in text.split("..", 1)]
    if bounds[-1] < bounds[0]:
        raise ValueError(f"The range {text!r} ends before it begins")
    return [
        bounds[0] + timedelta(days=offset)
        for offset in range((bounds[-1] - bounds[0]).days + 1)
    ]
