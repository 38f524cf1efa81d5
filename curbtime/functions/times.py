"""Wall-clock arithmetic that ignores the session time zone.

`timestampdiff`, `unix_micros` and `date_trunc` interpret wall-clock times in the session time zone,
which shifts them around DST transitions. Subtraction and casts to dates do not.
"""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV {_MICROSECOND})"


def to_micros(timestamp: str) -> str:
    return micros_between(_EPOCH, timestamp)


def from_micros(micros: str) -> str:
    return f"({_EPOCH} + ({micros}) * {_MICROSECOND})"


def micros_to_minute_hundredths(micros: str) -> str:
    """Convert microseconds to integer hundredths of a minute, rounding half away from zero."""
    step = MICROS_PER_MINUTE // 100
    return f"(({micros} + IF({micros} < 0, {-step // 2}, {step // 2})) DIV {step})"


def month_start(timestamp: str) -> str:
    return f"trunc(CAST({timestamp} AS date), 'month')"


def year_month(date: str) -> str:
    """Format a date as yyyy-MM."""
    return f"concat(lpad(year({date}), 4, '0'), '-', lpad(month({date}), 2, '0'))"


def month_index(date: str) -> str:
    """Return a month index in which consecutive calendar months differ by one."""
    return f"(year({date}) * 12 + month({date}))"
