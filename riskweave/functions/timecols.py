"""Column expressions for event times.

Payment times arrive as exported text in a few ISO-8601 shapes:
``2025-11-15T02:18:49Z``, ``2025-11-15 02:18:49`` (no zone, meant as UTC),
``2025-11-15T05:18:49+03:00`` and ``2025-11-15T02:18:49.000Z``.  Anything else
(``N/A``, ``31/12/2025 10:00``, epoch digits, an impossible date) is invalid.

The text is matched once against the accepted shape, gets a ``Z`` if it names no
zone, and is cast to a timestamp, which rejects impossible calendar fields.  The
cast is many times faster than parsing by a format, and most jobs parse every
payment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape: date, 'T' or one space, time, optional fraction, optional zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"
#: Longest text whose fraction surely has no more than the nine digits that a cast can read.
SHORT_FRACTION = 29

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """UTC instant of an exported event-time text, or NULL when unreadable."""
    s = _col(text)
    # Digits after the microseconds are dropped.
    short = F.when(F.length(s) > SHORT_FRACTION, F.regexp_replace(s, r"(\.\d{6})\d+", "$1")).otherwise(s)
    zoned = F.endswith(s, F.lit("Z")) | F.substring(s, -6, 1).isin("+", "-")
    return F.when(s.rlike(EVENT_TIME_PATTERN), F.when(zoned, short).otherwise(F.concat(short, F.lit("Z"))).try_cast("timestamp"))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(_col(ts))


def hour_of(ts) -> Column:
    return F.hour(_col(ts))


def weekday_monday0(ts) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(ts))


def whole_days_between(earlier, later) -> Column:
    """Whole 24-hour periods from one instant to a later one, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def time_feature_columns(ts) -> dict[str, Column]:
    """Hour, day of month, weekday, weekend and business-hours flags; all NULL when ts is NULL."""
    t = _col(ts)
    dow = weekday_monday0(t)
    hour = hour_of(t)
    return {
        "transaction_hour": hour.cast("int"),
        "transaction_day": F.dayofmonth(t).cast("int"),
        "transaction_dayofweek": dow.cast("int"),
        "is_weekend": F.when(t.isNotNull(), dow.isin(5, 6).cast("int")),
        "is_business_hours": F.when(t.isNotNull(), hour.between(9, 17).cast("int")),
    }
