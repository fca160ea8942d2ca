"""Event-time parsing and UTC bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# createdAt as the feed writes it ("Mar 2, 2026 2:05:33 PM", English month) or ISO form.
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a"
CREATED_AT_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_created_at(created_at: Column) -> Column:
    """The post's event time as a UTC timestamp; null when empty or in neither form."""
    legacy = F.try_to_timestamp(F.concat(created_at, F.lit(" +0000")), F.lit(CREATED_AT_FORMAT + " Z"))
    iso = F.try_to_timestamp(created_at, F.lit(CREATED_AT_ISO_FORMAT))
    return F.coalesce(legacy, iso)


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """The UTC date of ``ts``."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday of a date's ISO week."""
    return F.trunc(day, "week")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")
