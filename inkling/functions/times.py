"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_instant(year, month, day, hour=0, minute=0, second=0) -> datetime:
    """An aware UTC ``datetime``."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def instant_literal(ts: datetime) -> Column:
    """A timestamp literal for an aware ``datetime`` (naive means UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    micros = int(ts.timestamp()) * MICROS_PER_SECOND + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a timestamp, in UTC."""
    seconds = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND))
    of_day = F.pmod(seconds, F.lit(86_400))
    return F.concat(
        F.date_format(utc_date(ts), "yyyyMMdd"),
        F.format_string("%02d%02d%02d", (of_day / 3600).cast("int"), ((of_day % 3600) / 60).cast("int"), (of_day % 60).cast("int")),
    )


def stamp_text(ts: datetime) -> str:
    """``yyyyMMddHHmmss`` of a ``datetime`` in UTC (naive means UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S")


def parse_utc_stamp(stamp: Column) -> Column:
    """Timestamp of a 14-digit ``yyyyMMddHHmmss`` UTC stamp; null when not a valid time."""
    def part(start, length):
        return F.substring(stamp, start, length).try_cast("int")

    # A timestamp could also be made from second 60.
    second = F.when(part(13, 2) < 60, part(13, 2))
    return F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), second, F.lit("UTC"))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, floored (negative when end is earlier)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(60 * MICROS_PER_SECOND)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double (negative when end is earlier)."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))).cast("double")
