"""Local calendar time for epoch and instant columns.

Expressions here assume a UTC session (see :func:`telemark.session.use_utc`);
the target zone is always named explicitly, so daylight saving is applied by
Spark's zone rules rather than by fixed offsets.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Oslo"

# Epoch seconds of 2100-01-01 00:00 UTC: frame times at or beyond it (for
# example values stored in milliseconds) are not usable capture times.
EPOCH_LIMIT = 4102444800


def valid_epoch(t: Column) -> Column:
    """True for a usable capture time in epoch seconds."""
    return t.isNotNull() & (t >= 0) & (t < EPOCH_LIMIT)


def epoch_instant(t: Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(t)


def local_wall(instant: Column, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant.cast("timestamp_ntz"))


def local_date(instant: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date in ``tz`` of an instant."""
    return F.to_date(local_wall(instant, tz))


def wall_to_instant(wall: Column, tz: str = DEFAULT_TZ) -> Column:
    """The instant at which ``tz`` clocks show ``wall`` (a date or NTZ time)."""
    return F.to_utc_timestamp(wall.cast("timestamp_ntz").cast("timestamp"), tz)


def day_start_epoch(day: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds of local midnight starting ``day``."""
    return F.unix_seconds(wall_to_instant(day, tz))


def day_end_epoch(day: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds of the local midnight after ``day`` (23, 24 or 25 hours later)."""
    return F.unix_seconds(wall_to_instant(F.date_add(day, 1), tz))


def truncate_hour(wall: Column) -> Column:
    """A wall-clock time truncated to the hour, kept as TIMESTAMP_NTZ."""
    return F.date_trunc("hour", wall).cast("timestamp_ntz")


def utc_offset_seconds(instant: Column, tz: str = DEFAULT_TZ) -> Column:
    """The zone's offset from UTC at that instant, in seconds."""
    return (
        F.unix_micros(local_wall(instant, tz).cast("timestamp")) - F.unix_micros(instant)
    ) / F.lit(1000000)


@lru_cache(maxsize=None)
def zone_abbreviations(tz: str = DEFAULT_TZ) -> tuple[tuple[int, str], ...]:
    """(offset seconds, abbreviation) pairs the zone has used since 1970."""
    zone = ZoneInfo(tz)
    seen: dict[int, str] = {}
    for year in range(1970, 2101):
        for month in (1, 4, 7, 10):
            moment = dt.datetime(year, month, 15, tzinfo=dt.timezone.utc).astimezone(zone)
            seen.setdefault(int(moment.utcoffset().total_seconds()), moment.tzname())
    return tuple(sorted(seen.items()))


def zone_label(instant: Column, tz: str = DEFAULT_TZ) -> Column:
    """Zone abbreviation in force at the instant, such as CET or CEST."""
    offset = utc_offset_seconds(instant, tz)
    expr = None
    for seconds, name in zone_abbreviations(tz):
        expr = (F.when if expr is None else expr.when)(offset == seconds, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def time_label(instant: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", tz: str = DEFAULT_TZ) -> Column:
    """Local time formatted with ``pattern``, a space, and the zone abbreviation."""
    return F.concat_ws(
        " ", F.date_format(local_wall(instant, tz), pattern), zone_label(instant, tz)
    )


def local_day_bounds(day: dt.date, tz: str = DEFAULT_TZ) -> tuple[int, int]:
    """Epoch seconds [start, end) of a local day, for filters pushed to the scan."""
    zone = ZoneInfo(tz)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
    nxt = day + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return int(start.timestamp()), int(end.timestamp())


def local_month_bounds(year: int, month: int, tz: str = DEFAULT_TZ) -> tuple[int, int]:
    """Epoch seconds [start, end) of a local calendar month."""
    zone = ZoneInfo(tz)
    start = dt.datetime(year, month, 1, tzinfo=zone)
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = dt.datetime(ny, nm, 1, tzinfo=zone)
    return int(start.timestamp()), int(end.timestamp())


def as_utc(moment: dt.datetime | str) -> dt.datetime:
    """Parse or normalise a parameter instant to an aware UTC datetime."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def instant_literal(moment: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a parameter instant, independent of the session zone."""
    utc = as_utc(moment)
    micros = int((utc - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))
