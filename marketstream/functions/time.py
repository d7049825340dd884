"""Epoch-millisecond helpers that never depend on the session time zone.

Text is built from integer day and time-of-day arithmetic: a date has no time
zone in Spark, so ``cast(date as string)`` is the same in every session, and
all divisions are exact integer divisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_RENDERABLE_MS = -62_135_596_800_000
MAX_RENDERABLE_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c




def _day_number(ms: Column) -> Column:
    # (ms - pmod(ms, d)) is an exact multiple of d, so integral division is exact.
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def _renderable(ms: Column) -> Column:
    return ms.between(MIN_RENDERABLE_MS, MAX_RENDERABLE_MS)


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date (DateType) of an epoch-millisecond value; null outside years 1 to 9999."""
    ms = _col(ms)
    return F.when(_renderable(ms), F.date_from_unix_date(_day_number(ms)))


def utc_day(ms: Column | str) -> Column:
    """UTC date of an epoch-millisecond value as ``yyyy-MM-dd`` text."""
    return utc_date(ms).cast("string")


def epoch_ms_to_iso(ms: Column | str) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC.

    Null when ``ms`` is null or outside years 0001 to 9999; no input fails the job.
    """
    ms = _col(ms)
    tod = F.pmod(ms, F.lit(MS_PER_DAY))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = (tod / MS_PER_HOUR).cast("int")
    minutes = (F.pmod(tod, F.lit(MS_PER_HOUR)) / MS_PER_MINUTE).cast("int")
    seconds = (F.pmod(tod, F.lit(MS_PER_MINUTE)) / 1000).cast("int")
    millis = F.pmod(tod, F.lit(1000))
    text = F.concat(
        utc_day(ms),
        F.lit("T"),
        two(hours),
        F.lit(":"),
        two(minutes),
        F.lit(":"),
        two(seconds),
        F.lit("."),
        F.lpad(millis.cast("string"), 3, "0"),
        F.lit("Z"),
    )
    return F.when(_renderable(ms), text)


def bucket_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the fixed-size bucket holding ``ms``: floor(ms / size) * size, exact."""
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp; independent of the session time zone."""
    return F.unix_millis(_col(ts))
