"""Time functions: epoch conversion, local clocks, derived features and dates.

All functions are independent of the session time zone: UTC wall-clock times
are built with ``timestampadd`` on a TIMESTAMP_NTZ epoch, and instants with an
explicit 'UTC' zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the study clock for snapshot features.
DEFAULT_LOCAL_ZONE = "America/New_York"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def millis_to_utc(millis: Column) -> Column:
    """Epoch milliseconds -> TIMESTAMP instant, milliseconds kept."""
    return F.timestamp_millis(millis.cast("bigint"))


def millis_to_utc_clock(millis: Column) -> Column:
    """Epoch milliseconds -> UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", millis.cast("bigint"), _epoch_ntz())


def to_local_time(millis: Column, zone: str = DEFAULT_LOCAL_ZONE) -> Column:
    """Epoch milliseconds -> wall-clock time of ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), millis_to_utc_clock(millis))


def fractional_hour(clock: Column) -> Column:
    """hour + minute / 60 + second / 3600 of a clock time, whole seconds."""
    return F.hour(clock) + F.minute(clock) / 60.0 + F.second(clock) / 3600.0


def monday_weekday(clock: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(clock)


def utc_day(millis: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant."""
    return F.to_date(millis_to_utc_clock(millis))


def utc_hour(millis: Column) -> Column:
    """UTC hour 0-23 of an epoch-millisecond instant."""
    return F.hour(millis_to_utc_clock(millis))


def format_utc(ts: Column, session_zone: str) -> Column:
    """Instant -> 'YYYY-MM-DD HH:MM:SS.ffffff+00:00' (six fraction digits)."""
    utc_clock = F.to_utc_timestamp(ts, session_zone)
    return F.date_format(utc_clock, "yyyy-MM-dd HH:mm:ss.SSSSSS'+00:00'")


def crash_datetime(year: Column, month: Column, day: Column, hour: Column,
                   minute: Column, max_year: int = 2015) -> Column:
    """Crash time without zone, or NULL when unknown or impossible.

    The guard admits YEAR <= max_year, MONTH <= 12, DAY <= 31, HOUR <= 24 and
    MINUTE <= 60; the remaining values must form a real date and time, so
    hour 24, minute 60 and 30 February give NULL.
    """
    guard = (
        (year <= max_year) & (month <= 12) & (day <= 31) & (hour <= 24) & (minute <= 60)
    )
    stamp = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"),
        hour.cast("int"), minute.cast("int"), F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(guard, stamp)


def instant_in_zone(clock: Column, zone: Column) -> Column:
    """Instant of a zone-less clock time read in ``zone``.

    A time that the clock showed twice is the earlier instant; one that it
    skipped takes the offset before the change.
    """
    return F.try_make_timestamp(F.year(clock), F.month(clock), F.dayofmonth(clock), F.hour(clock),
                                F.minute(clock), F.second(clock).cast("decimal(16,6)"), zone)


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """Date from parts, NULL when they do not form a real date."""
    stamp = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    return F.to_date(stamp)


def date_from_digits(text: Column, layout: str) -> Column:
    """Parse an all-digit date text such as MMDDYYYY, MMYYYY or YYYYMMDD.

    ``layout`` names the positions with the letters M, D and Y; a missing day
    means the first of the month.  Blank, non-digit, all-zero or impossible
    values give NULL.
    """
    def part(letter: str) -> Column | None:
        start = layout.find(letter)
        if start < 0:
            return None
        width = layout.count(letter)
        return F.substring(text, start + 1, width).cast("int")

    digits = text.rlike("^[0-9]{%d}$" % len(layout))
    day = part("D")
    return F.when(digits, safe_date(part("Y"), part("M"), day if day is not None else F.lit(1)))
