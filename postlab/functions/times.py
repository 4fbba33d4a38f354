"""Post times.

Post dates arrive as text, mostly 'Mon Apr 06 22:19:45 PDT 2009'.  PDT and PST
both stand for the US Pacific zone, so the offset in force on that date is
used; UTC is read as UTC.  An ISO form 'yyyy-MM-dd HH:mm:ss' is read as UTC.
Anything else, including impossible dates, gives null.

Every time column in the tables is a UTC wall-clock ``TIMESTAMP_NTZ``; parsed
post times use the same convention, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


POST_DATE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} (PDT|PST|UTC) \d{4}\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_wall(instant: Column) -> Column:
    """An instant in whole seconds as UTC wall-clock time.

    Counted from 1970, since local times repeat when a session's zone leaves summer time.
    """
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def parse_post_time(date: Column | str) -> Column:
    """UTC wall-clock time of a post date, or null when the text does not parse.

    The shape is checked once with a regular expression; the day name is then
    skipped and the rest parsed with one datetime pattern.  The zone letters
    resolve to their region (PDT and PST to the US Pacific zone, with the
    offset in force on that date).  Impossible dates and times give null.
    """
    d = _c(date)
    post_form = F.try_to_timestamp(F.substring(d, 5, 64), F.lit("MMM dd HH:mm:ss z yyyy"))
    iso_form = F.try_to_timestamp(F.concat(d, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return F.when(d.rlike(POST_DATE), _utc_wall(post_form)).when(d.rlike(ISO_DATE), _utc_wall(iso_form))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock time."""
    return F.to_date(_c(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC."""
    return F.unix_timestamp(_c(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in whole seconds, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def truncate_to_minute(ts: Column | str) -> Column:
    """The time with seconds and fractions set to zero."""
    return F.date_trunc("minute", _c(ts)).cast("timestamp_ntz")


def minute_text(ts: Column | str) -> Column:
    """A time shown as dd/MM/yy HH:mm."""
    return F.date_format(_c(ts), "dd/MM/yy HH:mm")
