"""UTC calendar arithmetic on Spark ``TIMESTAMP`` columns.

A "day" is a UTC date and a bucket is a 15-minute UTC interval. Both are computed from the
epoch (``unix_micros``), so they do not depend on ``spark.sql.session.timeZone``. Filters are
written against timestamp literals on the raw ``time`` column instead, so that they reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """An aware UTC datetime from ``'2026-04-02 02:20'``, a date or a datetime (naive means UTC)."""
    if isinstance(value, dt.datetime):
        moment = value
    elif isinstance(value, dt.date):
        moment = dt.datetime(value.year, value.month, value.day)
    else:
        moment = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def parse_day(value: str | dt.date) -> dt.date:
    """A date from ``'2026-03-31'`` or a date/datetime."""
    if isinstance(value, dt.datetime):
        return parse_instant(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime usable in ``F.lit``."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def floor_to_bucket(moment: dt.datetime, minutes: int = 15) -> dt.datetime:
    """Start of the UTC bucket holding an instant."""
    moment = parse_instant(moment)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    step = dt.timedelta(minutes=minutes)
    return epoch + ((moment - epoch) // step) * step


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_bucket_start(col: Column | str, minutes: int = 15) -> Column:
    """Start of the UTC bucket of ``minutes`` holding a timestamp, as a ``TIMESTAMP``."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    step = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step))


def week_start_of_date(col: Column | str) -> Column:
    """Monday of the week holding a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "week")


def utc_week_start(col: Column | str) -> Column:
    """Monday (UTC) of the week holding a timestamp."""
    return week_start_of_date(utc_day(col))


def between_instants(col: str, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open ``start <= col < end`` on a raw timestamp column (pushed down to Parquet)."""
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))
