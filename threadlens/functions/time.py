"""Date and time column expressions.  Every time in the library is UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch seconds (possibly fractional) to a UTC timestamp."""
    return F.timestamp_seconds(c)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def iso_week_monday(ts: Column) -> Column:
    """Monday (UTC date) of the ISO week that holds the time."""
    return F.to_date(F.date_trunc("week", ts))


def iso_weekday(ts: Column) -> Column:
    """ISO day of week: 1 = Monday .. 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def month_start(ts: Column) -> Column:
    return F.to_date(F.date_trunc("month", ts))


def age_in_days(created_epoch: Column, as_of: dt.datetime) -> Column:
    """Fractional days between a creation time in epoch seconds and as_of."""
    return (F.lit(as_of.timestamp()) - created_epoch) / F.lit(float(SECONDS_PER_DAY))


def run_id_of(as_of: dt.datetime) -> str:
    """Run id of a run at as_of: its UTC date as yyyyMMdd."""
    return as_of.astimezone(dt.timezone.utc).strftime("%Y%m%d")


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Parse or normalize an instant to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
