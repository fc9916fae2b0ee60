"""Reporting weeks run Monday to Sunday and are named by their Monday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A logical run date from 'YYYY-MM-DD' text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def monday_of(value: str | dt.date) -> dt.date:
    """The Monday on or before a date (a Sunday maps six days back)."""
    d = as_date(value)
    return d - dt.timedelta(days=d.weekday())


def sunday_of(value: str | dt.date) -> dt.date:
    """The Sunday on or after a date."""
    return monday_of(value) + dt.timedelta(days=6)


def week_params(ds: str | dt.date) -> dict[str, dt.date]:
    """Named SQL parameters of a run: ``:ds``, ``:week_start``, ``:week_end``."""
    d = as_date(ds)
    return {"ds": d, "week_start": monday_of(d), "week_end": sunday_of(d)}


def week_start(c: Column | str) -> Column:
    """Monday on or before a date or timestamp column."""
    return F.trunc(F.to_date(c), "week")


def week_end(c: Column | str) -> Column:
    """Sunday on or after a date or timestamp column."""
    return F.date_add(week_start(c), 6)


def date_text(c: Column | str) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return F.date_format(F.to_date(c), "yyyy-MM-dd")


def utc_clock() -> dt.datetime:
    """The time now in UTC, without a zone, as tables store it."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def clock_column(clock: dt.datetime) -> Column:
    """A zoneless clock as a timestamp column, whatever zone this machine is in."""
    return F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")
