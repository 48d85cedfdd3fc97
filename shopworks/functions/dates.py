"""Calendar expressions for the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal from ISO text ('2025-07-01 00:00:00' or a bare date meaning midnight)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(str(value)))


def minus_months(ts: Column, months: int) -> Column:
    """Same day and time of day ``months`` calendar months earlier; a missing day becomes the month's end."""
    return ts - F.make_interval(F.lit(0), F.lit(months))


def minus_days(ts: Column, days: int) -> Column:
    return ts - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970 to the wall-clock time ``ts``, whatever the session's time zone."""
    minutes = F.unix_date(F.to_date(ts)).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def month_key(ts: Column) -> Column:
    """'YYYY-MM'."""
    return F.date_format(ts, "yyyy-MM")


def month_label(year: Column, month: Column) -> Column:
    """English three-letter month, a space and the year, e.g. 'Dec 2024'."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMM yyyy")


def us_date(ts: Column) -> Column:
    """month/day/year without leading zeros, e.g. '6/5/2025'."""
    return F.date_format(ts, "M/d/yyyy")
