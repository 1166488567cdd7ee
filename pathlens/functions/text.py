"""Small string expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Leading or trailing white space: space, tab, line feed, carriage return, form feed, vertical tab.
WS_EDGES = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks), unlike ``trim``."""
    return F.regexp_replace(_col(c), WS_EDGES, "")


def non_empty(c: Column | str) -> Column:
    """NULL for NULL or the empty string, else the value."""
    x = _col(c)
    return F.when(x != F.lit(""), x)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def monday(d: Column | str) -> Column:
    """The Monday on or before a DATE."""
    x = _col(d)
    return F.date_sub(x, (F.dayofweek(x) + F.lit(5)) % F.lit(7))


def utc_week(ts: Column | str) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    return monday(utc_date(ts))


def parse_utc(text: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SS`` text as a UTC instant, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(F.regexp_replace(_col(text), " ", "T"), F.lit("Z")))


def utc_instant(bound: Column | dt.datetime | dt.date | str) -> Column:
    """A time bound as an instant. Text, dates and times without a zone are read as UTC."""
    if isinstance(bound, Column):
        return bound.cast("timestamp")
    time = bound if isinstance(bound, dt.datetime) else dt.datetime.fromisoformat(str(bound))
    return F.lit(time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc))


def first_digits(c: Column | str) -> Column:
    """The first run of decimal digits as a number, NULL when there is none."""
    d = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(d != "", d.cast("decimal(38,0)"))
