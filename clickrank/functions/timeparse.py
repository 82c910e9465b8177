"""Parsing the log's text times into typed values, and date parts.

Text times are strict: an event time counts only as exactly ``YYYY-MM-DD HH:MM:SS`` naming
a real time, a stay date only as exactly ``YYYY-MM-DD`` naming a real date. Anything else
(padding, a ``T`` separator, fractional seconds, slashes, impossible days) gives NULL
instead of failing the job. The shape is checked with a regular expression and the value
with ``try_cast``, both JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Known bad check-in literal in the source export and the date it stands for.
CHECKIN_REPAIRS = {"2161-10-00": "2016-01-20"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Text event time to ``timestamp_ntz``; NULL unless exact and real."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """Text date to ``date``; NULL unless exactly ``YYYY-MM-DD`` and real."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def repair(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace known bad literals before parsing."""
    c = _col(c)
    out = c
    for bad, good in mapping.items():
        out = F.when(c == F.lit(bad), F.lit(good)).otherwise(out)
    return out


def parse_checkin(c: str | Column = "srch_ci") -> Column:
    return parse_date(repair(c, CHECKIN_REPAIRS))


def parse_checkout(c: str | Column = "srch_co") -> Column:
    return parse_date(c)


def event_date(c: str | Column = "date_time") -> Column:
    """The event's calendar day: the text's first ten characters, if they are a real date."""
    return parse_date(F.substring(_col(c), 1, 10))


def epoch_millis(ts: str | Column) -> Column:
    """A zone-less timestamp read as UTC, in milliseconds since 1970-01-01."""
    ts = _col(ts)
    utc = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )
    return F.unix_millis(utc)


def date_parts(d: str | Column, prefix: str = "") -> list[Column]:
    """``year``, ``month`` and ``day`` of a date, as int columns."""
    d = _col(d)
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.dayofmonth(d).alias(f"{prefix}day"),
    ]


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    return F.make_date(_col(year), _col(month), _col(day))


def parse_time_columns(df, event_col: str = "date_time", ci_col: str = "srch_ci", co_col: str = "srch_co"):
    """Replace the three text time columns of ``df`` by typed ones, in place."""
    return df.withColumns(
        {
            event_col: parse_event_time(event_col),
            ci_col: parse_checkin(ci_col),
            co_col: parse_checkout(co_col),
        }
    )
