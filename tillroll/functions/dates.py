"""Date handling for order dates stored as text or as epoch milliseconds.

Every expression here is independent of the session time zone: text is parsed
into ``date`` / ``timestamp_ntz`` values and epoch milliseconds are converted
with whole-day arithmetic, so a UTC midnight never shifts to another day.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def day_of(text: Column) -> Column:
    """The ``yyyy-MM-dd`` date at the start of ``text``; null if it is not a valid date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.substr(1, 10).try_cast("date"))


def datetime_of(text: Column) -> Column:
    """The whole stored date-time as a ``timestamp_ntz``; null if it does not parse."""
    return text.try_cast("timestamp_ntz")


def millis_of(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, from its date and clock fields.

    Built from whole days plus the time of day, so no session time zone (and
    no daylight-saving gap) is involved, unlike ``timestamp_diff``.
    """
    return (F.unix_date(ts.cast("date")).cast("long") * MILLIS_PER_DAY
            + F.hour(ts).cast("long") * 3_600_000 + F.minute(ts).cast("long") * 60_000
            + F.floor(F.date_part(F.lit("SECOND"), ts) * 1000).cast("long"))


def minute_number(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to a ``timestamp_ntz`` (no time zone involved)."""
    return F.unix_date(ts.cast("date")).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def epoch_millis(text: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to the stored date-time, both read as UTC."""
    return millis_of(datetime_of(text))


def day_of_epoch_millis(millis: Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).cast("int"))


def iso_day(date: Column) -> Column:
    """A date rendered ``yyyy-MM-dd``."""
    return date.cast("string")


def month_text(date: Column) -> Column:
    """A date's month rendered ``yyyy-MM`` (from its fields; no time zone involved)."""
    return F.concat(F.lpad(F.year(date).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(date).cast("string"), 2, "0"))


def month_bounds_millis(month: str) -> tuple[int, int]:
    """Half-open epoch-millisecond range ``[start, end)`` of a ``yyyy-MM`` month in UTC.

    Comparing the stored number with literal bounds lets Parquet skip row
    groups, where formatting every value first could not.
    """
    year, mon = (int(part) for part in month.split("-"))
    start = calendar.timegm((year, mon, 1, 0, 0, 0))
    nxt_year, nxt_mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    end = calendar.timegm((nxt_year, nxt_mon, 1, 0, 0, 0))
    return start * 1000, end * 1000
