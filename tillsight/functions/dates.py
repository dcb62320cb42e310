"""Calendar readings of the text ``date`` and ``time`` fields.

The sales log keeps dates and times as text.  Most rows write a date as
``yyyy-MM-dd``; a few tills write ``yyyy/MM/dd``.  Only real calendar dates
are read (``2021-02-30`` is not), using Spark's strict ``try_to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the day index used by trend and forecast models.
EPOCH_DAY = "2021-01-04"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(date: str | Column = "date") -> Column:
    """The date when written ``yyyy-MM-dd`` and real, else null."""
    return F.try_to_date(_col(date), "yyyy-MM-dd")


def calendar_date(date: str | Column = "date") -> Column:
    """The date when written ``yyyy-MM-dd`` or ``yyyy/MM/dd`` and real, else null."""
    d = _col(date)
    return F.coalesce(F.try_to_date(d, "yyyy-MM-dd"),
                      F.try_to_date(d, "yyyy/MM/dd"))


def sale_month(date: str | Column = "date") -> Column:
    """``yyyy-MM`` of a real calendar date in either spelling, else null."""
    return F.date_format(calendar_date(date), "yyyy-MM")


def day_index(day: str | Column, epoch: str = EPOCH_DAY) -> Column:
    """Whole days from ``epoch`` to the date column ``day``."""
    return F.datediff(_col(day), F.to_date(F.lit(epoch)))


def valid_hour(time: str | Column = "time") -> Column:
    """Hour 0-23 of a valid ``HH:mm:ss`` text, else null."""
    t = _col(time)
    ok = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(ok, F.substring(t, 1, 2).cast("int"))


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def sale_timestamp(date: str | Column = "date", time: str | Column = "time") -> Column:
    """Sale moment from a date text in either spelling and an ``HH:mm:ss`` text.

    Null if either is invalid.
    """
    return F.try_to_timestamp(F.concat_ws(" ", F.replace(_col(date), F.lit("/"), F.lit("-")),
                                          _col(time)),
                              F.lit("yyyy-MM-dd HH:mm:ss"))
