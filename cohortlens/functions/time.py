"""Epoch conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of whole epoch seconds."""
    s = _col(seconds).cast("long")
    days = F.floor(s / F.lit(86400))
    return F.date_add(_epoch(), days.cast("int"))


def utc_datetime_text(seconds: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC; null stays null."""
    s = _col(seconds).cast("long")
    sod = F.pmod(s, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date_of_seconds(s), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(sod / 60) % 60), F.lit(":"),
        two(sod % 60),
    )


def utc_month_text(seconds: Column | str) -> Column:
    """UTC calendar month of epoch seconds as ``yyyy-MM``."""
    return F.date_format(utc_date_of_seconds(seconds), "yyyy-MM")


def timestamp_from_millis(millis: Column | str) -> Column:
    """An instant from epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_millis(_in_range(_col(millis).cast("long")))


def _in_range(millis: Column) -> Column:
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis)


def utc_date_of_millis(millis: Column | str) -> Column:
    m = _in_range(_col(millis).cast("long"))
    return F.date_add(_epoch(), F.floor(m / F.lit(86_400_000)).cast("int"))
