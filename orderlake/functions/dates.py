"""Date helpers: file-name date tokens, calendar days and month keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column) -> Column:
    """The last path component: ``shop01/orders_20251101.csv`` -> ``orders_20251101.csv``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def folder_name(path: str | Column) -> Column:
    """The part of a relative path before the first ``/`` (the shop folder)."""
    return F.substring_index(_col(path), "/", 1)


def stem(name: str | Column) -> Column:
    """A base name without its last extension (``a.csv.bak`` -> ``a.csv``)."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def date_token(name: str | Column) -> Column:
    """First run of 8 consecutive digits in the stem of a base name, else null."""
    tok = F.regexp_extract(stem(name), r"(\d{8})", 1)
    return F.when(tok != "", tok)


def token_date(token: str | Column) -> Column:
    """An 8-digit token read as ``yyyyMMdd``; null when it is not a real date."""
    return F.try_to_date(_col(token), "yyyyMMdd")


def file_date(source_file: str | Column = "source_file") -> Column:
    """The date written in an order file's name (``orders_20251101.csv``)."""
    return token_date(date_token(base_name(source_file)))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_key(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def parse_day(value: str | dt.date | dt.datetime | None) -> dt.date | None:
    """Parse a window bound given as ``YYYY-MM-DD`` or ``YYYYMMDD`` text or a date.

    A datetime is floored to its day, as window bounds always start at midnight.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    raise ValueError(f"not a date: {value!r}")


def in_day_window(ts: Column, start: dt.date | None, end: dt.date | None) -> Column | None:
    """Rows at or after ``start`` midnight and before the midnight after ``end``.

    Comparisons on the raw timestamp reach the Parquet scan as pushed filters.
    Returns None when neither bound is given (keep everything, nulls too).
    """
    cond = None
    if start is not None:
        lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
        cond = ts >= lo
    if end is not None:
        hi = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        c = ts < hi
        cond = c if cond is None else cond & c
    return cond
