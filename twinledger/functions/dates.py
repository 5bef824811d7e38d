"""Date keys, validation of date text, trailing windows and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
PATH_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
SUMMARY_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, the form both sides are joined on."""
    return F.date_format(_c(col), DATE_FORMAT)


def parse_date(col: Column | str) -> Column:
    """Date text in exactly ``yyyy-MM-dd`` form as a date; anything else is null."""
    c = _c(col)
    parsed = F.try_to_date(c, DATE_FORMAT)
    return F.when(F.date_format(parsed, DATE_FORMAT) == c, parsed)


def in_range(col: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """Inclusive date range test; on a date column it reaches the scan as pushed filters."""
    return _c(col).between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def text_in_range(col: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """Inclusive range test on ``yyyy-MM-dd`` text that must be a real date.

    The text comparison is pushed to the scan; the parse check removes look-alikes such as
    ``2024-03-15x``.
    """
    c = _c(col)
    s, e = _as_date(start).isoformat(), _as_date(end).isoformat()
    return c.between(F.lit(s), F.lit(e)) & parse_date(c).isNotNull()


def trailing_window(as_of: dt.date | str, days: int = 30) -> tuple[dt.date, dt.date]:
    """The ``days`` days that end the day before ``as_of``, both ends inclusive."""
    end = _as_date(as_of) - dt.timedelta(days=1)
    return end - dt.timedelta(days=days - 1), end


def stamp_for_path(run_ts: dt.datetime) -> str:
    """Run time in the form used in snapshot folder names."""
    return run_ts.strftime("%Y-%m-%d_%H-%M-%S")


def stamp_for_summary(run_ts: dt.datetime) -> str:
    """Run time in the form used in the run summary."""
    return run_ts.strftime("%Y-%m-%d %H:%M:%S")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
