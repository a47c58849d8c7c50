"""Date expressions: loose parsing, calendar months and display formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentflow.functions.text import ColumnOrName, _col


def lit_date(d: str | dt.date) -> Column:
    """A date literal, so Catalyst can fold it and push it into scans."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def parse_loose_date(c: ColumnOrName) -> Column:
    """Text that starts with ``yyyy-MM-dd``, or is ``dd/MM/yyyy``, as a date.

    Anything else, impossible dates included, gives NULL.
    """
    s = F.trim(_col(c))
    iso = F.regexp_extract(s, r"^(\d{4}-\d{2}-\d{2})", 1)
    br = F.regexp_extract(s, r"^(\d{2})/(\d{2})/(\d{4})$", 0)
    br_iso = F.concat_ws("-", F.substring(br, 7, 4), F.substring(br, 4, 2), F.substring(br, 1, 2))
    return (F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
             .when(br != "", F.try_to_date(br_iso, "yyyy-MM-dd")))


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole calendar months from ``start`` to ``end``: 12 x years + months.

    Days are ignored, so 31 January to 1 February is one month.
    """
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


_STYLES = {
    "iso": "yyyy-MM-dd",
    "datetime": "yyyy-MM-dd HH:mm:ss",
    "br": "dd/MM/yyyy",
    "month": "yyyy-MM",
    "folder": "yyyyMMdd_HHmmss",
}


def format_date(c: ColumnOrName, style: str = "iso") -> Column:
    """A date or timestamp as text in one of the named styles."""
    return F.date_format(_col(c), _STYLES[style])


def in_period(c: ColumnOrName, start: str | dt.date, end: str | dt.date | None = None) -> Column:
    """Inclusive period test; with no end the period is open."""
    x = _col(c)
    cond = x >= lit_date(start)
    if end is not None:
        cond = cond & (x <= lit_date(end))
    return cond


def trailing_window(c: ColumnOrName, days: int, as_of: str | dt.date) -> Column:
    """Rows dated later than ``as_of - days``, with no upper bound."""
    return _col(c) > F.date_sub(lit_date(as_of), days)
