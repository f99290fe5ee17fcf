"""General column expressions: keys, months, white space and time parsing."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(c: str | Column) -> Column:
    """Unsalted surrogate key: lower-case hex MD5 of the UTF-8 bytes; NULL stays NULL."""
    return F.md5(col_(c).cast("string"))


def year_month(c: str | Column) -> Column:
    """'yyyy-MM' of a date (the gold grain's month)."""
    return F.date_format(col_(c), "yyyy-MM")


def month_start(ym: str) -> date:
    """First day of a 'yyyy-MM' month."""
    y, m = ym.split("-")
    return date(int(y), int(m), 1)


def shift_month(ym: str, months: int) -> str:
    """'yyyy-MM' moved by a number of months."""
    y, m = (int(p) for p in ym.split("-"))
    total = y * 12 + (m - 1) + months
    return f"{total // 12:04d}-{total % 12 + 1:02d}"


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.trim(col_(c))


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+\z", "")


# An ISO-8601 date and time: optional seconds and fraction, optional 'Z' or
# +hh:mm / -hh:mm offset.  Values without a zone are UTC.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def parse_iso_instant(c: str | Column) -> Column:
    """ISO-8601 text to a UTC instant; NULL when missing, empty or invalid.

    Relies on the session zone being UTC for texts without an offset.
    """
    text = col_(c)
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def hour_text(ts: str | Column) -> Column:
    """Two-digit UTC hour '00'..'23' of an instant."""
    return F.date_format(col_(ts), "HH")


def ts_lit(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def date_lit(value: date) -> Column:
    return F.lit(value).cast("date")
