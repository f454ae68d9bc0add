"""Month keys and month arithmetic on integer (year, month) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month_key(year: Column | str, month: Column | str) -> Column:
    """Zero-padded ``YYYY-MM`` text (string functions only, safe under ANSI)."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return year * F.lit(12) + month


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month as a DATE."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return F.make_date(year, month, F.lit(1))


def index_to_key(index: Column) -> Column:
    """Inverse of :func:`month_index`, as ``YYYY-MM`` text."""
    year = F.floor((index - 1) / 12).cast("int")
    month = (index - year * 12).cast("int")
    return year_month_key(year, month)
