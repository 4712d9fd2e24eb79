"""Date expressions for hand-typed text dates and calendar months."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day separated by '-' or '/', with one- or two-digit month and day.
TEXT_DATE_PATTERN = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"

# Last month of the books: roll-forwards and month spines run up to it.
BOOKS_END = _dt.date(2025, 12, 31)
OPEN_END = _dt.date(9999, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_date(c) -> Column:
    """Parse hand-typed text such as ``2024-01-05`` or ``2024/1/5``.

    Anything else, including impossible dates like ``2024-02-30``, gives NULL.
    """
    c = _col(c)
    year = F.regexp_extract(c, TEXT_DATE_PATTERN, 1)
    month = F.lpad(F.regexp_extract(c, TEXT_DATE_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(c, TEXT_DATE_PATTERN, 3), 2, "0")
    return F.when(c.rlike(TEXT_DATE_PATTERN),
                  F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd"))


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_end(c) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(c))


def fiscal_year(c) -> Column:
    """The fiscal year is the calendar year."""
    return F.year(_col(c)).cast("bigint")


def lit_date(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def open_end(c) -> Column:
    """An open (NULL) end date stands for 9999-12-31."""
    return F.coalesce(_col(c), F.lit(OPEN_END))
