"""Date expressions shared by the cleansing and reporting steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting date used for ages, recency and impossible birth dates.
AS_OF = dt.date(2026, 1, 1)


def decode_int_date(col: Column | str) -> Column:
    """A ``yyyymmdd`` integer as a date; anything else (0, NULL, impossible) is NULL.

    The date is calculated, which is several times faster than parsing its text.
    """
    c = F.col(col) if isinstance(col, str) else col
    year, month, day = F.floor(c / 10000).cast("int"), F.floor(c / 100).cast("int") % 100, (c % 100).cast("int")
    date = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    # A day past the end of its month leads into the next one.
    return F.when(c.between(10000000, 99999999) & month.between(1, 12) & day.between(1, 31),
                  F.when(F.month(date) == month, date))


def completed_years(born: Column | str, as_of: dt.date = AS_OF) -> Column:
    """Whole years from ``born`` to ``as_of``."""
    b = F.col(born) if isinstance(born, str) else born
    birthday_ahead = (F.month(b) * 100 + F.dayofmonth(b)) > (as_of.month * 100 + as_of.day)
    return (F.lit(as_of.year) - F.year(b) - F.when(birthday_ahead, 1).otherwise(0)).cast("int")


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
