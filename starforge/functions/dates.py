"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_date(c: str | Column) -> Column:
    """``yyyyMMdd`` integer to DATE.

    NULL when the value is NULL or 0, when its decimal text is not 8
    characters long (so ``-1234567`` and ``2020013`` are rejected), or when it
    is no real calendar day (``20200231``).  Never raises.

    Year, month and day are taken from the number: parsing its text takes many times longer.
    """
    raw = F.col(c) if isinstance(c, str) else c
    year, month, day = F.floor(raw / 10_000).cast("int"), F.floor(raw / 100) % 100, (raw % 100).cast("int")
    fits = raw.between(10_000_000, 99_999_999) & month.between(1, 12)
    date = F.date_add(F.make_date(F.when(fits, year), F.when(fits, month.cast("int")), F.lit(1)), day - 1)
    return F.when(F.dayofmonth(date) == day, date)


def is_after(c: str | Column, as_of: str) -> Column:
    """True when a date or timestamp lies after the run time ``as_of``."""
    raw = F.col(c) if isinstance(c, str) else c
    return raw.cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz")
