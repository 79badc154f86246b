"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def week_start(date: Column | str = "date") -> Column:
    """The Monday on or before the date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def lag_days(date: Column | str = "date", loaded_at: Column | str = "loaded_at") -> Column:
    """Whole days from the start of ``date`` (UTC) to ``loaded_at``, rounded down."""
    d = F.col(date) if isinstance(date, str) else date
    ts = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    micros = F.unix_micros(ts) - F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def year_range(year: int, date: Column | str = "date") -> Column:
    """``date`` falls in the calendar year, as a half-open range.

    A range, unlike ``year(date) = y``, reaches the Parquet reader as a
    pushed filter and prunes date partitions.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))
