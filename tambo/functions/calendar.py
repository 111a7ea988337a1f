"""Calendar expressions for the date dimension.

The calendar pairs the calendar year with the ISO week and the ISO weekday
(Monday 1 .. Sunday 7); names are full English names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer key year*10000 + month*100 + day."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """The twelve calendar columns of one date, keyed by ``date_key``."""
    d = _col(d)
    iso_day = (F.weekday(d) + 1).cast("smallint")
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        iso_day.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_day.isin(6, 7).alias("is_weekend"),
    ]
