"""Calendar attributes of a date column.

``Week`` is the ISO-8601 week number while ``Year`` stays the calendar year, so
2027-01-01 is Year 2027, Week 53. Month and day names are full English names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_key(c: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyyMMdd").cast("int")


def with_calendar(df: DataFrame, date_col: str = "FullDate") -> DataFrame:
    d = F.col(date_col)
    return df.select(
        date_key(d).alias("DateKey"),
        d.alias("FullDate"),
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.weekofyear(d).alias("Week"),
        F.dayofmonth(d).alias("Day"),
        F.date_format(d, "EEEE").alias("DayName"),
    )
