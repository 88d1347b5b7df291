"""Date bounds and the day spine of the calendar dimension.

The bounds are a lazy one-row aggregate fed straight into ``sequence``, so building the
calendar never round-trips through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: first and last non-NULL day of a timestamp column."""
    d = F.to_date(F.col(col))
    return df.agg(F.min(d).alias("MinDate"), F.max(d).alias("MaxDate"))


def date_spine(bounds: DataFrame, out: str = "FullDate") -> DataFrame:
    """One row per day from MinDate to MaxDate, both included; empty without bounds."""
    return (bounds.filter(F.col("MinDate").isNotNull() & F.col("MaxDate").isNotNull())
            .select(F.explode(F.sequence("MinDate", "MaxDate", F.expr("INTERVAL 1 DAY")))
                    .alias(out)))
