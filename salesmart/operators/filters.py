"""Row filters of the cleaning rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive(*cols: str) -> Column:
    """True when every column is above zero; NULL counts as failing."""
    conds = [F.coalesce(F.col(c) > 0, F.lit(False)) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def keep_positive(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep rows whose measures are all above zero; NULL is dropped too."""
    if not cols:
        return df
    return df.filter(positive(*cols))
