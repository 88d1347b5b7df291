"""Left equi-join lookups from business keys to dimension columns.

A dimension that can grow with the data (products, stores) is joined without a hint:
adaptive execution measures it at run time and broadcasts it only when it is small,
and falls back to a sort-merge join otherwise. The calendar has one row per day of the
order span, which does not grow with data volume; its row count is checked (one small
aggregate) and it is broadcast only under ``MAX_BROADCAST_DAYS``. Where only the presence of an
id counts, far larger dimensions fit: ids are broadcast up to ``MAX_BROADCAST_IDS``, which
saves a shuffle of all facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(facts: DataFrame, dim: DataFrame, on: str | list[str], take: list[str],
           dim_on: str | list[str] | None = None) -> DataFrame:
    """Add ``take`` columns of ``dim`` by equal key; no match or a NULL key gives NULL.

    ``dim`` must be unique on its key, so the fact keeps its row count.
    """
    on = [on] if isinstance(on, str) else list(on)
    dim_on = on if dim_on is None else ([dim_on] if isinstance(dim_on, str) else list(dim_on))
    renamed = dim.select(*[F.col(d).alias(f"_lk_{i}") for i, d in enumerate(dim_on)],
                         *[F.col(c) for c in take])
    cond = None
    for i, f in enumerate(on):
        term = facts[f] == renamed[f"_lk_{i}"]
        cond = term if cond is None else cond & term
    return facts.join(renamed, cond, "left").drop(*[f"_lk_{i}" for i in range(len(on))])


MAX_BROADCAST_DAYS = 1_000_000

# Some 100 bytes each in memory, on the driver while they are sent and on every executor.
MAX_BROADCAST_IDS = 4_000_000


def mark_known(facts: DataFrame, dim: DataFrame, on: str, mark: str) -> DataFrame:
    """Add ``mark``: true where ``dim`` has the id ``on``, else NULL. ``dim`` must be unique on it."""
    ids = dim.select(on)
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return lookup(facts, ids.withColumn(mark, F.lit(True)), on, [mark])


def calendar_side(calendar: DataFrame) -> DataFrame:
    """The calendar marked for broadcast when its checked row count allows it."""
    return F.broadcast(calendar) if calendar.count() <= MAX_BROADCAST_DAYS else calendar


def lookup_date(facts: DataFrame, calendar: DataFrame, at: str,
                take: list[str] = ("DateKey",), date_col: str = "FullDate") -> DataFrame:
    """Left join from the UTC day of timestamp ``at`` to a calendar dimension."""
    cal = calendar_side(calendar.select(F.col(date_col).alias("_lk_day"),
                                        *[F.col(c) for c in take]))
    return (facts.join(cal, F.to_date(facts[at]) == cal["_lk_day"], "left")
            .drop("_lk_day"))
