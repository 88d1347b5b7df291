"""Version handling: latest version per key, and type-2 history.

Tie rule. Among rows of one key, the survivor has the greatest version time (NULL
ranks last), then the greatest lineage path, then the greatest values of the remaining
columns in column order, NULLs last; strings compare by code point. That choice is
total, so results never depend on input order or partitioning.

``latest`` keeps the top row per key with ``row_number() == 1``. Spark plans that as a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key is cut to one row per
map partition before it moves.

``history`` builds half-open validity intervals ``[start, end)`` from the distinct
version instants of each key. Rows sharing a key and instant first collapse to the
tie-rule survivor with an aggregation (``max`` of a struct whose fields sort like the
tie rule), which Spark combines on the map side, so even a huge group of copies of one
version is reduced before it moves. The window that finds the next instant would put
all versions of a key in one task, so hot keys are split into time buckets (see
``skew``): within a bucket the next instant comes from ``lead``; the last instant of a
bucket takes the first instant of the key's next non-empty bucket from a small stitch
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.skew import (
    DEFAULT_BUCKET_SECONDS, DEFAULT_HOT_ROWS, flag_hot, time_bucket)


def tie_columns(columns: list[str], keys: list[str], version: str | None,
                lineage: str | None = "SourcePath", lineage_first: bool = True) -> list[str]:
    """Columns of the tie rule in priority order: version, lineage, remaining columns."""
    first = [c for c in ([version] if version else []) if c in columns]
    rest = [c for c in columns if c not in keys and c not in first and c != lineage]
    lin = [lineage] if lineage and lineage in columns else []
    return first + (lin + rest if lineage_first else rest + lin)


def tie_order(columns: list[str], keys: list[str], version: str | None,
              lineage: str | None = "SourcePath",
              lineage_first: bool = True) -> list[Column]:
    """Sort order for the tie rule: every tie column descending with NULLs last."""
    return [F.col(c).desc_nulls_last()
            for c in tie_columns(columns, keys, version, lineage, lineage_first)]


def survivors(df: DataFrame, group: list[str], tie: list[str]) -> DataFrame:
    """One row per ``group``: the greatest row by ``tie`` (descending, NULLs last).

    ``max`` over a struct compares field by field with NULL lowest, which is exactly
    the tie rule; the aggregation is combined on the map side.
    """
    others = [c for c in df.columns if c not in group and c not in tie]
    fields = [*tie, *others]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*group).agg(best)
            .select(*group, *[F.col(f"_best.{c}").alias(c) for c in fields])
            .select(*df.columns))


def latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def history(df: DataFrame, keys: list[str], version: str, tie: list[str],
            start: str = "EffectiveStart", end: str = "EffectiveEnd",
            current: str | None = "IsCurrent",
            hot_rows: int = DEFAULT_HOT_ROWS,
            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Type-2 history: one row per distinct (keys, version) instant.

    Rows sharing keys and version collapse to the greatest row by the ``tie`` columns
    (descending, NULLs last). Per key, instants are ordered ascending with NULL first;
    ``start`` is the instant, ``end`` the next instant (NULL for the last) and
    ``current`` is true exactly when ``end`` is NULL. The input columns are kept.
    """
    v = F.col(version)
    chosen = survivors(df, [*keys, version], [c for c in tie if c != version])
    flagged = flag_hot(chosen, keys, hot_rows)
    bucketed = flagged.withColumn(
        "_bucket", F.when(F.col("_hot"), time_bucket(v, bucket_seconds)).otherwise(F.lit(0)))
    part = [*keys, "_bucket"]
    w_next = Window.partitionBy(*part).orderBy(v.asc_nulls_first())
    versions = bucketed.withColumn("_next", F.lead(v).over(w_next))

    # Stitch table: for each bucket of a hot key, the first instant of the next
    # non-empty bucket. One row per (hot key, bucket), bounded by the time span.
    buckets = (bucketed.filter(F.col("_hot"))
               .groupBy(*part).agg(F.min(v).alias("_bucket_min")))
    w_b = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first())
    stitch = buckets.select(
        *[F.col(c).alias(f"_s_{c}") for c in part],
        F.lead("_bucket_min").over(w_b).alias("_next_bucket"))
    cond = None
    for c in part:
        term = versions[c].eqNullSafe(stitch[f"_s_{c}"])
        cond = term if cond is None else cond & term
    out = (versions.join(stitch, cond, "left")
           .withColumn(end, F.coalesce(F.col("_next"), F.col("_next_bucket")))
           .withColumn(start, v)
           .drop("_next", "_next_bucket", "_bucket", "_hot", *[f"_s_{c}" for c in part]))
    if current:
        out = out.withColumn(current, F.col(end).isNull())
    return out
