"""Hot-key detection for window and join operators.

A window over a key sends every row of that key to one task. When one key holds a
large share of the rows (a shared guest account, the NULL group), that task becomes the
whole job. Operators that must see all rows of a key in order split hot keys into time
buckets and stitch the buckets together with a small table that has one row per hot
key and bucket. ``hot_keys`` finds those keys with a count that Spark combines on the
map side, so no key is ever gathered in one place to be counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per key above which a key is split into time buckets. One task sorts this many
# rows comfortably; raising it trades parallelism on hot keys for fewer stitch rows.
DEFAULT_HOT_ROWS = 20_000

# Width of a time bucket for hot keys.
DEFAULT_BUCKET_SECONDS = 86_400

# Hot keys are inlined as a literal set up to this many; beyond it they are joined.
MAX_INLINE_HOT_KEYS = 10_000


def hot_keys(df: DataFrame, keys: list[str], min_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys (NULL included) with at least ``min_rows`` rows, flagged ``_hot``.

    The result has at most ``rows / min_rows`` rows, so it is small by construction;
    the joins that use it leave the broadcast decision to adaptive execution, which
    checks the real size at run time and falls back to a sort-merge join.
    """
    return (df.groupBy(*keys).count()
            .filter(F.col("count") >= F.lit(min_rows))
            .select(*keys, F.lit(True).alias("_hot")))


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equating columns with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _inline_condition(hot: DataFrame, keys: list[str]) -> Column | None:
    """A literal membership test for the hot keys, or None when there are too many.

    At most ``MAX_INLINE_HOT_KEYS + 1`` rows reach the driver, whatever the data size.
    """
    if len(keys) != 1:
        return None
    rows = hot.select(*keys).limit(MAX_INLINE_HOT_KEYS + 1).collect()
    if len(rows) > MAX_INLINE_HOT_KEYS:
        return None
    col = F.col(keys[0])
    values = [r[0] for r in rows if r[0] is not None]
    cond = col.isin(values) if values else F.lit(False)
    if any(r[0] is None for r in rows):
        cond = cond | col.isNull()
    return F.coalesce(cond, F.lit(False))


def flag_hot(df: DataFrame, keys: list[str], min_rows: int,
             counted: DataFrame | None = None) -> DataFrame:
    """Add boolean ``_hot`` to every row: does its key have ``min_rows`` rows or more?

    ``counted`` is the frame whose rows are counted per key (default ``df``). The hot
    keys are found with one small aggregation job; when they are few they become a
    literal set (no join; with none at all the bucketed path folds away), otherwise
    they are joined.
    """
    hot = hot_keys(counted if counted is not None else df, keys, min_rows)
    inline = _inline_condition(hot, keys)
    if inline is not None:
        return df.withColumn("_hot", inline)
    hot = hot.select(*[F.col(k).alias(f"_hk_{k}") for k in keys], "_hot")
    cond = reduce(lambda a, b: a & b,
                  [df[k].eqNullSafe(hot[f"_hk_{k}"]) for k in keys])
    return (df.join(hot, cond, "left")
            .drop(*[f"_hk_{k}" for k in keys])
            .withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False))))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Integer bucket of a timestamp; NULL for a NULL timestamp."""
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("long")
