"""Point-in-time (as-of) join.

Each fact row takes the history row of the same key whose ``start`` is the greatest one
at or before the fact's time. History rows of a key are contiguous half-open
intervals, so that row is the one whose interval contains the time; a fact at a change
instant gets the new version. Facts with a NULL key or time, and facts before the
key's first version, get NULL columns and stay.

Rather than a range join, which compares every fact of a key with every version of
that key (quadratic for a hot key), facts and versions are unioned, sorted by time
within the key, and the last version seen is carried forward. Hot keys are split into
time buckets, each opened by the last version of the key's earlier buckets, which adds one
row per hot key and bucket. So facts are shuffled once, by a well-spread column set, and no
pair of rows is ever enumerated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.skew import (
    DEFAULT_BUCKET_SECONDS, DEFAULT_HOT_ROWS, flag_hot, time_bucket)

# Tasks that share the facts of one hot key and time bucket.
DEFAULT_SALTS = 8


def join_as_of(facts: DataFrame, history: DataFrame, on: list[str], at: str,
               start: str, take: list[str],
               hot_rows: int = DEFAULT_HOT_ROWS,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               salts: int = DEFAULT_SALTS) -> DataFrame:
    """Left as-of join: add ``take`` columns of ``history`` to every fact row.

    ``on`` names key columns present in both frames; ``at`` is the fact time column;
    ``start`` the history column opening each version. ``take`` may include ``start``.
    Names in ``take`` must not clash with fact columns.
    """
    fact_cols = facts.columns
    clash = [c for c in take if c in fact_cols]
    if clash:
        raise ValueError(f"take columns clash with fact columns: {clash}")

    payload = F.struct(*[F.col(c) for c in take])
    keyed_facts = facts.filter(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on]) & F.col(at).isNotNull())
    loose_facts = facts.filter(
        reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on]) | F.col(at).isNull())

    f_side = keyed_facts.select(
        *[F.col(k) for k in on], F.col(at).alias("_t"), F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"))
    h_side = history.filter(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on]) & F.col(start).isNotNull()
    ).select(*[F.col(k) for k in on], F.col(start).alias("_t"), F.lit(0).alias("_kind"),
             payload.alias("_payload"))

    f_side = f_side.withColumn("_payload", F.lit(None).cast(h_side.schema["_payload"].dataType))
    h_side = h_side.withColumn("_fact", F.lit(None).cast(f_side.schema["_fact"].dataType))
    both = f_side.unionByName(h_side)

    both = flag_hot(both, on, hot_rows)
    both = both.withColumn(
        "_bucket", F.when(F.col("_hot"), time_bucket(F.col("_t"), bucket_seconds))
        .otherwise(F.lit(0)))
    part = [*on, "_bucket"]
    # For hot keys, the last version of all earlier buckets opens each bucket. It has no
    # time, so it sorts before everything else there.
    per_bucket = (both.filter(F.col("_hot")).groupBy(*part).agg(
        F.max(F.when(F.col("_kind") == 0, F.struct(F.col("_t"), F.col("_payload"))))
        .alias("_last")))
    w_b = (Window.partitionBy(*on).orderBy("_bucket")
           .rowsBetween(Window.unboundedPreceding, -1))
    before = F.last(F.col("_last._payload"), ignorenulls=True).over(w_b)
    opening = (per_bucket.select(*part, before.alias("_payload")).filter(F.col("_payload").isNotNull())
               .withColumns({"_kind": F.lit(0), "_hot": F.lit(True)}))
    both = both.unionByName(opening, allowMissingColumns=True)
    # Facts of a hot key go to one of ``salts`` tasks by a hash of the fact; every
    # version of a hot key goes to all of them. Cold keys keep a single salt.
    salt_list = (F.when(F.col("_hot") & (F.col("_kind") == 0),
                        F.sequence(F.lit(0), F.lit(salts - 1)))
                 .when(F.col("_hot"),
                       F.array(F.pmod(F.xxhash64("_fact"), F.lit(salts)).cast("int")))
                 .otherwise(F.array(F.lit(0))))
    salted = both.withColumn("_salt", F.explode(salt_list))
    # Versions sort before facts at the same instant: a fact at a change instant
    # belongs to the new version.
    w = (Window.partitionBy(*part, "_salt").orderBy(F.col("_t").asc_nulls_first(), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = salted.withColumn("_seen", F.last("_payload", ignorenulls=True).over(w))
    matched = carried.filter(F.col("_kind") == 1).select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        *[F.col("_seen").getField(c).alias(c) for c in take])

    unmatched = loose_facts.select(
        *fact_cols,
        *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in take])
    return matched.unionByName(unmatched)
