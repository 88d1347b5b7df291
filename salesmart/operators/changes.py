"""Differences between two states of a table, as a change feed that can be applied.

Both states are compared by key in one full join, with NULL equal to NULL in keys and
values. Keys must be unique in each state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.skew import null_safe_on
from salesmart.session import materialize

CHANGE, CHANGED = "change", "changed"


def diff(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values, and deleted rows.

    ``change`` is insert, update or delete; ``changed`` lists an update's differing columns in
    column order. The table's own columns follow, with the values after the change, or the
    last ones of a deleted row.
    """
    columns = after.columns
    old = before.select(F.lit(True).alias("_old"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    new = after.select(F.lit(True).alias("_new"), *columns)
    same_key = reduce(lambda a, b: a & b, [new[k].eqNullSafe(old[f"_old_{k}"]) for k in keys])
    both = new.join(old, same_key, "full")
    differing = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in columns if c not in keys]),
        lambda c: c.isNotNull())
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(F.size(differing) > 0, "update"))
    value = lambda c: F.when(F.col("_new").isNull(), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c)
    none = F.array().cast("array<string>")
    return (both.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull())
            .select(CHANGE, F.when(F.col(CHANGE) == "update", differing).otherwise(none).alias(CHANGED),
                    *[value(c) for c in columns]))


def unequal(before: DataFrame, after: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of both states without those that are the same in each.

    Both states have the same columns. What is left is written once, so columns that are
    costly to make or to move can be added to it before ``diff``.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], F.struct(*after.columns).alias(name))

    same_key = reduce(lambda a, b: a & b, [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    pairs = materialize(packed(before, "old").join(packed(after, "new"), same_key, "full")
                        .where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new"), "unequal")
    return tuple(pairs.where(F.col(name).isNotNull()).select(f"{name}.*") for name in ("old", "new"))


def apply_changes(before: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The state after ``changes``: touched keys leave, inserted and updated rows enter."""
    kept = before.join(changes, null_safe_on(before, changes, keys), "left_anti")
    return kept.unionByName(changes.where(F.col(CHANGE) != "delete").select(*before.columns))
