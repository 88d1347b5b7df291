"""Silver builders: one cleaned row per business key.

``silver`` applies a feed spec in this order: clean the columns, drop rows failing the
spec's *before* filter, keep the latest version per key by the tie rule, drop keys
whose chosen version fails the *after* filter, then derive the amount. For products
the price filter comes first, so an invalid newest price falls back to an older valid
one. For orders the filter comes last, so an invalid newest version removes the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.filters import keep_positive
from salesmart.operators.versions import latest, tie_order
from salesmart.plans.feeds import LINEAGE, FeedSpec, conform, with_amount


def silver_columns(spec: FeedSpec) -> list[str]:
    cols = [*spec.column_names, LINEAGE]
    if spec.amount:
        cols.append(spec.amount[0])
    return cols


def chosen_versions(df: DataFrame, spec: FeedSpec, strict: bool = True) -> DataFrame:
    """Cleaned rows, pre-filtered, reduced to the tie-rule survivor per key."""
    cols = [*spec.column_names, LINEAGE]
    cleaned = conform(df.select(*cols), spec, strict)
    cleaned = keep_positive(cleaned, spec.filter_before)
    order = tie_order(cols, list(spec.keys), spec.version, LINEAGE, spec.lineage_first)
    return latest(cleaned, list(spec.keys), order)


def silver(df: DataFrame, spec: FeedSpec, strict: bool = True) -> DataFrame:
    """The silver table of one feed, from its raw rows (feed or bronze)."""
    chosen = chosen_versions(df, spec, strict)
    valid = keep_positive(chosen, spec.filter_after)
    return with_amount(valid, spec).select(*silver_columns(spec))


def failing_versions(df: DataFrame, spec: FeedSpec, strict: bool = True) -> DataFrame:
    """Chosen versions that the *after* filter drops, with the failing measures.

    ``reason`` names the failing measure, or ``both`` when all fail.
    """
    chosen = chosen_versions(df, spec, strict)
    fails = [(c, ~F.coalesce(F.col(c) > 0, F.lit(False))) for c in spec.filter_after]
    if not fails:
        return chosen.limit(0).withColumn("reason", F.lit(None).cast("string"))
    any_fail = fails[0][1]
    all_fail = fails[0][1]
    for _, cond in fails[1:]:
        any_fail = any_fail | cond
        all_fail = all_fail & cond
    reason = F.when(all_fail & F.lit(len(fails) > 1), F.lit("both"))
    for name, cond in fails:
        reason = reason.when(cond, F.lit(_reason_name(name)))
    return chosen.filter(any_fail).withColumn("reason", reason)


def _reason_name(col: str) -> str:
    out = []
    for i, ch in enumerate(col):
        if ch.isupper() and i:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)
