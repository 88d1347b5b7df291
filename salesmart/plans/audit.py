"""What became of every landed line: an account of the four feeds.

Lines are counted, never labelled one by one. Of equal lines the one from the last file stays;
of these, the silver rules reject some and choose one per key; what is left was replaced. So
the counts per file follow from four aggregates that combine on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.filters import positive
from salesmart.plans.feeds import FEEDS, LINEAGE, FeedSpec, conform, load_feed
from salesmart.plans.silver import chosen_versions
from salesmart.plans.sql_parts import desc, with_core
from salesmart.session import materialize, use_utc


def line_fates(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines of one feed per file and fate: repeat, rejected, current or replaced."""
    raw = raw.select(*spec.column_names, LINEAGE)
    kept = materialize(raw.groupBy(*spec.column_names).agg(F.max(LINEAGE).alias(LINEAGE)), "kept-lines")
    chosen = chosen_versions(kept, spec)
    valid = positive(*spec.filter_after) if spec.filter_after else F.lit(True)
    parts = [(raw, {"repeat": 1}), (kept, {"repeat": -1, "replaced": 1}),
             (chosen.where(valid), {"current": 1, "replaced": -1}),
             (chosen.where(~valid), {"rejected": 1, "replaced": -1})]
    if spec.filter_before:
        failed = conform(kept, spec).where(~positive(*spec.filter_before))
        parts.append((failed, {"rejected": 1, "replaced": -1}))
    counted = [df.groupBy(LINEAGE).count().select(LINEAGE, F.lit(fate).alias("fate"), (F.col("count") * sign).alias("n"))
               for df, signs in parts for fate, sign in signs.items()]
    return (reduce(DataFrame.unionByName, counted).groupBy(LINEAGE, "fate").agg(F.sum("n").alias("lines"))
            .where("lines > 0").select(F.lit(spec.table).alias("feed"), LINEAGE, "fate", "lines"))


def load_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines of every feed per file and fate."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, [line_fates(load_feed(spark, feed_dir, spec), spec) for spec in FEEDS.values()])


def _audit_sql(spec: FeedSpec) -> str:
    """Every line labelled in turn, by row numbers over raw and cleaned values."""
    same = ", ".join(spec.column_names)
    clean = f"{spec.name}_clean"
    values = [c for c in spec.column_names if c not in (*spec.keys, spec.version)]
    tie = [spec.version, LINEAGE, *values] if spec.version else [*values, LINEAGE]
    before = " AND ".join(f"coalesce({c} > 0, false)" for c in spec.filter_before) or "true"
    after = " AND ".join(f"coalesce({c} > 0, false)" for c in spec.filter_after) or "true"
    source = with_core(f"SELECT * FROM {clean}").replace(
        f"FROM {spec.table}", f"FROM (SELECT DISTINCT {same}, max({LINEAGE}) OVER (PARTITION BY {same}) AS {LINEAGE} "
                              f"FROM {spec.table})")
    return f"""
SELECT '{spec.table}' AS feed, {LINEAGE}, fate, count(*) AS lines FROM (
  SELECT {LINEAGE}, CASE WHEN NOT usable THEN 'rejected' WHEN rn > 1 THEN 'replaced'
                         WHEN NOT ({after}) THEN 'rejected' ELSE 'current' END AS fate
  FROM (SELECT *, {before} AS usable, row_number() OVER (
          PARTITION BY {', '.join(spec.keys)}, {before} ORDER BY {desc(tie)}) AS rn FROM ({source}))
  UNION ALL
  SELECT {LINEAGE}, 'repeat' FROM (
    SELECT {LINEAGE}, row_number() OVER (PARTITION BY {same} ORDER BY {LINEAGE} DESC) AS rn FROM {spec.table})
  WHERE rn > 1)
GROUP BY 1, 2, 3"""


LOAD_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(spec) for spec in FEEDS.values())
