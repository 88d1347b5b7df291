"""Global position of every row in a total order, without a single-partition window.

A window with no partition key moves every row into one task. Instead the rows are
range-partitioned and sorted by the order (Spark samples the bounds), each row gets its
index inside its partition, and the per-partition row counts - one number per
partition - are turned into offsets. The sorted frame is written once (see
``materialize``) so that the counts and the rows come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize, work_root


def global_position(df: DataFrame, order: list[Column], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row under ``order``.

    ``order`` must be total (end with a unique key) for positions to be repeatable.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = materialize(sorted_df, "positions")
    counts = sorted_df.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: small by construction, so a single-partition window is fine.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_offset"))
