"""Streaming order jobs.

All jobs read order versions as a stream and keep their state in a checkpoint folder,
so a stopped query resumes where it left off without losing or repeating input:

* ``ingest_bronze`` appends landed CSV files to the bronze table through the file
  sink, whose commit log makes every file land exactly once;
* ``maintain_latest`` keeps the tie-rule winner of every order in the state store
  (``max`` of a struct that sorts like the tie rule) and upserts the changed orders into
  a bucketed silver table; an order whose winner is invalid is removed;
* ``enrich_facts`` keeps the same winners and adds each changed order to the sales fact, after a
  point-in-time join against static dimension snapshots;
* ``dedupe_versions`` drops repeated order lines with a deduplication state;
* ``hourly_counts`` counts versions per (hour window, order) under a watermark and
  adds the counts that changed to a stored history. Counts only grow, so the highest one of
  an order holds, and distinct orders per window are a count over the history.

Upserts run in ``foreachBatch`` and replace whole keys, so a micro-batch that is
re-run after a failure writes the same rows again. A count or an order that is added twice changes nothing.

State is one entry per order or order version, so it grows with everything seen so far.
New queries keep it in RocksDB on the executors' disks, within a fixed share of memory; a
session that names a state store of its own keeps that one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.plans.feeds import LINEAGE, ORDERS, conform
from salesmart.plans.incremental import BucketedTable, silver_from_state
from salesmart.plans.sales_history import SalesHistory
from salesmart.session import materialize
from salesmart.sources.history import VersionHistory
from salesmart.sources.lake import Lake
from salesmart.sources.readers import TIMESTAMP_TEXT, with_lineage

TIE_COLUMNS = ["UpdatedDate", LINEAGE, "CustomerID", "ProductID", "StoreID", "OrderDate",
               "Quantity", "UnitPrice", "OrderStatus"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every write also reads, only to count rows for the progress report.
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",
    f"{ROCKSDB}.boundedMemoryUsage": "true",
    f"{ROCKSDB}.maxMemoryUsageMB": "1000",
}


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with state on disk; a query keeps the settings it was started with."""
    if spark.conf.get(STATE_STORE, None) is not None:
        return writer.start()
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    try:
        for k, v in STATE_ON_DISK.items():
            if before[k] is None:
                spark.conf.set(k, v)
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)


def read_order_csv_stream(spark: SparkSession, folder: str,
                          files_per_batch: int | None = None) -> DataFrame:
    r = (spark.readStream.schema(ORDERS.schema).option("header", "true")
         .option("multiLine", str(ORDERS.multiline).lower()).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampFormat", TIMESTAMP_TEXT).option("enforceSchema", "false")
         .option("mode", "FAILFAST"))
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.csv(folder)


def ingest_bronze(stream: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append landed order files to the bronze table path with lineage."""
    w = (with_lineage(stream).writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _winner_per_order(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the tie-rule winner of every order seen so far.

    ``max`` over a struct compares field by field with NULL lowest, which is exactly
    "greatest first, NULLs last" on every tie column.
    """
    cleaned = conform(stream.select(*ORDERS.column_names, LINEAGE), ORDERS)
    best = F.max(F.struct(*[F.col(c) for c in TIE_COLUMNS])).alias("_best")
    return (cleaned.groupBy("OrderID").agg(best)
            .select("OrderID", *[F.col(f"_best.{c}").alias(c) for c in TIE_COLUMNS]))


def _run(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool) -> StreamingQuery:
    w = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(handler))
    w = w.trigger(availableNow=True) if available_now else w
    return _start(w, df.sparkSession)


def maintain_latest(stream: DataFrame, state: BucketedTable, silver: BucketedTable,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``silver`` equal to silver orders over every order version seen."""
    cols = [*ORDERS.column_names, LINEAGE]

    def upsert(batch: DataFrame, _epoch: int) -> None:
        batch = materialize(batch.select(*cols), "order-batch")
        keys = batch.select("OrderID")
        state.replace_keys(keys, batch)
        silver.replace_keys(keys, silver_from_state(batch))

    return _run(_winner_per_order(stream), upsert, checkpoint, available_now)


def enrich_facts(stream: DataFrame, fact: SalesHistory, customers: DataFrame,
                 products: DataFrame, stores: DataFrame, calendar: DataFrame,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``fact`` equal to the sales fact of the chosen version of every order."""
    cols = [*ORDERS.column_names, LINEAGE]

    def upsert(batch: DataFrame, _epoch: int) -> None:
        batch = materialize(batch.select(*cols), "order-batch")
        fact.add(batch, customers, products, stores, calendar)

    return _run(_winner_per_order(stream), upsert, checkpoint, available_now)


def dedupe_versions(stream: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each distinct order version (all columns but the lineage) once, with the
    lineage of the first file it arrived in."""
    cols = [c for c in stream.columns if c != LINEAGE]
    w = (stream.dropDuplicates(cols).writeStream.format("parquet").outputMode("append")
         .option("path", table_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return _start(w, stream.sparkSession)


HOUR_COUNTS = "window_start timestamp, window_end timestamp, OrderID bigint, versions bigint"


def hour_counts_table(lake: Lake, name: str = "order_hour_counts") -> VersionHistory:
    """The stored counts (``HOUR_COUNTS``) per hour window and order; the highest count of a key holds."""
    return VersionHistory(lake, "gold", name, ["window_start", "window_end", "OrderID"], [F.col("versions").desc()])


def hourly_counts(stream: DataFrame, counts: VersionHistory, checkpoint: str,
                  lateness: str, available_now: bool = True) -> StreamingQuery:
    """Versions per (one-hour tumbling window of OrderDate, order), added as they change.

    Each micro-batch writes only the counts that it changed, however many are stored.
    """
    keyed = (stream.filter(F.col("OrderID").isNotNull() & F.col("OrderDate").isNotNull())
             .withWatermark("OrderDate", lateness)
             .groupBy(F.window("OrderDate", "1 hour").alias("w"), "OrderID")
             .agg(F.count(F.lit(1)).alias("versions"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "OrderID", "versions"))
    return _run(keyed, lambda batch, _epoch: counts.add(batch), checkpoint, available_now)


def window_totals(counts: DataFrame) -> DataFrame:
    """Distinct orders and versions per window from stored counts, older ones included."""
    current = counts.groupBy("window_start", "window_end", "OrderID").agg(F.max("versions").alias("versions"))
    return (current.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("versions").cast("long")
                 .alias("versions")))
