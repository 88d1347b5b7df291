"""Jobs over the versions of orders: their stored history, and what was known when.

A version of an order holds from a month or day on until a newer one takes over. So it adds
its amount where it starts to hold and takes it away where it ends, and running sums give the
state at any time, in one pass over the feed. Versions of one order that start to hold
together are first cut to the one that counts, which combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.types import line_amount
from salesmart.operators.filters import positive
from salesmart.operators.versions import survivors, tie_columns, tie_order
from salesmart.plans.feeds import LINEAGE, ORDERS, conform, load_feed, with_amount
from salesmart.plans.silver import silver_columns
from salesmart.plans.sql_parts import desc, utc_day, with_core
from salesmart.session import use_utc
from salesmart.sources.history import VersionHistory
from salesmart.sources.lake import Lake

COLUMNS = [*ORDERS.column_names, LINEAGE]
CLOSED = ("Delivered", "Cancelled")


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Cleaned order rows, all versions."""
    return conform(raw_orders.select(*COLUMNS), ORDERS)


def order_history(lake: Lake, name: str = "orders_history") -> VersionHistory:
    order = tie_order(COLUMNS, list(ORDERS.keys), ORDERS.version, LINEAGE)
    return VersionHistory(lake, "silver", name, list(ORDERS.keys), order)


def current_orders(history: VersionHistory) -> DataFrame:
    """Silver orders from a history, compacted or not."""
    return with_amount(history.current().where(positive(*ORDERS.filter_after)), ORDERS).select(*silver_columns(ORDERS))


def orders_history_compaction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order history after three loads, compacted after the second and the third.

    One row per order: the version that outranks all others, and whether it is ``valid``.
    """
    use_utc(spark)
    raw = load_feed(spark, feed_dir, ORDERS)
    history = order_history(Lake.in_work_root(spark))
    history.drop()
    early = [F.col(LINEAGE).endswith(s) for s in ("_001.csv", "_002.csv")]
    history.add(order_versions(raw.where(early[0])))
    history.add(order_versions(raw.where(early[1])))
    history.compact()
    history.add(order_versions(raw.where(~early[0] & ~early[1])))
    history.compact()
    return history.versions().select(*COLUMNS, positive(*ORDERS.filter_after).alias("valid"))


ORDERS_HISTORY_COMPACTION_SQL = with_core("""
SELECT *, coalesce(Quantity > 0 AND UnitPrice > 0, false) AS valid FROM orders_chosen""")


def holding_versions(versions: DataFrame, since: Column) -> DataFrame:
    """Versions that hold at some step, with the steps ``since`` and ``until`` (excluded).

    ``since`` is the first step at which a version counts, NULL for always. Of an order's
    versions with the same ``since`` one is left.
    """
    tie = tie_columns(COLUMNS, list(ORDERS.keys), ORDERS.version, LINEAGE)
    chosen = survivors(versions.withColumn("since", since), [*ORDERS.keys, "since"], tie)
    order = Window.partitionBy(*ORDERS.keys).orderBy(F.col("since").asc_nulls_first())
    return chosen.withColumn("until", F.lead("since").over(order))


def running_totals(holding: DataFrame, group: str, grid: DataFrame) -> DataFrame:
    """Orders and sales of each ``group`` at every ``step`` of ``grid``, where there are any.

    ``holding`` has the columns ``group``, ``since``, ``until`` and ``amount``.
    """
    change = lambda step, sign: F.struct(F.col(step).alias("step"), F.lit(sign).cast("long").alias("n"),
                                         (F.col("amount") * sign).cast("decimal(23,2)").alias("amount"))
    changes = (holding.select(group, F.explode(F.array(change("since", 1), change("until", -1))).alias("x"))
               .select(group, "x.*").where("step IS NOT NULL"))
    zeros = grid.select(group, "step", F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(23,2)").alias("amount"))
    steps = changes.unionByName(zeros).groupBy(group, "step").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy(group).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.select(group, "step", F.sum("n").over(so_far).alias("orders"),
                         F.sum("amount").over(so_far).cast("decimal(33,2)").alias("sales"))
            .where("orders > 0"))


def monthly_sales_restated(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each month's orders and sales as known at every later month end, and the change since
    they were first known."""
    use_utc(spark)
    versions = order_versions(load_feed(spark, feed_dir, ORDERS))
    next_month = lambda at: F.add_months(F.trunc(at, "month"), 1)
    holding = (holding_versions(versions, next_month(F.col("UpdatedDate")))
               .where(positive(*ORDERS.filter_after) & F.col("OrderDate").isNotNull())
               .select(F.trunc("OrderDate", "month").alias("month"),
                       F.greatest("since", next_month(F.col("OrderDate"))).alias("since"), "until",
                       line_amount("Quantity", "UnitPrice").alias("amount"))
               .where("until IS NULL OR until > since"))
    last = versions.agg(next_month(F.greatest(F.max("OrderDate"), F.max("UpdatedDate"))).alias("last"))
    grid = (holding.select("month").distinct().join(F.broadcast(last))
            .select("month", F.explode(F.sequence(F.add_months("month", 1), "last", F.expr("INTERVAL 1 MONTH")))
                    .alias("step")))
    first = F.first("sales").over(Window.partitionBy("month").orderBy("step"))
    return running_totals(holding, "month", grid).select(
        "month", F.col("step").alias("as_of"), "orders", "sales",
        (F.col("sales") - first).cast("decimal(34,2)").alias("restated"))


_TIE = desc(["UpdatedDate", "SourcePath", "CustomerID", "ProductID", "StoreID", "OrderDate", "Quantity", "UnitPrice",
             "OrderStatus"])
MONTHLY_SALES_RESTATED_SQL = with_core(f"""
, as_ofs AS (
  SELECT CAST(d AS DATE) AS as_of FROM (
    SELECT date_trunc('month', min({utc_day('OrderDate')})) AS lo,
           date_trunc('month', greatest(max({utc_day('OrderDate')}), max({utc_day('UpdatedDate')}))) AS hi
    FROM order_feed), generate_series(lo + INTERVAL 1 MONTH, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(d)),
known AS (
  SELECT as_of, o.*, row_number() OVER (PARTITION BY as_of, OrderID ORDER BY {_TIE}) AS rn
  FROM as_ofs JOIN orders_clean o ON o.UpdatedDate IS NULL OR make_timestamp(epoch_us(o.UpdatedDate)) < as_of),
sums AS (
  SELECT CAST(date_trunc('month', {utc_day('OrderDate')}) AS DATE) AS month, as_of, count(*) AS orders,
         CAST(sum(CAST(Quantity * UnitPrice AS DECIMAL(23,2))) AS DECIMAL(33,2)) AS sales
  FROM known WHERE rn = 1 AND Quantity > 0 AND UnitPrice > 0 AND OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sales - first_value(sales) OVER (PARTITION BY month ORDER BY as_of) AS DECIMAL(34,2)) AS restated
FROM sums WHERE month + INTERVAL 1 MONTH <= as_of""")


def order_backlog_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Open orders and their worth at the end of each day, by status."""
    use_utc(spark)
    versions = order_versions(load_feed(spark, feed_dir, ORDERS)).where("OrderID IS NOT NULL AND UpdatedDate IS NOT NULL")
    status = F.col("OrderStatus")
    holding = (holding_versions(versions, F.to_date("UpdatedDate"))
               .where(positive(*ORDERS.filter_after) & (status.isNull() | ~status.isin(*CLOSED)))
               .select("OrderStatus", "since", "until", line_amount("Quantity", "UnitPrice").alias("amount")))
    days = versions.agg(F.to_date(F.min("UpdatedDate")).alias("first"), F.to_date(F.max("UpdatedDate")).alias("last"))
    grid = (holding.select("OrderStatus").distinct().join(F.broadcast(days))
            .select("OrderStatus", F.explode(F.sequence("first", "last")).alias("step")))
    return running_totals(holding, "OrderStatus", grid).select(
        F.col("step").alias("day"), "OrderStatus", "orders", "sales")


ORDER_BACKLOG_DAILY_SQL = with_core(f"""
, states AS (
  SELECT *, lead(day) OVER (PARTITION BY OrderID ORDER BY day) AS until FROM (
    SELECT *, {utc_day('UpdatedDate')} AS day,
           row_number() OVER (PARTITION BY OrderID, {utc_day('UpdatedDate')} ORDER BY {_TIE}) AS rn
    FROM orders_clean WHERE OrderID IS NOT NULL AND UpdatedDate IS NOT NULL) WHERE rn = 1),
calendar AS (
  SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) AS lo, max(day) AS hi FROM states),
    generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d))
SELECT c.day, OrderStatus, count(*) AS orders,
       CAST(sum(CAST(Quantity * UnitPrice AS DECIMAL(23,2))) AS DECIMAL(33,2)) AS sales
FROM calendar c JOIN states s ON s.day <= c.day AND (until IS NULL OR c.day < until)
WHERE Quantity > 0 AND UnitPrice > 0 AND (OrderStatus IS NULL OR OrderStatus NOT IN {CLOSED})
GROUP BY 1, 2""")
