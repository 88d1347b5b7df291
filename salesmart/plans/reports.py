"""Reports over the star schema and the silver tables.

Every report is a lazy plan over the sales model of one set of landed feeds. Group
keys that can be hot (the guest customer, a busy store) are always reduced by a
map-side-combined aggregation before any window or join touches them, and no window
runs without a partition key unless its input is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.keys import surrogate_key
from salesmart.operators.asof import join_as_of
from salesmart.operators.lookup import calendar_side
from salesmart.operators.rank import global_position
from salesmart.operators.versions import history, tie_columns
from salesmart.plans import gold
from salesmart.plans.feeds import LINEAGE, PRODUCTS, conform
from salesmart.plans.layers import SalesModel
from salesmart.plans.sql_parts import utc_day, with_core

SUM33 = "decimal(33,2)"
RFM_AS_OF = "2027-01-01 00:00:00"
SNAPSHOT_AS_OF = "2026-01-01 00:00:00"


def _not_cancelled(status: Column) -> Column:
    """NULL status counts as not cancelled."""
    return ~F.coalesce(status == F.lit("Cancelled"), F.lit(False))


def _days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_seconds(later) - F.unix_seconds(earlier)) / F.lit(86400)).cast("int")


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


# --- customer value -------------------------------------------------------------------

def rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored in quintiles."""
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    per = (orders.filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull()
                         & _not_cancelled(F.col("OrderStatus")))
           .groupBy("CustomerID")
           .agg(F.max("OrderDate").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                F.sum("OrderAmount").cast(SUM33).alias("monetary"))
           .withColumn("recency_days",
                       _days_between(F.to_timestamp(F.lit(RFM_AS_OF)), F.col("_last")))
           .drop("_last"))
    scored = per
    for name, measure, asc in (("r_score", "recency_days", False),
                               ("f_score", "frequency", True),
                               ("m_score", "monetary", True)):
        first = F.col(measure).asc() if asc else F.col(measure).desc()
        scored = global_position(scored, [first, F.col("CustomerID").asc()], f"_{name}")
    total = scored.agg(F.count(F.lit(1))).scalar()
    for name in ("r_score", "f_score", "m_score"):
        scored = scored.withColumn(
            name, (F.lit(1) + F.floor(F.lit(5) * (F.col(f"_{name}") - 1) / total))
            .cast("int"))
    return scored.select("CustomerID", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


RFM_SCORES_SQL = with_core(f"""
, per AS (
  SELECT CustomerID,
         CAST(floor((epoch(TIMESTAMPTZ '{RFM_AS_OF}+00') - epoch(max(OrderDate))) / 86400)
              AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(OrderAmount) AS DECIMAL(33,2)) AS monetary
  FROM silver_orders
  WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL
    AND OrderStatus IS DISTINCT FROM 'Cancelled'
  GROUP BY CustomerID),
n AS (SELECT count(*) AS n FROM per)
SELECT CustomerID, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, CustomerID) - 1)
                 / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, CustomerID) - 1) / n)
       AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, CustomerID) - 1) / n)
       AS INTEGER) AS m_score
FROM per, n""")


def customer_lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer: non-cancelled orders, total spend, first and last order time."""
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    return (orders.filter(F.col("CustomerID").isNotNull() & _not_cancelled(F.col("OrderStatus")))
            .groupBy("CustomerID")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("OrderAmount").cast(SUM33).alias("sales"),
                 F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order")))


CUSTOMER_LIFETIME_VALUE_SQL = with_core("""
SELECT CustomerID, count(*) AS orders, CAST(sum(OrderAmount) AS DECIMAL(33,2)) AS sales,
       min(OrderDate) AS first_order, max(OrderDate) AS last_order
FROM silver_orders
WHERE CustomerID IS NOT NULL AND OrderStatus IS DISTINCT FROM 'Cancelled'
GROUP BY CustomerID""")


def _customer_months(orders: DataFrame) -> DataFrame:
    """(CustomerID, month) with orders and sales, plus the customer's first month.

    Reducing to one row per customer and month first bounds every customer, however
    busy, to one row per month before the per-customer window.
    """
    cm = (orders.filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
          .groupBy("CustomerID", _month(F.col("OrderDate")).alias("month"))
          .agg(F.count(F.lit(1)).alias("orders"), F.sum("OrderAmount").alias("sales")))
    return cm.withColumn("first_month",
                         F.min("month").over(Window.partitionBy("CustomerID")))


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct active customers per first-order cohort and months since it."""
    cm = _customer_months(SalesModel.from_feeds(spark, feed_dir).silver_orders)
    since = (F.year("month") * 12 + F.month("month")
             - F.year("first_month") * 12 - F.month("first_month")).cast("int")
    return (cm.groupBy(F.col("first_month").alias("cohort_month"), since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")))


COHORT_RETENTION_SQL = with_core(f"""
, cm AS (
  SELECT DISTINCT CustomerID, date_trunc('month', {utc_day('OrderDate')}) AS month
  FROM silver_orders WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS cohort_month FROM cm GROUP BY CustomerID)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, cm.month) AS INTEGER) AS months_since,
       count(*) AS customers
FROM cm JOIN f USING (CustomerID) GROUP BY 1, 2""")


def new_vs_returning_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly orders, customers and sales, split into first-order month and later."""
    cm = _customer_months(SalesModel.from_feeds(spark, feed_dir).silver_orders)
    segment = F.when(F.col("month") == F.col("first_month"), F.lit("new")) \
        .otherwise(F.lit("returning"))
    return (cm.groupBy("month", segment.alias("segment"))
            .agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"),
                 F.sum("sales").cast(SUM33).alias("sales")))


NEW_VS_RETURNING_SALES_SQL = with_core(f"""
, o AS (
  SELECT CustomerID, date_trunc('month', {utc_day('OrderDate')}) AS month, OrderAmount
  FROM silver_orders WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS fm FROM o GROUP BY CustomerID)
SELECT CAST(month AS DATE) AS month,
       CASE WHEN month = fm THEN 'new' ELSE 'returning' END AS segment,
       count(*) AS orders, count(DISTINCT CustomerID) AS customers,
       CAST(sum(OrderAmount) AS DECIMAL(33,2)) AS sales
FROM o JOIN f USING (CustomerID) GROUP BY 1, 2""")


def signup_to_first_order_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many customers placed their first valid order a given number of days after
    signing up (negative when the order came first)."""
    model = SalesModel.from_feeds(spark, feed_dir)
    first = (model.silver_orders
             .filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
             .groupBy("CustomerID").agg(F.min("OrderDate").alias("_first")))
    cust = model.silver_customers.filter(
        F.col("CustomerID").isNotNull() & F.col("SignupDate").isNotNull())
    return (cust.join(first, "CustomerID")
            .groupBy(_days_between(F.col("_first"), F.col("SignupDate")).alias("days"))
            .agg(F.count(F.lit(1)).alias("customers")))


SIGNUP_TO_FIRST_ORDER_DAYS_SQL = with_core("""
, f AS (SELECT CustomerID, min(OrderDate) AS fo FROM silver_orders
        WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY CustomerID)
SELECT CAST(floor((epoch(f.fo) - epoch(c.SignupDate)) / 86400) AS INTEGER) AS days,
       count(*) AS customers
FROM silver_customers c JOIN f USING (CustomerID)
WHERE c.SignupDate IS NOT NULL GROUP BY 1""")


# --- sales over time and place ----------------------------------------------------------

def running_sales_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily sales per store with the running total to date."""
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    daily = (orders.filter(F.col("StoreID").isNotNull() & F.col("OrderDate").isNotNull())
             .groupBy("StoreID", F.to_date("OrderDate").alias("day"))
             .agg(F.sum("OrderAmount").cast(SUM33).alias("sales")))
    w = (Window.partitionBy("StoreID").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative", F.sum("sales").over(w).cast("decimal(38,2)"))


RUNNING_SALES_BY_STORE_SQL = with_core(f"""
, d AS (SELECT StoreID, {utc_day('OrderDate')} AS day,
               CAST(sum(OrderAmount) AS DECIMAL(33,2)) AS sales
        FROM silver_orders WHERE StoreID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT StoreID, day, sales,
       CAST(sum(sales) OVER (PARTITION BY StoreID ORDER BY day) AS DECIMAL(38,2)) AS cumulative
FROM d""")


def month_over_month_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales per calendar month with the change against the previous month."""
    model = SalesModel.from_feeds(spark, feed_dir)
    cal = model.dim_date
    by_day = (model.fact_sales.filter(F.col("DateKey").isNotNull())
              .groupBy("DateKey").agg(F.sum("SalesAmount").alias("s")))
    months = (cal.join(by_day, "DateKey", "left").groupBy("Year", "Month")
              .agg(F.coalesce(F.sum("s"), F.lit(0)).cast(SUM33).alias("sales")))
    # The calendar bounds this window: one row per month of the order span.
    w = Window.orderBy("Year", "Month")
    prev = F.lag("sales").over(w)
    return (months.withColumn("prev_sales", prev)
            .withColumn("growth", F.when(
                F.col("prev_sales") != 0,
                (F.col("sales") - F.col("prev_sales")).cast("double")
                / F.col("prev_sales").cast("double"))))


MONTH_OVER_MONTH_GROWTH_SQL = with_core("""
, m AS (
  SELECT d.Year, d.Month, CAST(coalesce(sum(f.SalesAmount), 0) AS DECIMAL(33,2)) AS sales
  FROM gold_dim_date d LEFT JOIN gold_fact_sales f ON f.DateKey = d.DateKey
  GROUP BY 1, 2),
p AS (SELECT *, lag(sales) OVER (ORDER BY Year, Month) AS prev_sales FROM m)
SELECT Year, Month, sales, prev_sales,
       CASE WHEN prev_sales <> 0 THEN CAST((sales - prev_sales) AS DOUBLE)
                                      / CAST(prev_sales AS DOUBLE) END AS growth
FROM p""")


def store_daily_sales_filled(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders and sales of every store on every calendar day, zero where none."""
    model = SalesModel.from_feeds(spark, feed_dir)
    cal = model.dim_date
    lo = cal.agg(F.min("FullDate")).scalar()
    hi = cal.agg(F.max("FullDate")).scalar()
    grid = (model.dim_store.filter(F.col("StoreID").isNotNull())
            .select("StoreID", "StoreKey",
                    F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("FullDate")))
    per = (model.fact_sales.filter(F.col("StoreKey").isNotNull() & F.col("DateKey").isNotNull())
           .groupBy("StoreKey", "DateKey")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("SalesAmount").alias("_s")))
    grid = grid.withColumn("DateKey", F.date_format("FullDate", "yyyyMMdd").cast("int"))
    return (grid.join(per, ["StoreKey", "DateKey"], "left")
            .select("StoreID", "FullDate",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("_s", F.lit(0)).cast(SUM33).alias("sales")))


STORE_DAILY_SALES_FILLED_SQL = with_core("""
, per AS (SELECT StoreKey, DateKey, count(*) AS n, sum(SalesAmount) AS s
          FROM gold_fact_sales WHERE StoreKey IS NOT NULL AND DateKey IS NOT NULL
          GROUP BY 1, 2)
SELECT s.StoreID, d.FullDate, coalesce(per.n, 0) AS orders,
       CAST(coalesce(per.s, 0) AS DECIMAL(33,2)) AS sales
FROM gold_dim_store s CROSS JOIN gold_dim_date d
LEFT JOIN per ON per.StoreKey = s.StoreKey AND per.DateKey = d.DateKey
WHERE s.StoreID IS NOT NULL""")


def sales_by_month_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly facts, units and sales per store region."""
    model = SalesModel.from_feeds(spark, feed_dir)
    facts = model.fact_sales.filter(F.col("DateKey").isNotNull())
    facts = (facts.join(calendar_side(model.dim_date.select("DateKey", "Year", "Month")), "DateKey")
             .join(model.dim_store.select("StoreKey", "Region"), "StoreKey", "left"))
    return (facts.groupBy("Year", "Month", "Region")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("Quantity").cast("long").alias("units"),
                 F.sum("SalesAmount").cast(SUM33).alias("sales")))


SALES_BY_MONTH_REGION_SQL = with_core("""
SELECT d.Year, d.Month, s.Region, count(*) AS orders, sum(f.Quantity) AS units,
       CAST(sum(f.SalesAmount) AS DECIMAL(33,2)) AS sales
FROM gold_fact_sales f JOIN gold_dim_date d ON d.DateKey = f.DateKey
LEFT JOIN gold_dim_store s ON s.StoreKey = f.StoreKey
GROUP BY 1, 2, 3""")


def sales_rollup_category_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by (category, region), by category, and in total."""
    model = SalesModel.from_feeds(spark, feed_dir)
    facts = (model.fact_sales
             .join(model.dim_product.select("ProductKey", "Category"), "ProductKey", "left")
             .join(model.dim_store.select("StoreKey", "Region"), "StoreKey", "left"))
    level = (F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).otherwise(2))
    return (facts.rollup("Category", "Region")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("SalesAmount").cast(SUM33).alias("sales"),
                 level.alias("level"))
            .select(F.col("level").cast("int"), "Category", "Region", "orders", "sales"))


SALES_ROLLUP_CATEGORY_REGION_SQL = with_core("""
, f AS (SELECT p.Category, s.Region, x.SalesAmount FROM gold_fact_sales x
        LEFT JOIN gold_dim_product p ON p.ProductKey = x.ProductKey
        LEFT JOIN gold_dim_store s ON s.StoreKey = x.StoreKey)
SELECT 0 AS level, Category, Region, count(*) AS orders,
       CAST(sum(SalesAmount) AS DECIMAL(33,2)) AS sales FROM f GROUP BY 2, 3
UNION ALL
SELECT 1, Category, NULL, count(*), CAST(sum(SalesAmount) AS DECIMAL(33,2)) FROM f GROUP BY 2
UNION ALL
SELECT 2, NULL, NULL, count(*), CAST(sum(SalesAmount) AS DECIMAL(33,2)) FROM f""")


def top_products_per_month(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each month by sales amount."""
    model = SalesModel.from_feeds(spark, feed_dir)
    facts = (model.fact_sales.filter(F.col("DateKey").isNotNull() & F.col("ProductKey").isNotNull())
             .join(calendar_side(model.dim_date.select("DateKey", "Year", "Month")), "DateKey")
             .join(model.dim_product.select("ProductKey", "ProductID"), "ProductKey"))
    per = (facts.groupBy("Year", "Month", "ProductID")
           .agg(F.sum("SalesAmount").cast(SUM33).alias("sales")))
    w = Window.partitionBy("Year", "Month").orderBy(F.col("sales").desc(), F.col("ProductID"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("Year", "Month", F.col("rank").cast("int"), "ProductID", "sales"))


TOP_PRODUCTS_PER_MONTH_SQL = with_core("""
, per AS (SELECT d.Year, d.Month, p.ProductID, CAST(sum(f.SalesAmount) AS DECIMAL(33,2)) AS sales
          FROM gold_fact_sales f JOIN gold_dim_date d ON d.DateKey = f.DateKey
          JOIN gold_dim_product p ON p.ProductKey = f.ProductKey GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY Year, Month
                                    ORDER BY sales DESC, ProductID) AS rank FROM per)
SELECT Year, Month, CAST(rank AS INTEGER) AS rank, ProductID, sales FROM r WHERE rank <= 5""")


def store_status_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per store: orders, cancelled and delivered counts, and the cancellation rate."""
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    return (orders.groupBy("StoreID")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("OrderStatus") == "Cancelled").alias("cancelled"),
                 F.count_if(F.col("OrderStatus") == "Delivered").alias("delivered"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("orders")).cast("double")))


STORE_STATUS_MIX_SQL = with_core("""
SELECT StoreID, count(*) AS orders, count_if(OrderStatus = 'Cancelled') AS cancelled,
       count_if(OrderStatus = 'Delivered') AS delivered,
       count_if(OrderStatus = 'Cancelled') / count(*) AS cancel_rate
FROM silver_orders GROUP BY StoreID""")


def sales_by_city_at_order_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by the customer's city at order time beside sales by current city."""
    model = SalesModel.from_feeds(spark, feed_dir)
    # The city of the version in force comes out of the same point-in-time join that
    # assigns CustomerKey, so the fact is not joined to the dimension a second time.
    facts = gold.fact_sales(model.silver_orders, model.dim_customer, model.dim_product,
                            model.dim_store, model.dim_date, customer_take=("City",),
                            **model.hot_kw)
    as_of = (facts
             .groupBy("City").agg(F.count(F.lit(1)).alias("orders"),
                                  F.sum("SalesAmount").cast(SUM33).alias("sales"))
             .withColumn("basis", F.lit("as_of")))
    current = (model.silver_orders
               .join(model.silver_customers.select("CustomerID", "City"), "CustomerID", "left")
               .groupBy("City").agg(F.count(F.lit(1)).alias("orders"),
                                    F.sum("OrderAmount").cast(SUM33).alias("sales"))
               .withColumn("basis", F.lit("current")))
    return as_of.unionByName(current).select("basis", "City", "orders", "sales")


SALES_BY_CITY_AT_ORDER_TIME_SQL = with_core("""
SELECT 'as_of' AS basis, c.City, count(*) AS orders,
       CAST(sum(f.SalesAmount) AS DECIMAL(33,2)) AS sales
FROM gold_fact_sales f LEFT JOIN gold_dim_customer c ON c.CustomerKey = f.CustomerKey
GROUP BY 2
UNION ALL
SELECT 'current', c.City, count(*), CAST(sum(o.OrderAmount) AS DECIMAL(33,2))
FROM silver_orders o LEFT JOIN silver_customers c ON c.CustomerID = o.CustomerID
GROUP BY 2""")


def orphan_fact_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Facts with a missing dimension key, split into NULL ids and unmatched ids."""
    model = SalesModel.from_feeds(spark, feed_dir)
    f = gold_fact_with_ids(model)
    kinds = [("customer", "CustomerKey", "CustomerID"), ("product", "ProductKey", "ProductID"),
             ("store", "StoreKey", "StoreID"), ("date", "DateKey", "OrderDate")]
    aggs = []
    for kind, key, ident in kinds:
        aggs.append(F.count_if(F.col(key).isNull()).alias(f"{kind}_missing"))
        aggs.append(F.count_if(F.col(key).isNull() & F.col(ident).isNull()).alias(f"{kind}_null"))
    counts = f.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_missing").alias("missing"),
                              F.col(f"{kind}_null").alias("null_id"))
                     for kind, _, _ in kinds])
    return (counts.select(F.inline(rows))
            .withColumn("unmatched", F.col("missing") - F.col("null_id")))


def gold_fact_with_ids(model: SalesModel) -> DataFrame:
    """The sales fact carrying the order's business ids and order time."""
    return gold.fact_sales(model.silver_orders, model.dim_customer, model.dim_product,
                           model.dim_store, model.dim_date,
                           keep=("CustomerID", "ProductID", "StoreID", "OrderDate"),
                           **model.hot_kw)


ORPHAN_FACT_REPORT_SQL = with_core("""
, x AS (SELECT f.*, o.CustomerID, o.ProductID, o.StoreID, o.OrderDate
        FROM gold_fact_sales f JOIN silver_orders o ON o.OrderID IS NOT DISTINCT FROM f.OrderID)
SELECT kind, missing, null_id, missing - null_id AS unmatched FROM (
  SELECT 'customer' AS kind, count_if(CustomerKey IS NULL) AS missing,
         count_if(CustomerKey IS NULL AND CustomerID IS NULL) AS null_id FROM x
  UNION ALL SELECT 'product', count_if(ProductKey IS NULL),
         count_if(ProductKey IS NULL AND ProductID IS NULL) FROM x
  UNION ALL SELECT 'store', count_if(StoreKey IS NULL),
         count_if(StoreKey IS NULL AND StoreID IS NULL) FROM x
  UNION ALL SELECT 'date', count_if(DateKey IS NULL),
         count_if(DateKey IS NULL AND OrderDate IS NULL) FROM x)""")


# --- approximate and sampled -------------------------------------------------------------

def approx_distinct_customers_per_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store, with exact order counts."""
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    return (orders.filter(F.col("StoreID").isNotNull()).groupBy("StoreID")
            .agg(F.approx_count_distinct("CustomerID", rsd=0.01).cast("double")
                 .alias("customers_est"),
                 F.count(F.lit(1)).alias("exact_orders")))


def approx_order_amount_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per status."""
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    q = F.percentile_approx(F.col("OrderAmount").cast("double"), [0.5, 0.9, 0.99], 10_000)
    return (orders.groupBy("OrderStatus")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("OrderStatus", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_products(spark: SparkSession, feed_dir: str, k: int = 20) -> DataFrame:
    """Products with the most sales facts.

    The per-product count is combined on the map side, so each task ships one partial
    count per product it saw; the counts are exact, which satisfies any error bound.
    """
    facts = SalesModel.from_feeds(spark, feed_dir).fact_sales
    return (facts.filter(F.col("ProductKey").isNotNull()).groupBy("ProductKey")
            .agg(F.count(F.lit(1)).cast("double").alias("est_count"))
            .orderBy(F.col("est_count").desc(), F.col("ProductKey")).limit(k))


def sample_orders_by_status(spark: SparkSession, feed_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Bernoulli sample of valid orders, the same fraction within every status.

    Each order is kept when a seeded hash of its id falls below the fraction, so the
    choice is independent per order and repeatable whatever the partitioning.
    """
    orders = SalesModel.from_feeds(spark, feed_dir).silver_orders
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("OrderID")), F.lit(scale))
    return (orders.filter(u < F.lit(int(fraction * scale)))
            .select("OrderID", "OrderStatus", "OrderAmount"))


# --- customer history ----------------------------------------------------------------------

def join_as_of_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each valid order with the customer version in force at its order time."""
    model = SalesModel.from_feeds(spark, feed_dir)
    orders = model.silver_orders.select("OrderID", "CustomerID", "OrderDate")
    hist = model.dim_customer.select("CustomerID", "EffectiveStart", "City")
    return join_as_of(orders, hist, ["CustomerID"], "OrderDate", "EffectiveStart",
                      ["EffectiveStart", "City"], **model.hot_kw)


JOIN_AS_OF_SQL = with_core("""
SELECT o.OrderID, o.CustomerID, o.OrderDate, c.EffectiveStart, c.City
FROM silver_orders o LEFT JOIN gold_dim_customer c
  ON c.CustomerID = o.CustomerID AND c.EffectiveStart <= o.OrderDate
 AND (c.EffectiveEnd IS NULL OR o.OrderDate < c.EffectiveEnd)""")


def customer_snapshot_as_of(spark: SparkSession, feed_dir: str,
                            at: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Every customer as it stood at instant ``at`` (UTC)."""
    dim = SalesModel.from_feeds(spark, feed_dir).dim_customer
    t = F.to_timestamp(F.lit(at))
    return (dim.filter((F.col("EffectiveStart") <= t)
                       & (F.col("EffectiveEnd").isNull() | (F.col("EffectiveEnd") > t)))
            .select("CustomerID", "CustomerKey", "City", "State", "Email", "EffectiveStart"))


CUSTOMER_SNAPSHOT_AS_OF_SQL = with_core(f"""
SELECT CustomerID, CustomerKey, City, State, Email, EffectiveStart FROM gold_dim_customer
WHERE EffectiveStart <= TIMESTAMPTZ '{SNAPSHOT_AS_OF}+00'
  AND (EffectiveEnd IS NULL OR EffectiveEnd > TIMESTAMPTZ '{SNAPSHOT_AS_OF}+00')""")

TRACKED = ["CustomerName", "Email", "City", "State", "SignupDate"]


def _consecutive_versions(dim: DataFrame) -> DataFrame:
    """Pairs of consecutive versions of one customer, found by an equi-join on
    (id, previous end = next start) instead of a window over the whole customer."""
    prev = dim.select(*[F.col(c).alias(f"p_{c}") for c in dim.columns])
    cond = (dim["CustomerID"].eqNullSafe(prev["p_CustomerID"])
            & (prev["p_EffectiveEnd"] == dim["EffectiveStart"]))
    return dim.join(prev, cond)


def attribute_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer version after the first, the tracked attributes that changed."""
    dim = SalesModel.from_feeds(spark, feed_dir).dim_customer
    pairs = _consecutive_versions(dim)
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in TRACKED]),
        lambda x: x.isNotNull())
    return pairs.select("CustomerID", "EffectiveStart",
                        F.col("p_EffectiveStart").alias("previous_start"),
                        changed.alias("changed"))


def customer_history_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer: versions, city moves, first version start and current city."""
    dim = SalesModel.from_feeds(spark, feed_dir).dim_customer
    moves = (_consecutive_versions(dim)
             .filter(~F.col("City").eqNullSafe(F.col("p_City")))
             .groupBy("CustomerID").agg(F.count(F.lit(1)).alias("city_changes")))
    per = dim.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("versions"), F.min("EffectiveStart").alias("first_start"),
        F.max(F.when(F.col("IsCurrent"), F.struct(F.lit(1).alias("o"), F.col("City").alias("c"))))
        .getField("c").alias("current_city"))
    moves = moves.withColumnRenamed("CustomerID", "_m")
    return (per.join(moves, per["CustomerID"].eqNullSafe(moves["_m"]), "left")
            .select("CustomerID", "versions",
                    F.coalesce("city_changes", F.lit(0)).cast("long").alias("city_changes"),
                    "first_start", "current_city"))


CUSTOMER_HISTORY_STATS_SQL = with_core("""
, o AS (SELECT *, lag(City) OVER (PARTITION BY CustomerID ORDER BY EffectiveStart NULLS FIRST)
                    AS prev_city,
               row_number() OVER (PARTITION BY CustomerID ORDER BY EffectiveStart NULLS FIRST)
                    AS rn
        FROM gold_dim_customer)
SELECT CustomerID, count(*) AS versions,
       count_if(rn > 1 AND City IS DISTINCT FROM prev_city) AS city_changes,
       min(EffectiveStart) AS first_start,
       max(CASE WHEN IsCurrent THEN City END) AS current_city
FROM o GROUP BY CustomerID""")


def scd2_compact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge runs of consecutive customer versions that change no tracked attribute."""
    model = SalesModel.from_feeds(spark, feed_dir)
    dim = model.dim_customer
    pairs = _consecutive_versions(dim)
    same = None
    for c in TRACKED:
        term = F.col(c).eqNullSafe(F.col(f"p_{c}"))
        same = term if same is None else same & term
    continued = pairs.filter(same).select("CustomerID", "EffectiveStart")
    cond = (dim["CustomerID"].eqNullSafe(continued["CustomerID"])
            & dim["EffectiveStart"].eqNullSafe(continued["EffectiveStart"]))
    run_starts = dim.join(continued, cond, "left_anti").drop("EffectiveEnd", "IsCurrent")
    runs = history(run_starts, ["CustomerID"], "EffectiveStart", [], **model.hot_kw)
    return (runs.withColumn("CustomerKey", surrogate_key("CustomerID", "EffectiveStart"))
            .select("CustomerKey", "CustomerID", *TRACKED, "EffectiveStart", "EffectiveEnd",
                    "IsCurrent"))


SCD2_COMPACT_SQL = with_core("""
, o AS (SELECT *, lag(CustomerName) OVER w AS pn, lag(Email) OVER w AS pe,
               lag(City) OVER w AS pc, lag(State) OVER w AS ps, lag(SignupDate) OVER w AS psd,
               row_number() OVER w AS rn
        FROM gold_dim_customer
        WINDOW w AS (PARTITION BY CustomerID ORDER BY EffectiveStart NULLS FIRST)),
s AS (SELECT * FROM o WHERE rn = 1 OR CustomerName IS DISTINCT FROM pn
        OR Email IS DISTINCT FROM pe OR City IS DISTINCT FROM pc OR State IS DISTINCT FROM ps
        OR SignupDate IS DISTINCT FROM psd),
e AS (SELECT *, lead(EffectiveStart) OVER (PARTITION BY CustomerID
                                            ORDER BY EffectiveStart NULLS FIRST) AS ne FROM s)
SELECT sha256(concat_ws('||', CAST(CustomerID AS VARCHAR),
                        strftime(make_timestamp(epoch_us(EffectiveStart)), '%Y-%m-%d %H:%M:%S')))
         AS CustomerKey,
       CustomerID, CustomerName, Email, City, State, SignupDate, EffectiveStart,
       ne AS EffectiveEnd, ne IS NULL AS IsCurrent
FROM e""")

ATTRIBUTE_CHANGE_LOG_SQL = with_core("""
, o AS (SELECT *, lag(CustomerName) OVER w AS pn, lag(Email) OVER w AS pe,
               lag(City) OVER w AS pc, lag(State) OVER w AS ps, lag(SignupDate) OVER w AS psd,
               lag(EffectiveStart) OVER w AS previous_start, row_number() OVER w AS rn
        FROM gold_dim_customer
        WINDOW w AS (PARTITION BY CustomerID ORDER BY EffectiveStart NULLS FIRST))
SELECT CustomerID, EffectiveStart, previous_start,
       list_filter([CASE WHEN CustomerName IS DISTINCT FROM pn THEN 'CustomerName' END,
                    CASE WHEN Email IS DISTINCT FROM pe THEN 'Email' END,
                    CASE WHEN City IS DISTINCT FROM pc THEN 'City' END,
                    CASE WHEN State IS DISTINCT FROM ps THEN 'State' END,
                    CASE WHEN SignupDate IS DISTINCT FROM psd THEN 'SignupDate' END],
                   lambda x: x IS NOT NULL) AS changed
FROM o WHERE rn > 1""")


# --- products ---------------------------------------------------------------------------------

def price_history(raw_products: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Type-2 history of valid product list prices."""
    spec = PRODUCTS
    cols = [*spec.column_names, LINEAGE]
    cleaned = conform(raw_products.select(*cols), spec)
    valid = cleaned.filter(F.col("ProductID").isNotNull() & F.col("UpdatedDate").isNotNull()
                           & (F.col("Price") > 0))
    tie = tie_columns(cols, ["ProductID"], None, LINEAGE, True)
    kw = {} if hot_rows is None else {"hot_rows": hot_rows}
    return history(valid, ["ProductID"], "UpdatedDate", tie, **kw)


def product_price_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    model = SalesModel.from_feeds(spark, feed_dir)
    return (price_history(model.raw_products, model.hot_kw.get("hot_rows"))
            .select("ProductID", "Price", "EffectiveStart", "EffectiveEnd", "IsCurrent"))


PRODUCT_PRICE_HISTORY_SQL = with_core("""
, v AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY ProductID, UpdatedDate ORDER BY
            SourcePath DESC NULLS LAST, ProductName DESC NULLS LAST, Category DESC NULLS LAST,
            SubCategory DESC NULLS LAST, Price DESC NULLS LAST, SupplierID DESC NULLS LAST) AS rn
          FROM products_clean
          WHERE ProductID IS NOT NULL AND UpdatedDate IS NOT NULL AND Price > 0) WHERE rn = 1),
h AS (SELECT ProductID, Price, UpdatedDate AS EffectiveStart,
             lead(UpdatedDate) OVER (PARTITION BY ProductID ORDER BY UpdatedDate) AS EffectiveEnd
      FROM v)
SELECT *, EffectiveEnd IS NULL AS IsCurrent FROM h""")


def price_variance_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Paid unit price of each order against the list price in force at order time."""
    model = SalesModel.from_feeds(spark, feed_dir)
    hist = (price_history(model.raw_products, model.hot_kw.get("hot_rows"))
            .select("ProductID", "EffectiveStart", F.col("Price").alias("list_price")))
    orders = model.silver_orders.select("OrderID", "ProductID", "UnitPrice", "OrderDate")
    out = join_as_of(orders, hist, ["ProductID"], "OrderDate", "EffectiveStart",
                     ["list_price"], **model.hot_kw)
    return out.select("OrderID", "ProductID", "UnitPrice", "list_price",
                      (F.col("UnitPrice") - F.col("list_price")).cast("decimal(13,2)")
                      .alias("diff"))


PRICE_VARIANCE_REPORT_SQL = PRODUCT_PRICE_HISTORY_SQL.replace(
    "SELECT *, EffectiveEnd IS NULL AS IsCurrent FROM h", """
SELECT o.OrderID, o.ProductID, o.UnitPrice, h.Price AS list_price,
       CAST(o.UnitPrice - h.Price AS DECIMAL(13,2)) AS diff
FROM silver_orders o LEFT JOIN h ON h.ProductID = o.ProductID
 AND h.EffectiveStart <= o.OrderDate AND (h.EffectiveEnd IS NULL OR o.OrderDate < h.EffectiveEnd)""")


# --- further reports over the star ----------------------------------------------------------

def sales_by_supplier_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly facts, units and sales per product supplier code (NULL when the product
    has no dimension row)."""
    model = SalesModel.from_feeds(spark, feed_dir)
    facts = (model.fact_sales.filter(F.col("DateKey").isNotNull())
             .join(calendar_side(model.dim_date.select("DateKey", "Year", "Month")), "DateKey")
             .join(model.dim_product.select("ProductKey", "SupplierID"), "ProductKey", "left"))
    return (facts.groupBy("Year", "Month", "SupplierID")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("Quantity").cast("long").alias("units"),
                 F.sum("SalesAmount").cast(SUM33).alias("sales")))


SALES_BY_SUPPLIER_MONTH_SQL = with_core("""
SELECT d.Year, d.Month, p.SupplierID, count(*) AS orders, sum(f.Quantity) AS units,
       CAST(sum(f.SalesAmount) AS DECIMAL(33,2)) AS sales
FROM gold_fact_sales f JOIN gold_dim_date d ON d.DateKey = f.DateKey
LEFT JOIN gold_dim_product p ON p.ProductKey = f.ProductKey
GROUP BY 1, 2, 3""")


def store_rank_in_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every store's total sales and its rank within its region (1 = best; ties by
    StoreID); facts without a store row are left out."""
    model = SalesModel.from_feeds(spark, feed_dir)
    per = (model.fact_sales.filter(F.col("StoreKey").isNotNull()).groupBy("StoreKey")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("SalesAmount").cast(SUM33).alias("sales")))
    stores = model.dim_store.select("StoreKey", "StoreID", "Region")
    joined = per.join(stores, "StoreKey")
    w = Window.partitionBy("Region").orderBy(F.col("sales").desc(), F.col("StoreID"))
    return joined.select("Region", "StoreID", "orders", "sales",
                         F.row_number().over(w).cast("int").alias("rank"))


STORE_RANK_IN_REGION_SQL = with_core("""
, per AS (SELECT StoreKey, count(*) AS orders, CAST(sum(SalesAmount) AS DECIMAL(33,2)) AS sales
          FROM gold_fact_sales WHERE StoreKey IS NOT NULL GROUP BY 1)
SELECT s.Region, s.StoreID, per.orders, per.sales,
       CAST(row_number() OVER (PARTITION BY s.Region ORDER BY per.sales DESC, s.StoreID)
            AS INTEGER) AS rank
FROM per JOIN gold_dim_store s ON s.StoreKey = per.StoreKey""")
