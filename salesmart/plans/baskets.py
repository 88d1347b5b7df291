"""What customers buy together, and how sales answer to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.asof import join_as_of
from salesmart.plans.layers import SalesModel
from salesmart.plans.quality import GUEST_CUSTOMER
from salesmart.plans.reports import PRODUCT_PRICE_HISTORY_SQL, price_history
from salesmart.plans.sql_parts import utc_day, with_core
from salesmart.session import materialize


def partners(baskets: DataFrame, basket: list[str], item: str, most: int = 5) -> DataFrame:
    """For each item, the ``most`` items that share most baskets with it.

    ``baskets`` holds a row per item of a basket; repeats don't matter. Each basket is gathered
    once. Pairs are made within it, each once, and counted where they are made before they move;
    so an item that is in most baskets fills no task. Returns (item, rank, other_id, together,
    lift): lift compares the shared baskets with those that chance would give.
    """
    items = materialize(baskets.groupBy(*basket).agg(F.sort_array(F.collect_set(item)).alias("_items")), "baskets")
    held = items.select(F.explode("_items").alias(item)).groupBy(item).agg(F.count("*").alias("held"))
    total = items.agg(F.count("*").alias("total"))
    pairs = materialize(items.where(F.size("_items") > 1).dropna(subset=basket)
                        .select("_items", F.posexplode("_items").alias("_at", item))
                        .select(item, F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("other_id"))
                        .groupBy(item, "other_id").agg(F.count("*").alias("together")), "pairs")
    both = pairs.unionByName(pairs.select(F.col("other_id").alias(item), F.col(item).alias("other_id"), "together"))
    best = Window.partitionBy(item).orderBy(F.desc("together"), "other_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    held_by = held.select(F.col(item).alias("other_id"), F.col("held").alias("other_held"))
    number = lambda c: F.col(c).cast("double")
    return (top.join(held, item).join(held_by, "other_id").join(F.broadcast(total))
            .select(item, "rank", "other_id", "together",
                    (number("together") * number("total") / (number("held") * number("other_held"))).alias("lift")))


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The five products most often bought with each by the same customer on the same day."""
    orders = SalesModel.from_feeds(spark, feed_dir, materialize=False).silver_orders
    baskets = (orders.where((F.col("CustomerID") != GUEST_CUSTOMER) & F.col("ProductID").isNotNull()
                            & F.col("OrderDate").isNotNull())
               .select("CustomerID", F.to_date("OrderDate").alias("day"), "ProductID"))
    return partners(baskets, ["CustomerID", "day"], "ProductID")


PRODUCTS_BOUGHT_TOGETHER_SQL = with_core(f"""
, baskets AS (
  SELECT DISTINCT CustomerID, {utc_day('OrderDate')} AS day, ProductID FROM silver_orders
  WHERE CustomerID <> {GUEST_CUSTOMER} AND ProductID IS NOT NULL AND OrderDate IS NOT NULL),
held AS (SELECT ProductID, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.ProductID, b.ProductID AS other_id, count(*) AS together
  FROM baskets a JOIN baskets b ON a.CustomerID = b.CustomerID AND a.day = b.day AND a.ProductID <> b.ProductID
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY together DESC, other_id) AS INTEGER) AS rank
  FROM pairs)
SELECT r.ProductID, rank, other_id, together,
       CAST(together AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT CustomerID, day FROM baskets))
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM ranked r JOIN held a ON a.ProductID = r.ProductID JOIN held b ON b.ProductID = other_id WHERE rank <= 5""")


def units_sold_so_far(orders: DataFrame) -> DataFrame:
    """Units of each product sold up to and including each instant at which it sold.

    Totals of earlier days and those within the day are summed apart, so a product with very
    many orders is spread by day.
    """
    sold = (orders.where("ProductID IS NOT NULL AND OrderDate IS NOT NULL").groupBy("ProductID", "OrderDate")
            .agg(F.sum("Quantity").alias("units")).withColumn("day", F.to_date("OrderDate")))
    earlier = Window.partitionBy("ProductID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (sold.groupBy("ProductID", "day").agg(F.sum("units").alias("units"))
            .select("ProductID", "day", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("ProductID", "day").orderBy("OrderDate").rowsBetween(Window.unboundedPreceding, 0)
    return (sold.withColumn("so_far", F.sum("units").over(within)).join(days, ["ProductID", "day"])
            .select("ProductID", "OrderDate", (F.col("before") + F.col("so_far")).alias("sold")))


def price_change_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units sold in the four weeks before and after each change of a list price."""
    return price_impact(SalesModel.from_feeds(spark, feed_dir))


def price_impact(model: SalesModel, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` before and after each change of a list price.

    Each window is the difference of two running totals, found by point-in-time joins.
    """
    orders = model.silver_orders
    previous = F.lag("Price").over(Window.partitionBy("ProductID").orderBy("EffectiveStart"))
    changes = (price_history(model.raw_products, model.hot_kw.get("hot_rows"))
               .select("ProductID", F.col("EffectiveStart").alias("changed_at"), previous.alias("old_price"),
                       F.col("Price").alias("new_price")).where("old_price <> new_price"))
    # A window's border belongs to what comes after it, so totals are those just before.
    border = lambda name, shift: F.struct(
        F.lit(name).alias("border"), F.expr(f"changed_at + INTERVAL {shift} DAY - INTERVAL 1 MICROSECOND").alias("at"))
    borders = changes.select("*", F.explode(F.array(border("start", -days), border("change", 0), border("end", days)))
                             .alias("x")).select(*changes.columns, "x.*")
    found = join_as_of(borders, units_sold_so_far(orders), ["ProductID"], "at", "OrderDate", ["sold"], **model.hot_kw)
    total = lambda name: F.coalesce(F.max(F.when(F.col("border") == name, F.col("sold"))), F.lit(0))
    span = orders.agg(F.min("OrderDate").alias("first"), F.max("OrderDate").alias("last"))
    inside = F.expr(f"changed_at - INTERVAL {days} DAY >= first AND changed_at + INTERVAL {days} DAY <= last")
    return (found.groupBy(*changes.columns)
            .agg((total("change") - total("start")).alias("units_before"), (total("end") - total("change")).alias("units_after"))
            .join(F.broadcast(span)).select(*changes.columns, "units_before", "units_after", inside.alias("complete")))


PRICE_CHANGE_IMPACT_SQL = PRODUCT_PRICE_HISTORY_SQL.replace("SELECT *, EffectiveEnd IS NULL AS IsCurrent FROM h", """
, changes AS (
  SELECT * FROM (
    SELECT ProductID, EffectiveStart AS changed_at, Price AS new_price,
           lag(Price) OVER (PARTITION BY ProductID ORDER BY EffectiveStart) AS old_price FROM h)
  WHERE old_price <> new_price),
span AS (SELECT min(OrderDate) AS lo, max(OrderDate) AS hi FROM silver_orders)
SELECT c.ProductID, changed_at, old_price, new_price,
       CAST(coalesce(sum(Quantity) FILTER (OrderDate < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(Quantity) FILTER (OrderDate >= changed_at), 0) AS BIGINT) AS units_after,
       changed_at - INTERVAL 28 DAY >= any_value(lo) AND changed_at + INTERVAL 28 DAY <= any_value(hi) AS complete
FROM changes c CROSS JOIN span LEFT JOIN silver_orders o ON o.ProductID = c.ProductID
 AND OrderDate >= changed_at - INTERVAL 28 DAY AND OrderDate < changed_at + INTERVAL 28 DAY
GROUP BY 1, 2, 3, 4""")
