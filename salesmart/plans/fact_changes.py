"""The change feed of the sales fact after a new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.changes import diff, unequal
from salesmart.plans.gold import keyed_sales
from salesmart.plans.incremental import batch_filter
from salesmart.plans.layers import SalesModel
from salesmart.plans.sql_parts import with_core

EARLIER = ("_001.csv", "_002.csv")


def fact_before_and_after(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sales fact without and with the last batch of customers and orders."""
    before, after = _models(spark, feed_dir)
    return before.fact_sales, after.fact_sales


def _models(spark: SparkSession, feed_dir: str) -> tuple[SalesModel, SalesModel]:
    after = SalesModel.from_feeds(spark, feed_dir)
    before = SalesModel(batch_filter(after.raw_customers, EARLIER), after.raw_products, after.raw_stores,
                        batch_filter(after.raw_orders, EARLIER))
    return before, after


def fact_sales_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What the last batch inserted, updated and deleted in the sales fact, by order.

    Orders are compared before their keys are hashed; only those that differ get keys.
    """
    before, after = _models(spark, feed_dir)
    old, new = unequal(before.sales_lines, after.sales_lines, ["OrderID"])
    return diff(keyed_sales(old), keyed_sales(new), ["OrderID"])


_AFTER = with_core("SELECT * FROM gold_fact_sales")
_BEFORE = _AFTER
for _feed in ("order_feed", "customer_feed"):
    _BEFORE = _BEFORE.replace(
        f"FROM {_feed}", f"FROM (SELECT * FROM {_feed} WHERE regexp_matches(SourcePath, '_00[12][.]csv$'))")
_VALUES = ["SalesKey", "CustomerKey", "ProductKey", "StoreKey", "DateKey", "Quantity", "UnitPrice", "SalesAmount",
           "OrderStatus"]
_DIFFERING = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _VALUES)
FACT_SALES_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN b.here IS NULL THEN 'insert' WHEN a.here IS NULL THEN 'delete' ELSE 'update' END AS change,
         CASE WHEN a.here AND b.here THEN list_filter([{_DIFFERING}], lambda c: c IS NOT NULL)
              ELSE CAST([] AS VARCHAR[]) END AS changed,
         {', '.join(f'CASE WHEN a.here THEN a.{c} ELSE b.{c} END AS {c}'
                    for c in ['SalesKey', 'OrderID', *_VALUES[1:]])}
  FROM (SELECT *, true AS here FROM ({_AFTER})) a
  FULL JOIN (SELECT *, true AS here FROM ({_BEFORE})) b ON a.OrderID IS NOT DISTINCT FROM b.OrderID)
WHERE change <> 'update' OR len(changed) > 0"""
