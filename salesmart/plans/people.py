"""One master record per person, over all customer ids that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.layers import SalesModel
from salesmart.plans.quality import CUSTOMER_IDENTITY_RESOLUTION_SQL, identity_components
from salesmart.plans.sql_parts import with_core

ATTRIBUTES = ("CustomerName", "Email", "City", "State")


def golden_records(customers: DataFrame, persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Merge the current customer rows of each person, and count their orders.

    ``persons`` maps each CustomerID to a ``component_id``. Every attribute is chosen on its
    own: the last known value, ties to the smaller id. The sign-up date is the earliest.
    """
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(
        F.col("UpdatedDate"), (-F.col("CustomerID")).alias("smaller"), F.col(c).alias("value"))))["value"].alias(c)
    merged = persons.join(customers, "CustomerID", "left").groupBy("component_id").agg(
        F.count("*").alias("ids"), *[newest(c) for c in ATTRIBUTES], F.min("SignupDate").alias("SignupDate"))
    spent = orders.groupBy("CustomerID").agg(F.count("*").alias("orders"), F.sum("OrderAmount").alias("sales"))
    spent = persons.join(spent, "CustomerID").groupBy("component_id").agg(
        F.sum("orders").alias("orders"), F.sum("sales").cast("decimal(33,2)").alias("sales"))
    return (merged.join(spent, "component_id", "left")
            .withColumns({"orders": F.coalesce("orders", F.lit(0).cast("long")),
                          "sales": F.coalesce("sales", F.lit(0).cast("decimal(33,2)"))}))


def customer_golden_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The master record of each person, linked through shared e-mail addresses."""
    model = SalesModel.from_feeds(spark, feed_dir)
    persons = identity_components(model.raw_customers).select("CustomerID", "component_id")
    return golden_records(model.silver_customers, persons, model.silver_orders)


_LAST = ", ".join(f"""
  (SELECT {c} FROM silver_customers s JOIN persons q USING (CustomerID)
   WHERE q.component_id = p.component_id AND {c} IS NOT NULL
   ORDER BY UpdatedDate DESC NULLS LAST, CustomerID LIMIT 1) AS {c}""" for c in ATTRIBUTES)
CUSTOMER_GOLDEN_RECORDS_SQL = with_core(f"""
, persons AS (SELECT CustomerID, component_id FROM ({CUSTOMER_IDENTITY_RESOLUTION_SQL}))
SELECT p.component_id, count(DISTINCT p.CustomerID) AS ids, {_LAST}, min(SignupDate) AS SignupDate,
  (SELECT count(*) FROM silver_orders JOIN persons q USING (CustomerID) WHERE q.component_id = p.component_id) AS orders,
  (SELECT CAST(coalesce(sum(OrderAmount), 0) AS DECIMAL(33,2)) FROM silver_orders JOIN persons q USING (CustomerID)
   WHERE q.component_id = p.component_id) AS sales
FROM persons p LEFT JOIN silver_customers c ON c.CustomerID = p.CustomerID GROUP BY p.component_id""")
