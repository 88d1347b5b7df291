"""Everything held about a customer, as one portable record.

A record lists the profile versions, the orders with readable names, and the landed files
that mention the customer. Records are written as JSON, one object per customer and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import gold
from salesmart.plans.layers import SalesModel

VERSION = ("EffectiveStart", "EffectiveEnd", "CustomerName", "Email", "City", "State", "SignupDate")
ORDER = ("OrderID", "OrderDate", "ProductName", "StoreName", "Quantity", "UnitPrice", "OrderAmount", "OrderStatus")
#: Times keep their microseconds; fields without a value are written as null, not left out.
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false", "encoding": "UTF-8"}


def _sorted_list(fields: tuple[str, ...], *first) -> F.Column:
    """All rows of a group as structs of ``fields``, in the order of the values ``first``."""
    rows = F.array_sort(F.collect_list(F.struct(F.struct(*first).alias("place"), F.struct(*fields).alias("row"))))
    return F.transform(rows, lambda x: x["row"])


def customer_records(model: SalesModel, ids: DataFrame) -> DataFrame:
    """One record for each distinct non-NULL CustomerID in ``ids``.

    Lists are empty where nothing is held. Only rows of these customers are grouped.
    """
    ids = ids.where("CustomerID IS NOT NULL").select("CustomerID").distinct()
    own = lambda df: df.join(ids, "CustomerID", "left_semi")
    versions = (gold.dim_customer(own(model.raw_customers), **model.hot_kw).groupBy("CustomerID")
                .agg(_sorted_list(VERSION, F.col("EffectiveStart")).alias("versions")))
    named = (own(model.silver_orders)
             .join(model.silver_products.select("ProductID", "ProductName"), "ProductID", "left")
             .join(model.silver_stores.select("StoreID", "StoreName"), "StoreID", "left"))
    orders = named.groupBy("CustomerID").agg(_sorted_list(
        ORDER, F.col("OrderDate").isNull().alias("undated"), "OrderDate",
        F.col("OrderID").isNull().alias("unnumbered"), "OrderID").alias("orders"))
    files = (own(model.raw_customers.select("CustomerID", "SourcePath")
                 .unionByName(model.raw_orders.select("CustomerID", "SourcePath")))
             .groupBy("CustomerID").agg(F.array_sort(F.collect_set("SourcePath")).alias("files")))
    out = ids.join(versions, "CustomerID", "left").join(orders, "CustomerID", "left").join(files, "CustomerID", "left")
    return out.select("CustomerID", *[F.coalesce(c, F.array().cast(out.schema[c].dataType)).alias(c)
                                      for c in ("versions", "orders", "files")])


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON to a new folder, and return them as read back from it."""
    records.write.mode("errorifexists").options(**JSON).json(path)
    return records.sparkSession.read.schema(records.schema).options(**JSON, mode="FAILFAST").json(path)
