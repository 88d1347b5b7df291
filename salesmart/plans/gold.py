"""Gold builders: the star schema.

* ``dim_customer`` - type-2 history from *all* customer versions (silver has already
  lost the history), keyed by hash of id and version start.
* ``dim_product`` / ``dim_store`` - silver rows under a hash of the id.
* ``dim_date`` - every day from the first to the last order day of valid orders.
* ``fact_sales`` - one row per valid order, keyed to the customer version in force at
  order time (point-in-time join) and to product, store and day. An id is hashed to a key
  only where its join found a dimension row, so orphans stay visible as NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import with_calendar
from salesmart.functions.keys import surrogate_key
from salesmart.functions.types import line_amount
from salesmart.operators.asof import join_as_of
from salesmart.operators.dates import date_bounds, date_spine
from salesmart.operators.lookup import lookup_date, mark_known
from salesmart.operators.skew import DEFAULT_HOT_ROWS
from salesmart.operators.versions import history, tie_columns
from salesmart.plans.feeds import CUSTOMERS, LINEAGE, conform

DIM_CUSTOMER_COLUMNS = [
    "CustomerKey", "CustomerID", "CustomerName", "Email", "City", "State", "SignupDate",
    "EffectiveStart", "EffectiveEnd", "IsCurrent"]
DIM_PRODUCT_COLUMNS = [
    "ProductKey", "ProductID", "ProductName", "Category", "SubCategory", "Price",
    "SupplierID", "UpdatedDate"]
DIM_STORE_COLUMNS = ["StoreKey", "StoreID", "StoreName", "City", "State", "Region"]
FACT_COLUMNS = [
    "SalesKey", "OrderID", "CustomerKey", "ProductKey", "StoreKey", "DateKey", "Quantity",
    "UnitPrice", "SalesAmount", "OrderStatus"]


def customer_versions(raw_customers: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                      strict: bool = True) -> DataFrame:
    """Cleaned customer rows as type-2 history, before key and column selection."""
    spec = CUSTOMERS
    cols = [*spec.column_names, LINEAGE]
    cleaned = conform(raw_customers.select(*cols), spec, strict)
    tie = tie_columns(cols, list(spec.keys), None, LINEAGE, True)
    return history(cleaned, list(spec.keys), spec.version, tie, hot_rows=hot_rows)


def dim_customer(raw_customers: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                 strict: bool = True) -> DataFrame:
    hist = customer_versions(raw_customers, hot_rows, strict)
    return (hist.withColumn("CustomerKey", surrogate_key("CustomerID", "EffectiveStart"))
            .select(*DIM_CUSTOMER_COLUMNS))


def dim_product(silver_products: DataFrame) -> DataFrame:
    return (silver_products.withColumn("ProductKey", surrogate_key("ProductID"))
            .select(*DIM_PRODUCT_COLUMNS))


def dim_store(silver_stores: DataFrame) -> DataFrame:
    return (silver_stores.withColumn("StoreKey", surrogate_key("StoreID"))
            .select(*DIM_STORE_COLUMNS))


def dim_date(silver_orders: DataFrame) -> DataFrame:
    return with_calendar(date_spine(date_bounds(silver_orders, "OrderDate")))


def sales_lines(silver_orders: DataFrame, customers: DataFrame, products: DataFrame,
                stores: DataFrame, calendar: DataFrame,
                hot_rows: int = DEFAULT_HOT_ROWS, keep: tuple[str, ...] = (),
                customer_take: tuple[str, ...] = ()) -> DataFrame:
    """Orders with what the joins find in the dimensions, before keys are hashed.

    Hashed keys are the longest columns of the fact by far and do not compress. So the joins
    carry the start of the customer version and marks for a known product and store, from
    which ``keyed_sales`` makes the keys.
    """
    orders = silver_orders.select(
        "OrderID", "CustomerID", "ProductID", "StoreID", "OrderDate", "Quantity",
        "UnitPrice", "OrderStatus", *[F.col(c).alias(f"_order_{c}") for c in keep])
    hist = customers.select("CustomerID", F.col("EffectiveStart").alias("_version"),
                            *[F.col(c).alias(f"_customer_{c}") for c in customer_take])
    facts = join_as_of(orders, hist, ["CustomerID"], "OrderDate", "_version",
                       ["_version", *[f"_customer_{c}" for c in customer_take]],
                       hot_rows=hot_rows)
    facts = mark_known(facts, products, "ProductID", "_product")
    facts = mark_known(facts, stores, "StoreID", "_store")
    return lookup_date(facts, calendar, "OrderDate", ["DateKey"])


def keyed_sales(lines: DataFrame) -> DataFrame:
    """The columns of the fact, and those carried along, from ``sales_lines``."""
    carried = [c for c in lines.columns if c.startswith(("_order_", "_customer_"))]
    return (lines
            .withColumn("SalesKey", surrogate_key("OrderID", "ProductID"))
            .withColumn("CustomerKey", F.when(F.col("_version").isNotNull(), surrogate_key("CustomerID", "_version")))
            .withColumn("ProductKey", F.when(F.col("_product"), surrogate_key("ProductID")))
            .withColumn("StoreKey", F.when(F.col("_store"), surrogate_key("StoreID")))
            .withColumn("SalesAmount", line_amount("Quantity", "UnitPrice"))
            .select(*FACT_COLUMNS, *carried)
            .withColumnsRenamed({c: c.split("_", 2)[2] for c in carried}))


def fact_sales(silver_orders: DataFrame, customers: DataFrame, products: DataFrame,
               stores: DataFrame, calendar: DataFrame,
               hot_rows: int = DEFAULT_HOT_ROWS, keep: tuple[str, ...] = (),
               customer_take: tuple[str, ...] = ()) -> DataFrame:
    """The sales fact from silver orders and the four dimensions.

    ``keep`` names extra order columns (such as the business ids) to carry along;
    ``customer_take`` names columns of the customer version in force to add, taken in
    the same point-in-time join as the key instead of a second join on it.
    """
    return keyed_sales(sales_lines(silver_orders, customers, products, stores, calendar, hot_rows, keep, customer_take))
