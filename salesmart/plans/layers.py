"""Jobs that build the silver and gold tables from landed feed tables.

Each job takes a session and the folder holding the landed feeds as Parquet tables
(``customer_feed.parquet`` and so on), writes its table into the lake under the
session's shared work folder, and returns the table read back by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import gold
from salesmart.plans.feeds import CUSTOMERS, LINEAGE, ORDERS, PRODUCTS, STORES, load_feed
from salesmart.plans.silver import silver
from salesmart.plans.sql_parts import with_core
from salesmart.session import materialize, use_utc, work_root
from salesmart.sources.lake import Lake


class SalesModel:
    """Silver and gold DataFrames over one set of landed feeds.

    Each attribute is built once per model. With ``materialize`` (the default) the
    tables that several branches of one plan read - silver orders and the customer
    history - are written once as Parquet to the shared work folder and read back, instead of
    being recomputed by every branch (Catalyst prunes each branch differently, so the
    shuffles cannot be shared). That also cuts lineage, so a lost executor does not
    re-run the whole chain. Without it every attribute stays a lazy plan.
    """

    def __init__(self, customers: DataFrame, products: DataFrame, stores: DataFrame,
                 orders: DataFrame, hot_rows: int | None = None, materialize: bool = True):
        self.raw_customers = customers
        self.raw_products = products
        self.raw_stores = stores
        self.raw_orders = orders
        self.hot_kw = {} if hot_rows is None else {"hot_rows": hot_rows}
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build, shared: bool = False) -> DataFrame:
        if name not in self._built:
            df = build()
            if shared and self.materialize:
                df = materialize(df, name)
            self._built[name] = df
        return self._built[name]

    @classmethod
    def from_feeds(cls, spark: SparkSession, feed_dir: str, **kw) -> "SalesModel":
        use_utc(spark)
        work_root(spark)
        return cls(load_feed(spark, feed_dir, CUSTOMERS), load_feed(spark, feed_dir, PRODUCTS),
                   load_feed(spark, feed_dir, STORES), load_feed(spark, feed_dir, ORDERS), **kw)

    @property
    def silver_customers(self) -> DataFrame:
        return self._once("silver_customers", lambda: silver(self.raw_customers, CUSTOMERS))

    @property
    def silver_products(self) -> DataFrame:
        return self._once("silver_products", lambda: silver(self.raw_products, PRODUCTS))

    @property
    def silver_stores(self) -> DataFrame:
        return self._once("silver_stores", lambda: silver(self.raw_stores, STORES))

    @property
    def silver_orders(self) -> DataFrame:
        return self._once("silver_orders", lambda: silver(self.raw_orders, ORDERS), True)

    @property
    def dim_customer(self) -> DataFrame:
        return self._once("dim_customer",
                          lambda: gold.dim_customer(self.raw_customers, **self.hot_kw), True)

    @property
    def dim_product(self) -> DataFrame:
        return self._once("dim_product", lambda: gold.dim_product(self.silver_products))

    @property
    def dim_store(self) -> DataFrame:
        return self._once("dim_store", lambda: gold.dim_store(self.silver_stores))

    @property
    def dim_date(self) -> DataFrame:
        return self._once("dim_date", lambda: gold.dim_date(self.silver_orders))

    @property
    def sales_lines(self) -> DataFrame:
        return self._once("sales_lines", lambda: gold.sales_lines(
            self.silver_orders, self.dim_customer, self.dim_product, self.dim_store,
            self.dim_date, **self.hot_kw))

    @property
    def fact_sales(self) -> DataFrame:
        return self._once("fact_sales", lambda: gold.keyed_sales(self.sales_lines))


def _write(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    return Lake.in_work_root(spark).write(df, layer, name)


def silver_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current cleaned state of each customer; table silver.customers."""
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).silver_customers,
                  "silver", "customers")


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest validly priced version of each product; table silver.products."""
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).silver_products,
                  "silver", "products")


def silver_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One cleaned row per store id; table silver.stores."""
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).silver_stores,
                  "silver", "stores")


def silver_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest version of each order if valid, with its amount; table silver.orders."""
    return _write(spark, SalesModel.from_feeds(spark, feed_dir, materialize=False).silver_orders,
                  "silver", "orders")


def gold_dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-2 customer dimension; table gold.dim_customer."""
    return _write(spark, SalesModel.from_feeds(spark, feed_dir, materialize=False).dim_customer,
                  "gold", "dim_customer")


def gold_dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).dim_product,
                  "gold", "dim_product")


def gold_dim_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).dim_store,
                  "gold", "dim_store")


def gold_dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).dim_date,
                  "gold", "dim_date")


def gold_fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales fact keyed to the customer version in force at order time."""
    return _write(spark, SalesModel.from_feeds(spark, feed_dir).fact_sales,
                  "gold", "fact_sales")


SILVER_CUSTOMERS_SQL = with_core("SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_core("SELECT * FROM silver_products")
SILVER_STORES_SQL = with_core("SELECT * FROM silver_stores")
SILVER_ORDERS_SQL = with_core("SELECT * FROM silver_orders")
GOLD_DIM_CUSTOMER_SQL = with_core("SELECT * FROM gold_dim_customer")
GOLD_DIM_PRODUCT_SQL = with_core("SELECT * FROM gold_dim_product")
GOLD_DIM_STORE_SQL = with_core("SELECT * FROM gold_dim_store")
GOLD_DIM_DATE_SQL = with_core("SELECT * FROM gold_dim_date")
GOLD_FACT_SALES_SQL = with_core("SELECT * FROM gold_fact_sales")


def table_overwrite(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write silver stores as table lake_test.stores at an explicit folder, then replace
    it with a different schema (Region dropped, RowCount added); read it back by name."""
    model = SalesModel.from_feeds(spark, feed_dir)
    lake = Lake.in_work_root(spark, "lake-test")
    stores = model.silver_stores
    lake.write(stores, "lake_test", "stores")
    counts = (model.raw_stores.groupBy("StoreID").agg(F.count(F.lit(1)).alias("RowCount"))
              .withColumnRenamed("StoreID", "_id"))
    second = (stores.join(counts, stores["StoreID"].eqNullSafe(counts["_id"]), "left")
              .select("StoreID", "StoreName", "City", "State", LINEAGE, "RowCount"))
    return lake.write(second, "lake_test", "stores")

TABLE_OVERWRITE_SQL = with_core("""
SELECT s.StoreID, s.StoreName, s.City, s.State, s.SourcePath, c.n AS RowCount
FROM silver_stores s
JOIN (SELECT StoreID, count(*) AS n FROM store_feed GROUP BY StoreID) c
  ON c.StoreID IS NOT DISTINCT FROM s.StoreID""")
