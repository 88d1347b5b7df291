"""Silver and gold tables against their reference SQL, on the sf0.01 feeds and on the
small copy with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import layers
from salesmart.plans.layers import SalesModel
from tests.conftest import assert_same_rows, duck

CASES = [
    ("silver_customers", layers.SILVER_CUSTOMERS_SQL),
    ("silver_products", layers.SILVER_PRODUCTS_SQL),
    ("silver_stores", layers.SILVER_STORES_SQL),
    ("silver_orders", layers.SILVER_ORDERS_SQL),
    ("dim_customer", layers.GOLD_DIM_CUSTOMER_SQL),
    ("dim_product", layers.GOLD_DIM_PRODUCT_SQL),
    ("dim_store", layers.GOLD_DIM_STORE_SQL),
    ("dim_date", layers.GOLD_DIM_DATE_SQL),
    ("fact_sales", layers.GOLD_FACT_SALES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("attr,sql", CASES, ids=[c[0] for c in CASES])
def test_table_matches_reference(spark, folder, attr, sql):
    model = SalesModel.from_feeds(spark, folder)
    assert_same_rows(getattr(model, attr), duck(folder), sql)


@pytest.mark.parametrize("attr,sql", [CASES[4], CASES[8]], ids=["dim_customer", "fact_sales"])
def test_hot_key_path_matches(spark, folder, attr, sql):
    """A tiny hot-key threshold sends every busy customer through the bucketed path."""
    model = SalesModel.from_feeds(spark, folder, hot_rows=3)
    assert_same_rows(getattr(model, attr), duck(folder), sql)


def test_fact_laws(spark, sf):
    model = SalesModel.from_feeds(spark, sf)
    fact = model.fact_sales
    orders = model.silver_orders
    assert fact.count() == orders.count()
    a = fact.agg(F.sum("SalesAmount")).first()[0]
    b = orders.agg(F.sum("OrderAmount")).first()[0]
    assert a == b


def test_dim_customer_laws(spark, sf):
    dim = SalesModel.from_feeds(spark, sf).dim_customer
    per = dim.groupBy("CustomerID").agg(F.sum(F.col("IsCurrent").cast("int")).alias("cur"))
    assert per.filter("cur != 1").count() == 0
    assert dim.filter("CustomerKey IS NULL").count() == 0
