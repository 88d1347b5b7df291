"""A sales fact that loads add lines to."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans.sales_history import SalesHistory
from salesmart.sources.lake import Lake
from salesmart.streaming import orders as S

NOON = dt.datetime(2026, 3, 1, 12)
ORDER = ("OrderID bigint, CustomerID bigint, ProductID bigint, StoreID bigint, OrderDate timestamp, Quantity bigint, "
         "UnitPrice double, OrderStatus string, UpdatedDate timestamp, SourcePath string")


def _dimensions(spark):
    return (spark.createDataFrame([(7, NOON - dt.timedelta(days=9))], "CustomerID bigint, EffectiveStart timestamp"),
            spark.createDataFrame([(1,), (2,)], "ProductID bigint"), spark.createDataFrame([(5,)], "StoreID bigint"),
            spark.createDataFrame([(NOON.date(), 20260301)], "FullDate date, DateKey int"))


def test_a_stream_adds_only_the_orders_it_changed(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake", prefix="lines_")
    fact, dimensions = SalesHistory(lake), _dimensions(spark)

    def arrive(name, *orders):
        rows = [(i, 7, product, 5, NOON, quantity, 2.0, "shipped", NOON + dt.timedelta(hours=hour), name)
                for i, product, quantity, hour in orders]
        spark.createDataFrame(rows, ORDER).write.parquet(f"{tmp_path}/in/{name}")
        S.enrich_facts(spark.readStream.schema(ORDER).parquet(f"{tmp_path}/in/*"), fact, *dimensions,
                       f"{tmp_path}/checkpoint").awaitTermination()
        return {r.OrderID: (r.Quantity, r.ProductKey is not None) for r in fact.fact().collect()}

    assert arrive("a", (1, 1, 1, 0), (2, 2, 1, 0), (3, 3, 1, 0), (None, 1, 4, 0)) == \
        {1: (1, True), 2: (1, True), 3: (1, False), None: (4, True)}
    # The second order becomes invalid, and the third gets a known product.
    assert arrive("b", (2, 2, 0, 1), (3, 1, 6, 1)) == {1: (1, True), 3: (6, True), None: (4, True)}
    assert fact.lines.versions().count() == 4 + 2
    fact.add(fact.lines.current().select("OrderID", "CustomerID", "ProductID", "StoreID", "OrderDate", "Quantity",
                                         "UnitPrice", "OrderStatus").where(F.col("OrderID") == 3), *dimensions)
    assert fact.fact().count() == 3
    fact.drop()
