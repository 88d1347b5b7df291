"""Behavioural segments and demand forecasts over the silver orders.

* ``customer_segments`` clusters customers by recency, frequency and spend with
  Spark ML's distributed k-means on standardised features.
* ``demand_forecast`` fits, per product, a least-squares trend to its zero-filled weekly
  units and projects it over the weeks after the data ends. The fit uses the built-in
  ``regr_slope``/``regr_intercept`` aggregates, so each product's series is reduced on
  the map side like any other aggregation; the zero-filled grid has one row per
  product and week, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.layers import SalesModel
from salesmart.plans.reports import RFM_AS_OF, _days_between, _not_cancelled

SEGMENTS = 4
HORIZON_WEEKS = 4


def customer_features(orders: DataFrame) -> DataFrame:
    """Recency (days before the reference instant), frequency and spend per customer."""
    return (orders.filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull()
                          & _not_cancelled(F.col("OrderStatus")))
            .groupBy("CustomerID")
            .agg(F.max("OrderDate").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum("OrderAmount").cast("double").alias("monetary"))
            .withColumn("recency_days",
                        _days_between(F.to_timestamp(F.lit(RFM_AS_OF)), F.col("_last")))
            .drop("_last"))


def customer_segments(orders: DataFrame, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """(CustomerID, recency_days, frequency, monetary, segment) with k-means segments."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(orders).withColumn("log_monetary", F.log1p("monetary")) \
        .withColumn("log_frequency", F.log1p("frequency"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "log_frequency", "log_monetary"],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment", maxIter=40),
    ])
    model = pipeline.fit(feats)
    return (model.transform(feats)
            .select("CustomerID", "recency_days", "frequency", "monetary",
                    F.col("segment").cast("int")))


def customer_segments_kmeans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Behavioural customer segments from recency, frequency and spend."""
    return customer_segments(SalesModel.from_feeds(spark, feed_dir).silver_orders)


def weekly_units(orders: DataFrame) -> DataFrame:
    """Zero-filled weekly units per product over the weeks of the order span."""
    valid = orders.filter(F.col("ProductID").isNotNull() & F.col("OrderDate").isNotNull())
    week = F.date_trunc("week", F.col("OrderDate")).cast("date")
    per = valid.groupBy("ProductID", week.alias("week")).agg(
        F.sum("Quantity").cast("double").alias("units"))
    lo = per.agg(F.min("week")).scalar()
    hi = per.agg(F.max("week")).scalar()
    grid = (valid.select("ProductID").distinct()
            .select("ProductID",
                    F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week")))
    return (grid.join(per, ["ProductID", "week"], "left")
            .select("ProductID", "week", F.coalesce("units", F.lit(0.0)).alias("units"),
                    (F.datediff("week", lo) / 7).cast("int").alias("t")))


def demand_forecast(orders: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """(ProductID, week, forecast_units) for ``horizon`` weeks after the data ends."""
    series = weekly_units(orders)
    fit = series.groupBy("ProductID").agg(
        F.regr_slope("units", "t").alias("slope"), F.regr_intercept("units", "t").alias("icpt"),
        F.avg("units").alias("mean"), F.max("t").alias("t_last"), F.max("week").alias("w_last"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t = F.col("t_last") + F.col("h")
    trend = F.coalesce(F.col("icpt") + F.col("slope") * t, F.col("mean"))
    return ahead.select("ProductID", F.date_add("w_last", F.col("h") * 7).alias("week"),
                        F.greatest(trend, F.lit(0.0)).alias("forecast_units"))


def product_demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Forecast weekly units per product for the weeks after the data ends."""
    return demand_forecast(SalesModel.from_feeds(spark, feed_dir).silver_orders)


__all__ = ["customer_segments_kmeans", "product_demand_forecast"]
