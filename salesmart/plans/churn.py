"""How likely each customer is to stop ordering, learned from how earlier customers went on.

The model looks back from an instant: how often did a customer order, and how long ago last?
It learns at an earlier instant, one horizon before the one that is scored, because what
customers did next is known there. No order at or after the scored instant is read.

Customers who look alike are counted together before the fit, so the training table is bounded
by the calendar, not by the number of customers, and a rerun fits the same model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.layers import SalesModel
from salesmart.plans.quality import GUEST_CUSTOMER

CUTOFF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
HORIZON = dt.timedelta(days=92)
FEATURES = ["often", "idle", "idle_log", "due"]


def activity(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """(CustomerID, orders, idle_days) of every customer with an order before ``at``."""
    idle = F.floor((F.unix_micros(F.lit(at).cast("timestamp")) - F.unix_micros(F.max("OrderDate"))) / F.lit(86_400_000_000))
    return (orders.where((F.col("CustomerID") != GUEST_CUSTOMER) & (F.col("OrderDate") < F.lit(at)))
            .groupBy("CustomerID").agg(F.count("*").alias("orders"), idle.cast("int").alias("idle_days")))


def _features(customers: DataFrame, days: int) -> DataFrame:
    """Order rate, idle time, and the orders that the rate lets expect in the idle time.

    ``days`` is how long the history goes back.
    """
    a_day = F.col("orders") / F.lit(float(max(days, 1)))
    return customers.withColumns({
        "often": F.log(a_day), "idle": F.col("idle_days") / 365, "idle_log": F.log1p("idle_days"),
        "due": F.log1p(a_day * F.col("idle_days"))})


def train(orders: DataFrame, at: dt.datetime, horizon: dt.timedelta, days: int) -> PipelineModel:
    """Learn from the customers known at ``at`` who ordered within ``horizon`` after it, or did not.

    ``days`` is how long the history before ``at`` goes back.
    """
    later = (orders.where((F.col("OrderDate") >= F.lit(at)) & (F.col("OrderDate") < F.lit(at + horizon)))
             .select("CustomerID").distinct().withColumn("back", F.lit(0.0)))
    # Sizes in steps of a fifth, and whole weeks: the number of different customers stays small.
    alike = (activity(orders, at).join(later, "CustomerID", "left")
             .select(F.exp(F.round(F.log("orders") * 5) / 5).alias("orders"),
                     (F.floor(F.col("idle_days") / 7) * 7 + 3).alias("idle_days"),
                     F.coalesce("back", F.lit(1.0)).alias("left"))
             .groupBy("orders", "idle_days", "left").agg(F.count("*").cast("double").alias("customers")))
    # One made-up customer of each kind keeps the fit defined when all left, all returned, or none is known.
    both = orders.sparkSession.createDataFrame(
        [(1.0, 3, 0.0, 1.0), (1.0, 3, 1.0, 1.0)], "orders double, idle_days long, left double, customers double")
    table = _features(alike.unionByName(both), days).coalesce(1).sortWithinPartitions(*both.columns)
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="left", weightCol="customers", regParam=1e-4)]).fit(table)


def churn_risk(orders: DataFrame, cutoff: dt.datetime = CUTOFF, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """(CustomerID, orders, idle_days, churn_risk): the probability of no order within ``horizon``.

    Customers without an order before ``cutoff``, the guest account and orders without a
    customer or a date take no part.
    """
    known = orders.where(F.col("OrderDate") < F.lit(cutoff)).select("CustomerID", "OrderDate")
    days = known.agg(F.datediff(F.lit(cutoff), F.min("OrderDate"))).first()[0] or 0
    model = train(known, cutoff - horizon, horizon, days - horizon.days)
    scored = model.transform(_features(activity(known, cutoff), days))
    return scored.select("CustomerID", "orders", "idle_days", vector_to_array("probability")[1].alias("churn_risk"))


def customer_churn_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How likely each customer is to order nothing in the quarter after the cutoff."""
    return churn_risk(SalesModel.from_feeds(spark, feed_dir).silver_orders)
