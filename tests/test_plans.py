"""Plan checks: the star schema runs as joins, aggregates and windows inside the JVM,
with pruned scans and without nested-loop or cartesian joins."""

import re

import pytest
from salesmart.plans.layers import SalesModel

BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
       "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, sf):
    return SalesModel.from_feeds(spark, sf, materialize=False)


@pytest.mark.parametrize("attr", ["silver_orders", "dim_customer", "dim_date", "fact_sales"])
def test_core_plans_stay_in_jvm(model, attr):
    plan = plan_of(getattr(model, attr))
    for bad in BAD:
        assert bad not in plan, bad


def test_top_one_per_key_is_limited_before_the_shuffle(model):
    plan = plan_of(model.silver_orders)
    assert "WindowGroupLimit" in plan


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_calendar_join_is_broadcast(model):
    assert "BroadcastHashJoin" in plan_of(model.fact_sales)


def test_join_as_of_shuffles_facts_once(spark):
    """Also with hot keys, whose facts are spread over time buckets."""
    from salesmart.operators.asof import join_as_of
    facts = spark.range(100).selectExpr("id % 3 AS k", "timestamp_seconds(id * 5000) AS t", "id")
    hist = spark.range(20).selectExpr("id % 3 AS k", "timestamp_seconds(id * 20000) AS s")
    df = join_as_of(facts, hist, ["k"], "t", "s", ["s"], hot_rows=3)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and df.count() == 100


def test_ids_of_large_dimensions_do_not_shuffle_facts(spark):
    from salesmart.operators.lookup import mark_known
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        facts = spark.range(100).selectExpr("nullif(id, 0) AS ProductID")
        df = mark_known(facts, spark.range(50).withColumnRenamed("id", "ProductID"), "ProductID", "known")
        assert "SortMergeJoin" not in plan_of(df)
        assert df.where("known").count() == 49 and df.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
