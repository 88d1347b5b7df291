"""The churn model: what it may read, and whether it ranks better than idle time alone."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.plans import churn
from salesmart.plans.layers import SalesModel


def _scores(df):
    return {r.CustomerID: (r.orders, r.idle_days, r.churn_risk) for r in df.collect()}


def test_ranks_at_least_as_well_as_idle_time(spark, sf):
    orders = SalesModel.from_feeds(spark, sf).silver_orders
    scores = _scores(churn.churn_risk(orders))
    end = churn.CUTOFF + churn.HORIZON
    back = {r[0] for r in orders.where((F.col("OrderDate") >= F.lit(churn.CUTOFF)) & (F.col("OrderDate") < F.lit(end)))
            .select("CustomerID").distinct().collect()}

    def share(of):
        left, returned = ([s[of] for i, s in scores.items() if (i in back) == b] for b in (False, True))
        return sum((x > y) + (x == y) / 2 for x in left for y in returned) / (len(left) * len(returned))

    assert share(2) >= share(1) - 0.02
    assert all(0 <= s[2] <= 1 for s in scores.values())
    # Orders from the cutoff on change nothing, and neither does a second run.
    assert _scores(churn.churn_risk(orders.where(F.col("OrderDate") < F.lit(churn.CUTOFF)))) == scores


def test_activity_by_hand(spark):
    at = lambda *x: dt.datetime(*x, tzinfo=dt.timezone.utc)
    rows = [(1, at(2026, 9, 30)), (1, at(2026, 9, 1)), (2, at(2026, 9, 29, 23, 59, 59)), (3, at(2026, 10, 1)),
            (1000, at(2026, 9, 1)), (None, at(2026, 9, 1)), (4, None)]
    orders = spark.createDataFrame(rows, "CustomerID long, OrderDate timestamp")
    assert sorted(map(tuple, churn.activity(orders, churn.CUTOFF).collect())) == [(1, 2, 1), (2, 1, 1)]
    assert len(_scores(churn.churn_risk(orders))) == 2
    assert _scores(churn.churn_risk(orders.limit(0))) == {}
