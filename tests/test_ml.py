"""Segments and forecasts, checked against brute force on the same inputs."""

import numpy as np
import pandas as pd

from salesmart.plans import ml
from salesmart.plans.layers import SalesModel


def test_forecast_matches_least_squares(spark, sf):
    orders = SalesModel.from_feeds(spark, sf).silver_orders
    series = ml.weekly_units(orders).toPandas()
    fc = ml.demand_forecast(orders).toPandas()
    weeks = sorted(series.week.unique())
    assert len(series) == series.ProductID.nunique() * len(weeks)
    assert len(fc) == series.ProductID.nunique() * ml.HORIZON_WEEKS
    sample = sorted(series.ProductID.unique())[:25]
    for pid in sample:
        s = series[series.ProductID == pid].sort_values("t")
        slope, icpt = np.polyfit(s.t.to_numpy(float), s.units.to_numpy(float), 1)
        got = fc[fc.ProductID == pid].sort_values("week")
        assert list(got.week) == [weeks[-1] + pd.Timedelta(days=7 * h)
                                  for h in range(1, ml.HORIZON_WEEKS + 1)]
        want = [max(0.0, icpt + slope * (s.t.max() + h)) for h in range(1, ml.HORIZON_WEEKS + 1)]
        assert np.allclose(got.forecast_units.to_numpy(), want, atol=1e-6)


def test_forecast_beats_zero_on_held_out_weeks(spark, sf):
    """Fit without the last four weeks, then score those weeks: the trend forecast's
    total absolute error must not exceed that of forecasting zero."""
    orders = SalesModel.from_feeds(spark, sf).silver_orders
    series = ml.weekly_units(orders).toPandas()
    last = sorted(series.week.unique())[-4]
    from pyspark.sql import functions as F
    train = orders.filter(F.date_trunc("week", "OrderDate").cast("date") < F.lit(last))
    fc = ml.demand_forecast(train).toPandas()
    held = series[series.week >= last].merge(fc, on=["ProductID", "week"], how="inner")
    assert len(held) > 0
    assert (held.units - held.forecast_units).abs().sum() <= held.units.abs().sum()


def test_segments_assign_nearest_centre(spark, sf):
    seg = ml.customer_segments_kmeans(spark, sf).toPandas()
    assert seg.CustomerID.is_unique
    assert set(seg.segment) <= set(range(ml.SEGMENTS))
    x = np.column_stack([seg.recency_days, np.log1p(seg.frequency), np.log1p(seg.monetary)])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centres = np.stack([z[seg.segment == k].mean(axis=0) for k in sorted(set(seg.segment))])
    nearest = np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(set(seg.segment)))[nearest]
    assert (labels == seg.segment.to_numpy()).mean() > 0.97
