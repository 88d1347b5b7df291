"""Order streams that stop and go on."""

import datetime as dt

from salesmart.sources.lake import Lake
from salesmart.streaming import orders as S


def test_a_run_stores_only_the_hour_counts_it_changed(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake", prefix="hours_")
    counts = S.hour_counts_table(lake)
    hour = dt.datetime(2026, 3, 1, 10)

    def arrive(name, ids):
        rows = [(i, hour + dt.timedelta(minutes=i)) for i in ids]
        spark.createDataFrame(rows, "OrderID bigint, OrderDate timestamp").write.parquet(f"{tmp_path}/in/{name}")
        stream = spark.readStream.schema("OrderID bigint, OrderDate timestamp").parquet(f"{tmp_path}/in/*")
        S.hourly_counts(stream, counts, f"{tmp_path}/checkpoint", "1 day").awaitTermination()

    arrive("first", [1, 2, 3, 3])
    arrive("second", [3, 4])
    assert counts.versions().count() == 3 + 2
    assert [(r.orders, r.versions) for r in S.window_totals(counts.versions()).collect()] == [(4, 6)]
    counts.add(counts.current())
    assert [(r.orders, r.versions) for r in S.window_totals(counts.versions()).collect()] == [(4, 6)]
    counts.drop()
