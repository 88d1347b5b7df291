"""Change feeds, the stored order history and what was known when."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.changes import apply_changes, diff
from salesmart.plans import fact_changes, layers, order_history
from salesmart.plans.feeds import LINEAGE, ORDERS, load_feed
from salesmart.sources.lake import Lake
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job, sql", [
    (order_history.orders_history_compaction, order_history.ORDERS_HISTORY_COMPACTION_SQL),
    (order_history.monthly_sales_restated, order_history.MONTHLY_SALES_RESTATED_SQL),
    (order_history.order_backlog_daily, order_history.ORDER_BACKLOG_DAILY_SQL),
    (fact_changes.fact_sales_changes, fact_changes.FACT_SALES_CHANGES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_changes_by_hand(spark):
    before = spark.createDataFrame(
        [(1, "a", None), (2, "b", 1), (3, "c", 2), (None, "d", 3), (5, None, None)], "id long, v string, n int")
    after = spark.createDataFrame(
        [(1, "a", None), (2, "x", None), (4, "e", 5), (None, "d", 4), (5, None, None)], "id long, v string, n int")
    changes = diff(before, after, ["id"])
    assert sorted(map(tuple, changes.collect()), key=str) == [
        ("delete", [], 3, "c", 2), ("insert", [], 4, "e", 5), ("update", ["n"], None, "d", 4),
        ("update", ["v", "n"], 2, "x", None)]
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(apply_changes(before, changes, ["id"])) == rows(after)
    assert diff(after, after, ["id"]).count() == 0


def test_applying_the_fact_changes(spark, tiny):
    before, after = fact_changes.fact_before_and_after(spark, tiny)
    changed = apply_changes(before, diff(before, after, ["OrderID"]), ["OrderID"])
    assert changed.exceptAll(after).count() == 0 and after.exceptAll(changed).count() == 0


def test_history_appends_and_settles(spark, tiny, tmp_path):
    """Any order of loads, repeats and compactions gives the same orders; loads leave old files alone."""
    lake = Lake(spark, str(tmp_path), prefix="appended_")
    history = order_history.order_history(lake)
    raw = load_feed(spark, tiny, ORDERS)
    files = lambda: {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)}
    loads = [order_history.order_versions(raw.where(F.col(LINEAGE).endswith(f"_00{i}.csv"))) for i in (3, 1, 2)]
    history.add(loads[0])
    first = files()
    history.add(loads[1])
    assert first.items() < files().items()
    history.compact()
    assert not first.keys() & files().keys()
    history.add(loads[2])
    history.add(loads[1])
    sql = layers.SILVER_ORDERS_SQL
    assert_same_rows(order_history.current_orders(history), duck(tiny), sql)
    history.compact()
    assert_same_rows(order_history.current_orders(history), duck(tiny), sql)


def test_interrupted_compaction(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), prefix="stopped_")
    history = order_history.order_history(lake)
    history.compact()
    row = (1, 1, 1, 1, None, 1, 1.0, "Shipped", None, "orders_001.csv")
    history.add(order_history.order_versions(spark.createDataFrame([row], ORDERS.schema.add(LINEAGE, "string"))))
    spark.sql(f"ALTER TABLE {history.table} RENAME TO {history._next}")
    assert history.versions().count() == 1
    history.versions().write.saveAsTable(history._next)
    history.compact()
    assert history.versions().count() == 1 and not spark.catalog.tableExists(history._next)
