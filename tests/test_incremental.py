"""Merging the last batch into tables built from the earlier ones equals a full rebuild."""

import os

import pytest

from salesmart.plans import incremental, layers
from salesmart.sources.lake import Lake
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("repeats", [1, 2])
def test_orders_merge_equals_rebuild(spark, folder, repeats):
    assert_same_rows(incremental.orders_merge(spark, folder, repeats), duck(folder),
                     layers.SILVER_ORDERS_SQL)


@pytest.mark.parametrize("repeats", [1, 2])
def test_dim_customer_merge_equals_rebuild(spark, folder, repeats):
    assert_same_rows(incremental.dim_customer_merge(spark, folder, repeats), duck(folder),
                     layers.GOLD_DIM_CUSTOMER_SQL)


@pytest.mark.parametrize("repeats", [1, 2])
def test_fact_sales_upsert_equals_rebuild(spark, folder, repeats):
    assert_same_rows(incremental.fact_sales_upsert(spark, folder, repeats), duck(folder),
                     layers.GOLD_FACT_SALES_SQL)


def test_removing_the_last_row_of_a_bucket(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), prefix="emptied_")
    table = incremental.BucketedTable(lake, "gold", "few_rows", ["id"], buckets=64)
    table.create(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string"))
    key = spark.createDataFrame([(2,)], "id long")
    table.replace_keys(key, spark.createDataFrame([], "id long, v string"))
    assert {r.id: r.v for r in table.read().collect()} == {1: "a", 3: "c"}
    table.replace_keys(key, spark.createDataFrame([(2, "d")], "id long, v string"))
    assert {r.id: r.v for r in table.read().collect()} == {1: "a", 2: "d", 3: "c"}


def test_replaced_rows_stay_readable_and_are_written_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), prefix="moved_")
    table = incremental.BucketedTable(lake, "gold", "moved_rows", ["id"], buckets=4)
    before = table.create(spark.createDataFrame([(None, "n"), *((i, "old") for i in range(40))], "id long, v string"))
    files = before.inputFiles()
    new = spark.createDataFrame([(None, "new"), (1, "new"), (1, "twice")], "id long, v string")
    after = table.replace_keys(spark.createDataFrame([(None,), (1,), (2,), (2,)], "id long"), new)
    assert sorted(((r.id, r.v) for r in after.collect()), key=str) == \
        sorted([(None, "new"), (1, "new"), (1, "twice"), *((i, "old") for i in (0, *range(3, 40)))], key=str)
    assert spark.read.parquet(*files).count() == 41
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace_keys(spark.createDataFrame([(1,)], "id long"),
                           spark.createDataFrame([(i, "stray") for i in range(40)], "id long, v string"))
