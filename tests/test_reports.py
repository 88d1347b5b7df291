"""Reports against their reference SQL on the sf0.01 feeds and the odd-rows copy."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import reports as R
from tests.conftest import assert_same_rows, duck

EXACT = [
    ("rfm_scores", R.rfm_scores, R.RFM_SCORES_SQL),
    ("customer_lifetime_value", R.customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE_SQL),
    ("cohort_retention", R.cohort_retention, R.COHORT_RETENTION_SQL),
    ("new_vs_returning_sales", R.new_vs_returning_sales, R.NEW_VS_RETURNING_SALES_SQL),
    ("signup_to_first_order_days", R.signup_to_first_order_days,
     R.SIGNUP_TO_FIRST_ORDER_DAYS_SQL),
    ("running_sales_by_store", R.running_sales_by_store, R.RUNNING_SALES_BY_STORE_SQL),
    ("month_over_month_growth", R.month_over_month_growth, R.MONTH_OVER_MONTH_GROWTH_SQL),
    ("store_daily_sales_filled", R.store_daily_sales_filled, R.STORE_DAILY_SALES_FILLED_SQL),
    ("sales_by_month_region", R.sales_by_month_region, R.SALES_BY_MONTH_REGION_SQL),
    ("sales_rollup_category_region", R.sales_rollup_category_region,
     R.SALES_ROLLUP_CATEGORY_REGION_SQL),
    ("top_products_per_month", R.top_products_per_month, R.TOP_PRODUCTS_PER_MONTH_SQL),
    ("store_status_mix", R.store_status_mix, R.STORE_STATUS_MIX_SQL),
    ("sales_by_city_at_order_time", R.sales_by_city_at_order_time,
     R.SALES_BY_CITY_AT_ORDER_TIME_SQL),
    ("orphan_fact_report", R.orphan_fact_report, R.ORPHAN_FACT_REPORT_SQL),
    ("join_as_of", R.join_as_of_customers, R.JOIN_AS_OF_SQL),
    ("customer_snapshot_as_of", R.customer_snapshot_as_of, R.CUSTOMER_SNAPSHOT_AS_OF_SQL),
    ("customer_history_stats", R.customer_history_stats, R.CUSTOMER_HISTORY_STATS_SQL),
    ("scd2_compact", R.scd2_compact, R.SCD2_COMPACT_SQL),
    ("attribute_change_log", R.attribute_change_log, R.ATTRIBUTE_CHANGE_LOG_SQL),
    ("product_price_history", R.product_price_history, R.PRODUCT_PRICE_HISTORY_SQL),
    ("price_variance_report", R.price_variance_report, R.PRICE_VARIANCE_REPORT_SQL),
    ("sales_by_supplier_month", R.sales_by_supplier_month, R.SALES_BY_SUPPLIER_MONTH_SQL),
    ("store_rank_in_region", R.store_rank_in_region, R.STORE_RANK_IN_REGION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[c[0] for c in EXACT])
def test_report_matches_reference(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_approx_distinct_within_bounds(spark, folder):
    got = {r.StoreID: r for r in R.approx_distinct_customers_per_store(spark, folder).collect()}
    exact = duck(folder).execute(R.with_core(
        "SELECT StoreID, count(DISTINCT CustomerID), count(*) FROM silver_orders "
        "WHERE StoreID IS NOT NULL GROUP BY 1")).fetchall()
    assert len(got) == len(exact)
    for sid, d, n in exact:
        r = got[sid]
        assert r.exact_orders == n
        assert abs(r.customers_est - d) <= (2 if d < 40 else 0.05 * d)


def test_quantiles_within_rank_error(spark, folder):
    con = duck(folder)
    for r in R.approx_order_amount_quantiles(spark, folder).collect():
        where = "OrderStatus IS NULL" if r.OrderStatus is None else \
            f"OrderStatus = '{r.OrderStatus}'"
        vals = sorted(float(v[0]) for v in con.execute(R.with_core(
            f"SELECT OrderAmount FROM silver_orders WHERE {where}")).fetchall())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products_heavy_hitters(spark, folder):
    rows = R.approx_top_products(spark, folder).collect()
    exact = dict(duck(folder).execute(R.with_core(
        "SELECT ProductKey, count(*) FROM gold_fact_sales WHERE ProductKey IS NOT NULL "
        "GROUP BY 1")).fetchall())
    total = sum(exact.values())
    listed = {r.ProductKey for r in rows}
    assert len(rows) <= 20
    for key, n in exact.items():
        if n > 0.02 * total:
            assert key in listed
    for r in rows:
        assert abs(r.est_count - exact[r.ProductKey]) <= 0.005 * total


def test_sample_is_stratified_and_repeatable(spark, sf):
    a = R.sample_orders_by_status(spark, sf)
    b = R.sample_orders_by_status(spark, sf)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = dict(duck(sf).execute(R.with_core(
        "SELECT OrderStatus, count(*) FROM silver_orders GROUP BY 1")).fetchall())
    got = {r[0]: r[1] for r in a.groupBy("OrderStatus").count().collect()}
    for status, n in counts.items():
        k = got.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1e-9
    assert a.select("OrderID").distinct().count() == a.count()


def test_rollup_law(spark, sf):
    df = R.sales_rollup_category_region(spark, sf)
    sums = {r.level: r.s for r in df.groupBy("level").agg(F.sum("sales").alias("s")).collect()}
    assert sums[0] == sums[1] == sums[2]
