"""Baskets, price changes, the load audit and master records."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from salesmart.plans import audit, baskets, people
from salesmart.plans.feeds import FEEDS, load_feed
from salesmart.plans.layers import SalesModel
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job, sql", [
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (baskets.price_change_impact, baskets.PRICE_CHANGE_IMPACT_SQL),
    (audit.load_audit, audit.LOAD_AUDIT_SQL),
    (people.customer_golden_records, people.CUSTOMER_GOLDEN_RECORDS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_partners_by_hand(spark):
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (3, "a"), (4, "d")]
    got = baskets.partners(spark.createDataFrame(rows, "basket int, item string"), ["basket"], "item", most=1)
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, "b", 2, 2 * 4 / 6), ("b", 1, "a", 2, 2 * 4 / 6), ("c", 1, "a", 1, 1 * 4 / 3)]


def test_borders_of_a_price_change(spark):
    """An order at the change counts after it, one exactly 28 days later no more."""
    day = lambda n: dt.datetime(2026, 3, 1) + dt.timedelta(days=n)
    products = spark.createDataFrame(
        [(7, " Pin", "a", "b", price, 1, f"{day(n)}", "products/p.json") for n, price in ((-90, 2.0), (0, 3.0), (9, 3.0))],
        FEEDS["products"].schema.add("SourcePath", "string"))
    orders = [(i, 1, 7, 1, at, 10 ** i, 1.0, "Shipped", at, "orders/o_001.csv") for i, at in enumerate(
        [day(-28) - dt.timedelta(seconds=1), day(-28), day(0) - dt.timedelta(seconds=1), day(0), day(28)])]
    stores = spark.createDataFrame([], FEEDS["stores"].schema.add("SourcePath", "string"))
    customers = spark.createDataFrame([], FEEDS["customers"].schema.add("SourcePath", "string"))
    model = SalesModel(customers, products, stores, spark.createDataFrame(
        orders, FEEDS["orders"].schema.add("SourcePath", "string")))
    assert [tuple(r) for r in baskets.price_impact(model).collect()] == [
        (7, day(0), Decimal("2.00"), Decimal("3.00"), 110, 1000, True)]


def test_audit_accounts_for_every_line(spark, folder):
    fates = audit.load_audit(spark, folder).collect()
    model = SalesModel.from_feeds(spark, folder)
    for name, spec in FEEDS.items():
        own = [r for r in fates if r.feed == spec.table]
        assert sum(r.lines for r in own) == load_feed(spark, folder, spec).count()
        assert sum(r.lines for r in own if r.fate == "current") == getattr(model, f"silver_{name}").count()


def test_golden_record_by_hand(spark):
    """Each attribute comes from the newest row that has it; a tie goes to the smaller id."""
    at = lambda d: dt.datetime(2026, 1, d)
    customers = spark.createDataFrame(
        [(1, "Ada", None, "Port", None, at(5), at(2)), (2, "Eda", "e@x", None, None, at(3), at(2)),
         (3, None, "old@x", "Hill", None, None, None), (9, "Bo", None, None, None, None, None)],
        "CustomerID long, CustomerName string, Email string, City string, State string, SignupDate timestamp, "
        "UpdatedDate timestamp")
    persons = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (9, 9)], "CustomerID long, component_id long")
    orders = spark.createDataFrame([(1, Decimal("2.50")), (3, Decimal("1.00")), (8, Decimal("9.00"))],
                                   "CustomerID long, OrderAmount decimal(23,2)")
    got = people.golden_records(customers, persons, orders).collect()
    assert sorted(map(tuple, got)) == [
        (1, 3, "Ada", "e@x", "Port", None, at(3), 2, Decimal("3.50")),
        (9, 1, "Bo", None, None, None, None, 0, Decimal("0.00"))]
