"""Customer records by hand, and as read back from the written files."""

import datetime as dt
from decimal import Decimal

from salesmart.plans.export import customer_records, write_records
from salesmart.plans.feeds import FEEDS
from salesmart.plans.layers import SalesModel
from salesmart.session import scratch_path


def test_records_by_hand(spark):
    at = lambda d: dt.datetime(2026, 1, d, 8, 0, 0, 123456)
    # All persons, products and shops here are made up for the test.
    rows = {
        "customers": [dict(CustomerID=1, CustomerName='Zoë "Z"\nLi', UpdatedDate=at(2), SourcePath="customers/c_002.csv"),
                      dict(CustomerID=1, City="Port", UpdatedDate=at(1), SourcePath="customers/c_001.csv"),
                      dict(CustomerID=2, UpdatedDate=at(1), SourcePath="customers/c_001.csv"),
                      dict(CustomerID=3, UpdatedDate=at(1), SourcePath="customers/c_001.csv")],
        "products": [dict(ProductID=7, ProductName="Pin", Price=2.0, UpdatedDate="2026-01-01 08:00:00", SourcePath="products/p.json")],
        "stores": [dict(StoreID=5, StoreName="Hill", SourcePath="stores/s.csv")],
        "orders": [dict(OrderID=i, CustomerID=c, ProductID=p, StoreID=s, OrderDate=at(d), Quantity=2, UnitPrice=1.5,
                        OrderStatus="Cancelled", UpdatedDate=at(d), SourcePath="orders/o_001.csv")
                   for i, c, p, s, d in ((12, 1, 7, None, 3), (11, 1, 8, 5, 3), (10, 1, 7, 5, 4), (13, 3, 7, 5, 1))]}
    frame = lambda name: spark.createDataFrame(
        [tuple(r.get(c) for c in [*FEEDS[name].column_names, "SourcePath"]) for r in rows[name]],
        FEEDS[name].schema.add("SourcePath", "string"))
    model = SalesModel(*(frame(name) for name in ("customers", "products", "stores", "orders")))
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "CustomerID long")
    records = customer_records(model, ids)
    got = {r.CustomerID: r for r in records.collect()}
    assert sorted(got) == [1, 2]
    assert [(v.EffectiveStart, v.EffectiveEnd, v.City) for v in got[1].versions] == [(at(1), at(2), "Port"), (at(2), None, None)]
    assert [(o.OrderID, o.ProductName, o.StoreName, o.OrderAmount) for o in got[1].orders] == [
        (11, None, "Hill", Decimal("3.00")), (12, "Pin", None, Decimal("3.00")), (10, "Pin", "Hill", Decimal("3.00"))]
    assert got[1].files == ["customers/c_001.csv", "customers/c_002.csv", "orders/o_001.csv"]
    assert got[2].orders == [] and len(got[2].versions) == 1
    back = write_records(records, scratch_path(spark, "export"))
    assert {r.CustomerID: r for r in back.collect()} == got
    assert "\n" in got[1].versions[1].CustomerName
