"""Unit tests of the cleaning, key and version rules on small hand-made feeds.

The rows are made up for these tests. They cover what generated data rarely does:
replays, back-dated and same-instant versions, NULL version times, invalid newest
prices and quantities, orders before a customer's first version, unknown products.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import as_money, lowered, surrogate_key, titled, trimmed
from salesmart.operators.asof import join_as_of
from salesmart.operators.versions import history
from salesmart.plans.feeds import CUSTOMERS, ORDERS, PRODUCTS, STORES
from salesmart.plans.layers import SalesModel


def ts(s):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def feed(spark, spec, rows):
    schema = T.StructType(spec.schema.fields + [T.StructField("SourcePath", T.StringType())])
    conv = []
    for r in rows:
        vals = []
        for f, v in zip(schema.fields, r):
            vals.append(ts(v) if isinstance(f.dataType, T.TimestampType) else v)
        conv.append(tuple(vals))
    return spark.createDataFrame(conv, schema)


C1, C2 = "customers/customers_001.csv", "customers/customers_002.csv"
O1, O2 = "orders/orders_001.csv", "orders/orders_002.csv"


@pytest.fixture(scope="module")
def model(spark):
    customers = feed(spark, CUSTOMERS, [
        (1, " Ada ", " ADA@Example.com", " old TOWN", "north", "2026-12-01 00:00:00",
         "2026-12-29 00:00:00", C1),
        (2, "Bo", "bo@example.com", "o'neil-town", "south", "2026-12-01 00:00:00",
         "2026-12-01 00:00:00", C1),
        (3, "Cy", "cy@example.com", "hill", "west", "2026-12-01 00:00:00", None, C1),
        (1, "Ada", "ada@example.com", "port", "north", "2026-12-01 00:00:00",
         "2026-12-31 12:00:00", C2),
        (1, "Ada", "ada@example.com", "port", "north", "2026-12-01 00:00:00",
         "2026-12-31 12:00:00", C2),
        (2, "Bo", "bo@example.com", "o'neil-town", "south", "2026-12-01 00:00:00",
         "2026-12-15 00:00:00", C2),
    ])
    products = feed(spark, PRODUCTS, [
        (10, " Lamp", "HOME", "light", 5.5, 100, "2026-01-01 00:00:00", "products/p.json"),
        (10, " Lamp", "HOME", "light", -1.0, 100, "2026-02-01 00:00:00", "products/p.json"),
        (11, "Pin", "home", "misc", 0.004, 101, "2026-01-01 00:00:00", "products/p.json"),
    ])
    stores = feed(spark, STORES, [
        (1, "Oak, Ash Store", "port", "north", "NORTH", "stores/stores.csv"),
        (1, "Oak, Ash Store", "port", "north", "NORTH", "stores/stores.csv"),
    ])
    orders = feed(spark, ORDERS, [
        (1, 1, 10, 1, "2026-12-31 11:59:59", 2, 5.50, "shipped", "2026-12-31 11:59:59", O1),
        (2, 1, 10, 1, "2026-12-31 12:00:00", 1, 6.00, "pending", "2026-12-31 12:00:00", O1),
        (3, 1, 11, 9, "2026-12-28 08:00:00", 3, 1.10, "pending", "2026-12-28 08:00:00", O1),
        (4, 2, 10, 1, "2026-12-20 08:00:00", 1, 5.50, "pending", "2026-12-20 08:00:00", O1),
        (5, 3, 10, 1, "2027-01-01 08:00:00", 1, 5.50, "pending", "2027-01-01 08:00:00", O1),
        (6, 2, 10, 1, None, 1, 5.50, "pending", "2026-12-30 08:00:00", O1),
        (2, 1, 10, 1, "2026-12-31 12:00:00", 4, 6.00, " CANCELLED", "2027-01-02 00:00:00", O2),
        (4, 2, 10, 1, "2026-12-20 08:00:00", 0, 5.50, "pending", "2027-01-02 00:00:00", O2),
        (5, 3, 10, 1, "2027-01-01 08:00:00", 2, 5.50, "shipped", "2027-01-01 08:00:00", O2),
    ])
    return SalesModel(customers, products, stores, orders)


def test_text_rules(spark):
    df = spark.createDataFrame([(" o'neil-town ",), ("\tqUÉBREL  city",), ("a  b",)], "raw string")
    got = df.select(trimmed("raw"), lowered("raw"), titled("raw")).collect()
    assert tuple(got[0]) == ("o'neil-town", "o'neil-town", "O'neil-town")
    assert tuple(got[1]) == ("\tqUÉBREL  city", "\tquébrel  city", "\tquébrel  City")
    assert tuple(got[2]) == ("a  b", "a  b", "A  B")


def test_money_rounds_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.004,), (-1.0,), (None,)], "p double")
    got = [r[0] for r in df.select(as_money("p")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("0.00"), Decimal("-1.00"), None]


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([(1, 10, ts("2026-01-01 00:00:00")), (None, None, None)],
                               "a long, b long, t timestamp")
    rows = df.select(surrogate_key("a"), surrogate_key("a", "b"),
                     surrogate_key("a", "t"), surrogate_key("a", "b").alias("n")).collect()
    assert rows[0][0] == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert rows[0][1] == "186242fb8f32a11332541a57c91c3d11664f2719de9eb4b170434065e54ce494"
    assert rows[0][2] == "5b5bac2f957314ea23dfca781b0e2fbbefc0a8e90bd18e49ee4fb69fd20281b8"
    assert rows[1][0] is None
    assert rows[1][1] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_dimensions(model):
    dim = model.dim_customer.orderBy("CustomerID", "EffectiveStart").collect()
    assert len(dim) == 5 and sum(r.IsCurrent for r in dim) == 3
    c1 = [r for r in dim if r.CustomerID == 1]
    assert [r.City for r in c1] == ["Old Town", "Port"]
    assert [r.City for r in dim if r.CustomerID == 2] == ["O'neil-town", "O'neil-town"]
    c3 = [r for r in dim if r.CustomerID == 3]
    assert c3[0].EffectiveStart is None and c3[0].IsCurrent
    prods = model.dim_product.collect()
    assert [(p.ProductID, p.Price) for p in prods] == [(10, Decimal("5.50"))]
    assert model.dim_store.count() == 1
    cal = model.dim_date.orderBy("FullDate").collect()
    assert [r.DateKey for r in cal] == [20261228, 20261229, 20261230, 20261231, 20270101]
    assert {r.Week for r in cal} == {53}
    assert cal[-1].Year == 2027 and cal[-1].MonthName == "January" and cal[-1].DayName == "Friday"


def test_fact(model):
    starts = {r.CustomerKey: r.EffectiveStart for r in model.dim_customer.collect()}
    fact = {r.OrderID: r for r in model.fact_sales.collect()}
    assert sorted(fact) == [1, 2, 3, 5, 6]
    assert starts[fact[1].CustomerKey] == ts("2026-12-29 00:00:00")
    assert starts[fact[2].CustomerKey] == ts("2026-12-31 12:00:00")
    assert fact[2].SalesAmount == Decimal("24.00") and fact[2].OrderStatus == "Cancelled"
    assert fact[3].CustomerKey is None and fact[3].ProductKey is None and fact[3].StoreKey is None
    assert fact[3].DateKey == 20261228 and fact[3].SalesAmount == Decimal("3.30")
    assert fact[5].CustomerKey is None and fact[5].SalesAmount == Decimal("11.00")
    assert fact[5].OrderStatus == "Shipped"
    assert fact[6].DateKey is None and fact[6].CustomerKey is None


def test_history_with_hot_buckets_matches_plain(spark):
    """Many versions of one key, spread over days, give the same intervals whether the
    key is treated as hot (bucketed) or not."""
    rows = [(7 if i % 3 else None, ts(f"2026-0{1 + i % 9}-{1 + i % 27:02d} {i % 24:02d}:00:00"),
             f"v{i}") for i in range(400)]
    rows += [(7, None, "nullv"), (8, ts("2026-01-01 00:00:00"), "x")]
    df = spark.createDataFrame(rows, "k long, t timestamp, v string")
    plain = history(df, ["k"], "t", ["v"], hot_rows=10 ** 9)
    hot = history(df, ["k"], "t", ["v"], hot_rows=5, bucket_seconds=86400 * 7)
    cols = ["k", "t", "v", "EffectiveStart", "EffectiveEnd", "IsCurrent"]
    assert sorted(plain.select(cols).collect(), key=str) == \
        sorted(hot.select(cols).collect(), key=str)


def test_as_of_hot_matches_plain(spark):
    hist = spark.createDataFrame(
        [(1, ts(f"2026-01-{d:02d} 00:00:00"), f"c{d}") for d in range(2, 28, 3)] +
        [(2, ts("2026-01-05 00:00:00"), "z")], "k long, s timestamp, city string")
    facts = spark.createDataFrame(
        [(i, 1 if i % 4 else 2, ts(f"2026-01-{1 + i % 28:02d} {i % 24:02d}:00:00"))
         for i in range(300)] + [(1000, None, ts("2026-01-10 00:00:00")), (1001, 1, None)],
        "id long, k long, t timestamp")
    plain = join_as_of(facts, hist, ["k"], "t", "s", ["s", "city"], hot_rows=10 ** 9)
    hot = join_as_of(facts, hist, ["k"], "t", "s", ["s", "city"], hot_rows=3,
                     bucket_seconds=3600 * 30)
    brute = {}
    h = hist.collect()
    for f in facts.collect():
        cands = [r for r in h if f.k is not None and f.t is not None and r.k == f.k and r.s <= f.t]
        best = max(cands, key=lambda r: r.s) if cands else None
        brute[f.id] = (best.s, best.city) if best else (None, None)
    for df in (plain, hot):
        got = {r.id: (r.s, r.city) for r in df.collect()}
        assert got == brute
