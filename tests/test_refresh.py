"""The whole refresh from a small landed source tree written by the test.

The files are made up for the test: versioned customers with a replay, a back-dated
version and a NULL version time; a product whose newest price is invalid; a repeated
store line with a quoted comma; orders whose newest version is invalid or cancelled,
one before its customer's first version and one without an order time.
"""

import datetime as dt
from decimal import Decimal

import pytest

FILES = {
    "customers/customers_001.csv": (
        "CustomerID,CustomerName,Email,City,State,SignupDate,UpdatedDate\n"
        '1," Ada "," ADA@Example.com"," old TOWN",north,2026-12-01 00:00:00,2026-12-29 00:00:00\n'
        "2,Bo,bo@example.com,o'neil-town,south,2026-12-01 00:00:00,2026-12-01 00:00:00\n"
        "3,Cy,cy@example.com,hill,west,2026-12-01 00:00:00,\n"),
    "customers/customers_002.csv": (
        "CustomerID,CustomerName,Email,City,State,SignupDate,UpdatedDate\n"
        "1,Ada,ada@example.com,port,north,2026-12-01 00:00:00,2026-12-31 12:00:00\n"
        "1,Ada,ada@example.com,port,north,2026-12-01 00:00:00,2026-12-31 12:00:00\n"
        "2,Bo,bo@example.com,o'neil-town,south,2026-12-01 00:00:00,2026-12-15 00:00:00\n"),
    "products/products.json": (
        '[\n  {"ProductID": 10, "ProductName": " Lamp", "Category": "HOME", "SubCategory": '
        '"light", "Price": 5.5, "SupplierID": 100, "UpdatedDate": "2026-01-01 00:00:00"},\n'
        '  {"ProductID": 10, "ProductName": " Lamp", "Category": "HOME", "SubCategory": '
        '"light", "Price": -1.0, "SupplierID": 100, "UpdatedDate": "2026-02-01 00:00:00"},\n'
        '  {"ProductID": 11, "ProductName": "Pin", "Category": "home", "SubCategory": "misc", '
        '"Price": 0.004, "SupplierID": 101, "UpdatedDate": "2026-01-01 00:00:00"}\n]\n'),
    "stores/stores.csv": (
        "StoreID,StoreName,City,State,Region\n"
        '1,"Oak, Ash Store",port,north,NORTH\n'
        '1,"Oak, Ash Store",port,north,NORTH\n'),
    "orders/orders_001.csv": (
        "OrderID,CustomerID,ProductID,StoreID,OrderDate,Quantity,UnitPrice,OrderStatus,"
        "UpdatedDate\n"
        "1,1,10,1,2026-12-31 11:59:59,2,5.5,shipped,2026-12-31 11:59:59\n"
        "2,1,10,1,2026-12-31 12:00:00,1,6.0,pending,2026-12-31 12:00:00\n"
        "3,1,11,9,2026-12-28 08:00:00,3,1.1,pending,2026-12-28 08:00:00\n"
        "4,2,10,1,2026-12-20 08:00:00,1,5.5,pending,2026-12-20 08:00:00\n"
        "5,3,10,1,2027-01-01 08:00:00,1,5.5,pending,2027-01-01 08:00:00\n"
        "6,2,10,1,,1,5.5,pending,2026-12-30 08:00:00\n"),
    "orders/orders_002.csv": (
        "OrderID,CustomerID,ProductID,StoreID,OrderDate,Quantity,UnitPrice,OrderStatus,"
        "UpdatedDate\n"
        '2,1,10,1,2026-12-31 12:00:00,4,6.0," CANCELLED",2027-01-02 00:00:00\n'
        "4,2,10,1,2026-12-20 08:00:00,0,5.5,pending,2027-01-02 00:00:00\n"
        "5,3,10,1,2027-01-01 08:00:00,2,5.5,shipped,2027-01-01 08:00:00\n"),
}

EXPECTED_ROWS = {
    ("bronze", "customers"): 6, ("bronze", "products"): 3, ("bronze", "stores"): 2,
    ("bronze", "orders"): 9, ("silver", "customers"): 3, ("silver", "products"): 1,
    ("silver", "stores"): 1, ("silver", "orders"): 5, ("gold", "dim_customer"): 5,
    ("gold", "dim_product"): 1, ("gold", "dim_store"): 1, ("gold", "dim_date"): 5,
    ("gold", "fact_sales"): 5,
}


@pytest.fixture
def source(tmp_path):
    for rel, text in FILES.items():
        p = tmp_path / "src" / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text)
    return str(tmp_path / "src")


def _rows(df):
    return {(r.layer, r.table): r.rows for r in df.collect()}


def test_command_line_refresh(spark, source, tmp_path, capsys):
    from salesmart.__main__ import main
    main(["refresh", "--source", source, "--lake", str(tmp_path / "cli-lake"), "--publish"])
    lines = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert {k: int(v) for k, v in lines.items()} == \
        {f"{layer}.{name}": n for (layer, name), n in EXPECTED_ROWS.items()}
    assert spark.table("serve.fact_sales").count() == 5
