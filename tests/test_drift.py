"""Order files whose columns were added, dropped and reordered; all rows are made up."""

from decimal import Decimal

import pytest

from salesmart.plans.drift import load_drifting
from salesmart.plans.feeds import ORDERS
from salesmart.sources.lake import Lake

FILES = {
    "a.csv": "OrderID,CustomerID,ProductID,StoreID,OrderDate,Quantity,UnitPrice,OrderStatus,UpdatedDate\n"
             "1,5,6,7,2026-01-01 00:00:00,2,1.5,shipped,2026-01-01 00:00:00\n"
             "2,5,6,7,2026-01-01 00:00:00,1,2.0,pending,2026-01-01 00:00:00\n",
    "b.csv": "UpdatedDate,OrderStatus,UnitPrice,Quantity,OrderDate,ProductID,CustomerID,OrderID,Gift\n"
             "2026-01-02 00:00:00,delivered,1.5,3,2026-01-01 00:00:00,6,5,1,\"for, you\"\n",
    "old/c.csv": "Extra,OrderID,Quantity,UnitPrice\n x ,3,1,1.0\n",
}


def test_columns_are_matched_by_name(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "raw" / "orders" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    lake = Lake(spark, str(tmp_path / "lake"), prefix="drifting_")
    silver = load_drifting(lake, str(tmp_path / "raw"), ORDERS)
    assert sorted(silver.columns[-2:]) == ["Extra", "Gift"]
    rows = {r.OrderID: r for r in silver.collect()}
    assert (rows[1].StoreID, rows[1].CustomerID, rows[1].Quantity, rows[1].Gift, rows[1].Extra) == (None, 5, 3, "for, you", None)
    assert (rows[2].StoreID, rows[2].OrderStatus, rows[2].Gift) == (7, "Pending", None)
    assert (rows[3].OrderAmount, rows[3].OrderDate, rows[3].Extra) == (Decimal("1.00"), None, " x ")
    # A later load without the new columns takes them out of both tables.
    (tmp_path / "raw" / "orders" / "b.csv").write_text(FILES["a.csv"])
    (tmp_path / "raw" / "orders" / "old" / "c.csv").write_text("OrderID\n4\n")
    assert "Gift" not in load_drifting(lake, str(tmp_path / "raw"), ORDERS).columns
    with pytest.raises(FileNotFoundError):
        load_drifting(lake, str(tmp_path / "lake"), ORDERS)
