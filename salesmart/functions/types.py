"""Type casts of the cleaning rules, and the exact line amount.

Money is ``decimal(12,2)``. Spark converts a double to a decimal from the double's
shortest decimal text and rounds half up, so 1.005 becomes 1.01 and 0.004 becomes 0.00.
Casts are strict by default: under ANSI mode a malformed value fails the job instead of
silently turning into NULL. ``strict=False`` uses the ``try_`` variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
AMOUNT = "decimal(23,2)"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: Column | str, strict: bool = True) -> Column:
    c = _col(c)
    return c.cast("int") if strict else c.try_cast("int")


def as_money(c: Column | str, strict: bool = True) -> Column:
    c = _col(c)
    return c.cast(MONEY) if strict else c.try_cast(MONEY)


def as_timestamp(c: Column | str, fmt: str = TIMESTAMP_TEXT, strict: bool = True) -> Column:
    """Parse text as a timestamp in the session zone; pass timestamps through."""
    c = _col(c)
    if strict:
        return F.to_timestamp(c, fmt)
    return F.try_to_timestamp(c, F.lit(fmt))


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exact: int * decimal(12,2) gives decimal(23,2)."""
    return (_col(quantity).cast("int") * _col(price).cast(MONEY)).cast(AMOUNT)
