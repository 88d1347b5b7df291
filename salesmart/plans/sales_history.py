"""The sales fact as a stored history of lines that loads add to.

A load adds a line for every order that it changed and leaves all stored lines as they are,
so its cost follows from what changed and not from the size of the fact. Of an order, the
line of the last load holds. A changed order that is invalid gets a line too, which takes the
order out of the fact.

Lines carry ids and what the joins found (see ``gold.sales_lines``). Keys are hashed when the
fact is read, since they are its longest columns and hardly compress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.filters import keep_positive
from salesmart.plans import gold
from salesmart.plans.feeds import ORDERS
from salesmart.sources.history import VersionHistory
from salesmart.sources.lake import Lake

LOAD = "_load"


class SalesHistory:
    """The lines of a sales fact in ``gold.<name>``, one per order and load that changed it."""

    def __init__(self, lake: Lake, name: str = "sales_lines"):
        self.lines = VersionHistory(lake, "gold", name, list(ORDERS.keys), [F.col(LOAD).desc()])

    def add(self, orders: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
            calendar: DataFrame) -> None:
        """Add the lines of changed orders, each given once in its chosen version, valid or not.

        Adding the same orders again gives the same fact.
        """
        last = self.lines.versions().agg(F.max(LOAD)).first()[0] if self.lines.exists() else None
        lines = gold.sales_lines(orders, customers, products, stores, calendar)
        self.lines.add(lines.withColumn(LOAD, F.lit((last or 0) + 1)))

    def fact(self) -> DataFrame:
        """The fact as it stands after the last load."""
        return gold.keyed_sales(keep_positive(self.lines.current(), ORDERS.filter_after)).select(*gold.FACT_COLUMNS)

    def drop(self) -> None:
        """Forget all lines."""
        self.lines.drop()
