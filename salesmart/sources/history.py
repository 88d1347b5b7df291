"""A stored history of row versions that loads add to and compaction shrinks.

A load appends files with its own rows and leaves all earlier files as they are. Readers
settle which version of a key holds, so a load that comes twice, or late, changes nothing.
Now and then ``compact`` keeps one version per key: the one that still outranks whatever
may arrive. It writes a new table and lets the catalog drop the old one with its files. If a
run stops between those steps, the next access finishes the swap.

The tables are managed by the catalog, which owns their folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from salesmart.operators.versions import latest
from salesmart.sources.lake import Lake


class VersionHistory:
    """Versions of rows by ``keys``; of one key, the first under ``order`` holds."""

    def __init__(self, lake: Lake, layer: str, name: str, keys: list[str], order: list[Column]):
        self.lake, self.layer, self.keys, self.order = lake, layer, keys, order
        self.spark = lake.spark
        self.table, self._next = lake.table_name(layer, name), lake.table_name(layer, f"{name}_compacted")

    def _settle(self) -> bool:
        """Finish an interrupted compaction; whether the history exists."""
        exists = self.spark.catalog.tableExists
        if exists(self._next):
            if exists(self.table):  # the new table may be incomplete
                self.spark.sql(f"DROP TABLE {self._next}")
            else:
                self.spark.sql(f"ALTER TABLE {self._next} RENAME TO {self.table}")
        return exists(self.table)

    def exists(self) -> bool:
        """Whether any load has come yet."""
        return self._settle()

    def add(self, versions: DataFrame) -> None:
        """Append versions; the first load creates the history."""
        self._settle()
        self.lake.ensure_layer(self.layer)
        versions.write.format(self.lake.fmt).options(**self.lake.options).mode("append").saveAsTable(self.table)
        # A stream writes from a session of its own; this one may know only the earlier files.
        self.spark.catalog.refreshTable(self.table)

    def versions(self) -> DataFrame:
        """Every stored version, repeats included."""
        self._settle()
        return self.spark.table(self.table)

    def current(self) -> DataFrame:
        """The version of each key that holds now."""
        return latest(self.versions(), self.keys, self.order)

    def compact(self) -> None:
        """Keep only the current version of each key."""
        if not self._settle():
            return
        self.current().write.format(self.lake.fmt).options(**self.lake.options).saveAsTable(self._next)
        self.spark.sql(f"DROP TABLE {self.table}")
        self._settle()

    def drop(self) -> None:
        """Forget the whole history."""
        if self._settle():
            self.spark.sql(f"DROP TABLE {self.table}")
