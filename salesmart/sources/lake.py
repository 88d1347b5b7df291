"""The table lake: named tables at explicit folders, one database per layer.

``Lake.write`` replaces a table's data *and* schema at ``<root>/<layer>/<name>`` and
registers it as ``<layer>.<name>`` in the session catalog; ``Lake.read`` scans it by
name. ``Lake.publish`` creates the serving namespace if absent and (re)creates one view
per gold table; repeating it changes nothing.

Parquet is the default format. Overwriting an external Parquet table is not atomic:
a failed write can leave a table empty, which a rerun of the refresh repairs because
every table is rebuilt from its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import work_root

LAYERS = ("bronze", "silver", "gold")


class Lake:
    """Tables of a catalog under ``root``.

    ``catalog`` qualifies every table name (``main.bronze.customers``); without it the
    session's current catalog holds the tables. ``options`` go to the writer, such as
    ``overwriteSchema`` for formats that only replace a schema when asked to. Parquet is
    compressed with zstd: most of a fact row is keys in hex, which it halves and Spark's
    default codec cannot shorten.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 prefix: str = "", serve_db: str = "serve", catalog: str | None = None,
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.prefix = prefix
        self.serve_db = f"{prefix}{serve_db}"
        self.catalog = catalog
        self.options = ({"compression": "zstd"} if fmt == "parquet" else {}) | (options or {})

    @classmethod
    def in_work_root(cls, spark: SparkSession, name: str = "lake", **kw) -> "Lake":
        """A lake under the session's shared work folder."""
        return cls(spark, f"{work_root(spark)}/{name}", **kw)

    def database(self, layer: str) -> str:
        return f"{self.catalog}.{self.prefix}{layer}" if self.catalog else f"{self.prefix}{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _ensure_database(self, db: str, location: str) -> None:
        name = ".".join(f"`{part}`" for part in db.split("."))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's database if absent."""
        self._ensure_database(self.database(layer), f"{self.root}/_db/{layer}")

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace table ``layer.name`` (data and schema); return it read back."""
        self.ensure_layer(layer)
        (df.write.format(self.fmt).mode("overwrite").options(**self.options)
         .option("path", self.path(layer, name))
         .saveAsTable(self.table_name(layer, name)))
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, name))

    def publish(self, names: list[str], layer: str = "gold") -> list[str]:
        """Create the serving namespace if absent and one view per table."""
        self._ensure_database(self.serve_db, f"{self.root}/_db/serve")
        views = []
        for name in names:
            view = f"{self.serve_db}.{name}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS "
                f"SELECT * FROM {self.table_name(layer, name)}")
            views.append(view)
        return views

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.serve_db}.{name}")


def row_count(df: DataFrame, alias: str = "FactRows") -> DataFrame:
    """One row holding the count of ``df`` under ``alias``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; ordered by ``order_by`` when given, for a repeatable pick."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
