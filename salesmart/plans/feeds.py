"""Feed specifications of the four sales feeds and their cleaning.

A feed spec is data, not code: the declared raw schema, the business key, the version
column, per-column cleaning rules and the validity filters applied before and after
the latest version is chosen. Every builder takes a spec, so a new feed is a new spec.

Landed feeds can arrive as files (CSV, JSON; see ``sources``) or as Parquet tables
named ``<feed>_feed.parquet`` in one folder; ``load_feed`` reads the latter.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.text import lowered, titled, trimmed
from salesmart.functions.types import as_int, as_money, as_timestamp, line_amount
from salesmart.sources.files import root_path, strip_scheme

LINEAGE = "SourcePath"

# Names of the cleaning rules a spec may use.
RULES = {
    "trimmed": lambda c, strict: trimmed(c),
    "lowered": lambda c, strict: lowered(c),
    "titled": lambda c, strict: titled(c),
    "int": lambda c, strict: as_int(c, strict),
    "money": lambda c, strict: as_money(c, strict),
    "timestamp": lambda c, strict: as_timestamp(c, strict=strict),
}


@dataclass(frozen=True)
class FeedSpec:
    name: str
    table: str
    folder: str
    fmt: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    version: str | None
    rules: tuple[tuple[str, str], ...]
    filter_before: tuple[str, ...] = ()
    filter_after: tuple[str, ...] = ()
    amount: tuple[str, str, str] | None = None
    lineage_first: bool = True
    # Quoted values may hold line breaks. Such CSV files cannot be split, so each is
    # read by one task; feeds without them are split across tasks like any file.
    multiline: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])


_TYPES = {
    "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "int": T.IntegerType(),
}

CUSTOMERS = FeedSpec(
    name="customers", table="customer_feed", folder="customers", fmt="csv",
    columns=(("CustomerID", "bigint"), ("CustomerName", "string"), ("Email", "string"),
             ("City", "string"), ("State", "string"), ("SignupDate", "timestamp"),
             ("UpdatedDate", "timestamp")),
    keys=("CustomerID",), version="UpdatedDate",
    rules=(("CustomerName", "trimmed"), ("Email", "lowered"), ("City", "titled"),
           ("State", "titled"), ("SignupDate", "timestamp"), ("UpdatedDate", "timestamp")),
)

PRODUCTS = FeedSpec(
    name="products", table="product_feed", folder="products", fmt="json",
    columns=(("ProductID", "bigint"), ("ProductName", "string"), ("Category", "string"),
             ("SubCategory", "string"), ("Price", "double"), ("SupplierID", "bigint"),
             ("UpdatedDate", "string")),
    keys=("ProductID",), version="UpdatedDate",
    rules=(("ProductName", "trimmed"), ("Category", "titled"), ("SubCategory", "titled"),
           ("Price", "money"), ("UpdatedDate", "timestamp")),
    filter_before=("Price",),
)

STORES = FeedSpec(
    name="stores", table="store_feed", folder="stores", fmt="csv",
    columns=(("StoreID", "bigint"), ("StoreName", "string"), ("City", "string"),
             ("State", "string"), ("Region", "string")),
    keys=("StoreID",), version=None,
    rules=(("StoreName", "trimmed"), ("City", "titled"), ("State", "titled"),
           ("Region", "titled")),
    lineage_first=False,
    multiline=True,
)

ORDERS = FeedSpec(
    name="orders", table="order_feed", folder="orders", fmt="csv",
    columns=(("OrderID", "bigint"), ("CustomerID", "bigint"), ("ProductID", "bigint"),
             ("StoreID", "bigint"), ("OrderDate", "timestamp"), ("Quantity", "bigint"),
             ("UnitPrice", "double"), ("OrderStatus", "string"), ("UpdatedDate", "timestamp")),
    keys=("OrderID",), version="UpdatedDate",
    rules=(("Quantity", "int"), ("UnitPrice", "money"), ("OrderStatus", "titled"),
           ("OrderDate", "timestamp"), ("UpdatedDate", "timestamp")),
    filter_after=("Quantity", "UnitPrice"),
    amount=("OrderAmount", "Quantity", "UnitPrice"),
)

FEEDS = {f.name: f for f in (CUSTOMERS, PRODUCTS, STORES, ORDERS)}


def load_feed(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a landed feed stored as ``<feed_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{spec.table}.parquet")


def conform(df: DataFrame, spec: FeedSpec, strict: bool = True) -> DataFrame:
    """Apply the spec's cleaning rules in place; other columns pass through.

    The timestamp rule parses text and leaves columns that are already timestamps as
    they are.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {}
    for col, rule in spec.rules:
        if col not in types:
            continue
        if rule == "timestamp" and not isinstance(types[col], T.StringType):
            continue
        changes[col] = RULES[rule](F.col(col), strict)
    return df.withColumns(changes) if changes else df


def with_amount(df: DataFrame, spec: FeedSpec) -> DataFrame:
    if spec.amount is None:
        return df
    out, qty, price = spec.amount
    return df.withColumn(out, line_amount(qty, price))


def source_path_from_file(file_col: str, raw_root: str) -> F.Column:
    """Landed path relative to ``raw_root`` from the full URI of a file below it."""
    base = quote(root_path(raw_root), safe="/~!$&'()*+,;=:@")
    return F.substring(strip_scheme(F.col(file_col)), len(base) + 2, 1 << 30)
