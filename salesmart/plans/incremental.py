"""Incremental maintenance: merge a newly landed batch into existing tables so that
they equal a full rebuild.

Without a transactional table format, a table is kept as Parquet partitioned by a hash
bucket of its business key. A merge computes the new rows of the keys the batch
touches, writes only the buckets those keys fall in anew, and points the table's
partitions to them; every other bucket's files stay untouched.

To equal a rebuild, the merge state keeps what the published table forgets:

* orders keep the chosen version of every order, valid or not, so a late older version
  of an order whose newest version is invalid cannot bring it back;
* customers keep every version with its lineage path, so a same-instant conflict is
  settled by the full tie rule and a back-dated version splits the right interval.

Merging the same batch twice gives the same tables: the tie rule is total, so the
state already holding a batch's rows keeps the same winners.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.keys import surrogate_key
from salesmart.operators.filters import keep_positive
from salesmart.operators.versions import history, latest, tie_columns, tie_order
from salesmart.plans import gold
from salesmart.plans.feeds import CUSTOMERS, LINEAGE, ORDERS, PRODUCTS, STORES, conform, \
    load_feed, with_amount
from salesmart.plans.gold import DIM_CUSTOMER_COLUMNS
from salesmart.plans.sales_history import SalesHistory
from salesmart.plans.silver import chosen_versions, silver, silver_columns
from salesmart.session import materialize, use_utc, work_root
from salesmart.sources.files import arrow_fs
from salesmart.sources.lake import Lake

BUCKET = "_bucket"
BUCKETS_PROPERTY = "salesmart.buckets"


def bucket_of(*keys: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class BucketedTable:
    """A lake table partitioned by a hash bucket of its key, updated bucket by bucket.

    The bucket count is fixed when the table is created (default: the session's shuffle
    partitions) and stored as a table property, so later merges, in any session, hash
    keys the same way.
    """

    def __init__(self, lake: Lake, layer: str, name: str, keys: list[str],
                 buckets: int | None = None):
        self.lake, self.layer, self.name, self.keys = lake, layer, name, keys
        self._buckets = buckets
        work_root(lake.spark)

    @property
    def full_name(self) -> str:
        return self.lake.table_name(self.layer, self.name)

    @property
    def buckets(self) -> int:
        if self._buckets is None and self.lake.exists(self.layer, self.name):
            props = {r[0]: r[1] for r in
                     self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name}").collect()}
            if BUCKETS_PROPERTY in props:
                self._buckets = int(props[BUCKETS_PROPERTY])
        if self._buckets is None:
            self._buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._buckets

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def create(self, df: DataFrame) -> DataFrame:
        """Replace the whole table with ``df``."""
        buckets = self.buckets
        rows = df.withColumn(BUCKET, bucket_of(*self.keys, buckets=buckets))
        self.lake._ensure_database(self.lake.database(self.layer),
                                   f"{self.lake.root}/_db/{self.layer}")
        (rows.write.format(self.lake.fmt).mode("overwrite").options(**self.lake.options).partitionBy(BUCKET)
         .option("path", self.lake.path(self.layer, self.name))
         .saveAsTable(self.full_name))
        self.spark.sql(f"ALTER TABLE {self.full_name} SET TBLPROPERTIES "
                       f"('{BUCKETS_PROPERTY}' = '{buckets}')")
        return self.read()

    def read(self) -> DataFrame:
        return self.lake.read(self.layer, self.name)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Current rows whose key is in ``keys`` (NULL matches NULL)."""
        cur = self.read()
        k = keys.select(*self.keys).distinct()
        return cur.join(k, _null_safe(cur, k, self.keys), "left_semi")

    def replace_keys(self, keys: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Replace all rows of ``keys`` by ``new_rows``; rewrite only their buckets.

        ``new_rows`` holds no other keys. Old and new rows of a bucket meet in one shuffle
        and are written once, to a new folder that the table's partitions then point to, so
        the rows being replaced stay readable until the new ones are complete.
        """
        work_root(self.spark)
        cur = self.read()
        columns = [c for c in cur.columns if c != BUCKET]
        bucket = bucket_of(*self.keys, buckets=self.buckets).alias(BUCKET)
        touched = {r[0] for r in keys.select(bucket).distinct().collect()}
        if not touched:
            return cur
        old, key, new = range(3)
        typed = [F.col(c).cast(cur.schema[c].dataType).alias(c) for c in columns]
        rows = (cur.filter(F.col(BUCKET).isin(*touched)).select(*columns, BUCKET, F.lit(old).alias("_kind"))
                .unionByName(new_rows.select(*typed, bucket, F.lit(new).alias("_kind")))
                .unionByName(keys.select(*self.keys).distinct().select("*", bucket, F.lit(key).alias("_kind")),
                             allowMissingColumns=True))
        same_key = Window.partitionBy(BUCKET, *self.keys)
        kept = (rows.repartition(BUCKET).withColumn("_newest", F.max("_kind").over(same_key))
                .filter((F.col("_kind") == new) | (F.col("_newest") == old)).select(*columns, BUCKET))
        folder = f"{self.lake.root}/_buckets/{self.layer}/{self.name}-{uuid.uuid4().hex[:12]}"
        kept.write.format(self.lake.fmt).options(**self.lake.options).partitionBy(BUCKET).save(folder)
        self._point_to(folder, touched)
        return self.read()

    def _point_to(self, folder: str, touched: set[int]) -> None:
        """Let the partitions of the touched buckets read ``folder``; drop those without rows."""
        fs, base = arrow_fs(folder)
        names = [f.base_name for f in fs.get_file_info(FileSelector(base))]
        written = {int(n.split("=")[1]) for n in names if n.startswith(f"{BUCKET}=")}
        if written - touched:
            raise ValueError(f"new rows of {self.full_name} have keys that are not to be replaced")
        known = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()}
        for b in written & known:
            self.spark.sql(f"ALTER TABLE {self.full_name} PARTITION ({BUCKET} = {b}) "
                           f"SET LOCATION '{folder}/{BUCKET}={b}'")
        if added := written - known:
            parts = " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION '{folder}/{BUCKET}={b}'" for b in added)
            self.spark.sql(f"ALTER TABLE {self.full_name} ADD {parts}")
        if emptied := (touched & known) - written:
            gone = ", ".join(f"PARTITION ({BUCKET} = {b})" for b in emptied)
            self.spark.sql(f"ALTER TABLE {self.full_name} DROP IF EXISTS {gone}")
        self.spark.catalog.refreshTable(self.full_name)


def batch_filter(df: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    """Rows whose landed file name ends with one of ``suffixes``."""
    cond = reduce(lambda a, b: a | b, [F.col(LINEAGE).endswith(s) for s in suffixes])
    return df.filter(cond)


# --- orders ------------------------------------------------------------------------------

def merge_order_versions(state: BucketedTable, batch: DataFrame) -> DataFrame:
    """Merge raw order rows into the chosen-version state; return the keys touched."""
    cols = [*ORDERS.column_names, LINEAGE]
    incoming = chosen_versions(batch, ORDERS)
    keys = materialize(incoming.select(*ORDERS.keys).distinct(), "order-keys")
    order = tie_order(cols, list(ORDERS.keys), ORDERS.version, LINEAGE, True)
    merged = latest(state.rows_of(keys).select(*cols).unionByName(incoming.select(*cols)),
                    list(ORDERS.keys), order)
    state.replace_keys(keys, merged)
    return keys


def silver_from_state(state: DataFrame) -> DataFrame:
    valid = keep_positive(state, ORDERS.filter_after)
    return with_amount(valid, ORDERS).select(*silver_columns(ORDERS))


def orders_merge(spark: SparkSession, feed_dir: str, repeats: int = 1) -> DataFrame:
    """Silver orders of the first two batches, then the third merged in by OrderID
    (``repeats`` times; a repeated merge changes nothing)."""
    use_utc(spark)
    raw = load_feed(spark, feed_dir, ORDERS)
    lake = Lake.in_work_root(spark)
    state = BucketedTable(lake, "silver", "orders_state", list(ORDERS.keys))
    state.create(chosen_versions(batch_filter(raw, ("_001.csv", "_002.csv")), ORDERS))
    new = batch_filter(raw, ("_003.csv",))
    for _ in range(repeats):
        merge_order_versions(state, new)
    return silver_from_state(state.read())


# --- customers ---------------------------------------------------------------------------

def _customer_rows(raw: DataFrame) -> DataFrame:
    cols = [*CUSTOMERS.column_names, LINEAGE]
    return conform(raw.select(*cols), CUSTOMERS)


def _customer_history(rows: DataFrame) -> DataFrame:
    cols = [*CUSTOMERS.column_names, LINEAGE]
    tie = tie_columns(cols, list(CUSTOMERS.keys), None, LINEAGE, True)
    hist = history(rows, list(CUSTOMERS.keys), CUSTOMERS.version, tie)
    return hist.withColumn("CustomerKey", surrogate_key("CustomerID", "EffectiveStart"))


def merge_customer_versions(versions: BucketedTable, dim: BucketedTable,
                            batch: DataFrame) -> DataFrame:
    """Add raw customer rows to the version state and rebuild the history of every
    customer they touch; return the touched keys."""
    incoming = _customer_rows(batch)
    keys = materialize(incoming.select(*CUSTOMERS.keys).distinct(), "customer-keys")
    cols = [*CUSTOMERS.column_names, LINEAGE]
    all_rows = versions.rows_of(keys).select(*cols).unionByName(incoming).distinct()
    versions.replace_keys(keys, all_rows)
    rebuilt = _customer_history(versions.rows_of(keys).select(*cols))
    dim.replace_keys(keys, rebuilt.select(*DIM_CUSTOMER_COLUMNS))
    return keys


def _customer_tables(spark: SparkSession, prefix: str) -> tuple[BucketedTable, BucketedTable]:
    lake = Lake.in_work_root(spark)
    return (BucketedTable(lake, "gold", f"{prefix}customer_versions", list(CUSTOMERS.keys)),
            BucketedTable(lake, "gold", f"{prefix}dim_customer", list(CUSTOMERS.keys)))


def dim_customer_merge(spark: SparkSession, feed_dir: str, repeats: int = 1) -> DataFrame:
    """Type-2 customer dimension of the first two batches, then the third merged in
    (``repeats`` times; a repeated merge changes nothing)."""
    use_utc(spark)
    raw = load_feed(spark, feed_dir, CUSTOMERS)
    versions, dim = _customer_tables(spark, "merged_")
    first = _customer_rows(batch_filter(raw, ("_001.csv", "_002.csv")))
    versions.create(first)
    dim.create(_customer_history(first).select(*DIM_CUSTOMER_COLUMNS))
    new = batch_filter(raw, ("_003.csv",))
    for _ in range(repeats):
        merge_customer_versions(versions, dim, new)
    return dim.read().select(*DIM_CUSTOMER_COLUMNS)


# --- the fact ----------------------------------------------------------------------------

def fact_sales_upsert(spark: SparkSession, feed_dir: str, repeats: int = 1) -> DataFrame:
    """Sales fact of the first two batches, then refreshed for the third batch of
    orders and customer versions: only affected orders are recomputed (``repeats``
    times; a repeated update changes nothing)."""
    use_utc(spark)
    lake = Lake.in_work_root(spark)
    raw_orders = load_feed(spark, feed_dir, ORDERS)
    raw_customers = load_feed(spark, feed_dir, CUSTOMERS)
    products = gold.dim_product(silver(load_feed(spark, feed_dir, PRODUCTS), PRODUCTS))
    stores = gold.dim_store(silver(load_feed(spark, feed_dir, STORES), STORES))
    products = lake.write(products, "gold", "upsert_dim_product")
    stores = lake.write(stores, "gold", "upsert_dim_store")

    order_state = BucketedTable(lake, "silver", "upsert_orders_state", list(ORDERS.keys))
    versions, dim = _customer_tables(spark, "upsert_")
    fact = SalesHistory(lake, "upsert_sales_lines")
    fact.drop()

    first = ("_001.csv", "_002.csv")
    order_state.create(chosen_versions(batch_filter(raw_orders, first), ORDERS))
    cust_rows = _customer_rows(batch_filter(raw_customers, first))
    versions.create(cust_rows)
    dim.create(_customer_history(cust_rows).select(*DIM_CUSTOMER_COLUMNS))
    orders = silver_from_state(order_state.read())
    calendar = lake.write(gold.dim_date(orders), "gold", "upsert_dim_date")
    fact.add(order_state.read(), dim.read(), products, stores, calendar)

    for _ in range(repeats):
        order_keys = merge_order_versions(order_state, batch_filter(raw_orders, ("_003.csv",)))
        cust_keys = merge_customer_versions(versions, dim,
                                            batch_filter(raw_customers, ("_003.csv",)))
        orders = silver_from_state(order_state.read())
        calendar = lake.write(gold.dim_date(orders), "gold", "upsert_dim_date")
        # Affected orders: new chosen versions, and every order of a customer whose
        # history changed (found from the order state, which holds every order).
        state = order_state.read()
        by_customer = state.join(cust_keys, "CustomerID", "left_semi").select("OrderID")
        affected = materialize(order_keys.unionByName(by_customer).distinct(), "affected")
        cur = state.join(affected, _null_safe(state, affected, ["OrderID"]), "left_semi")
        fact.add(cur, dim.read(), products, stores, calendar)
    return fact.fact()
