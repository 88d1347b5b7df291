"""Reference SQL, in DuckDB's dialect, for the core tables.

Each constant is a chain of common table expressions over the raw feed tables
(``customer_feed``, ``product_feed``, ``store_feed``, ``order_feed``) that states what a
table holds without any of the engine's execution strategy. Tests run these on DuckDB
over the same Parquet tables and compare with the Spark jobs. Queries append a final
``SELECT`` to the chain.
"""


def initcap(expr: str) -> str:
    """Title-case as the cleaning rules define it: lower-case, then upper-case the
    first character of every space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower(trim({expr}, ' ')), ' '), "
            f"lambda w: concat(upper(w[1]), w[2:])), ' ')")


def utc_text(expr: str) -> str:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return f"strftime(make_timestamp(epoch_us({expr})), '%Y-%m-%d %H:%M:%S')"


def utc_day(expr: str) -> str:
    """The UTC calendar day of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({expr})) AS DATE)"


def money(expr: str) -> str:
    """Half-up cents from the shortest decimal text of a double."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(12,2))"


def desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


ORDERS_CLEAN = f"""
orders_clean AS (
  SELECT OrderID, CustomerID, ProductID, StoreID, OrderDate,
         CAST(Quantity AS INTEGER) AS Quantity, {money('UnitPrice')} AS UnitPrice,
         {initcap('OrderStatus')} AS OrderStatus, UpdatedDate, SourcePath
  FROM order_feed),
orders_chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY
      {desc(['UpdatedDate', 'SourcePath', 'CustomerID', 'ProductID', 'StoreID', 'OrderDate',
             'Quantity', 'UnitPrice', 'OrderStatus'])}) AS rn
    FROM orders_clean) WHERE rn = 1),
silver_orders AS (
  SELECT *, CAST(Quantity * UnitPrice AS DECIMAL(23,2)) AS OrderAmount
  FROM orders_chosen WHERE Quantity > 0 AND UnitPrice > 0)"""

CUSTOMERS_CLEAN = f"""
customers_clean AS (
  SELECT CustomerID, trim(CustomerName, ' ') AS CustomerName,
         lower(trim(Email, ' ')) AS Email, {initcap('City')} AS City,
         {initcap('State')} AS State, SignupDate, UpdatedDate, SourcePath
  FROM customer_feed),
silver_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY
      {desc(['UpdatedDate', 'SourcePath', 'CustomerName', 'Email', 'City', 'State',
             'SignupDate'])}) AS rn
    FROM customers_clean) WHERE rn = 1),
customer_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID, UpdatedDate ORDER BY
      {desc(['SourcePath', 'CustomerName', 'Email', 'City', 'State', 'SignupDate'])}) AS rn
    FROM customers_clean) WHERE rn = 1),
dim_customer AS (
  SELECT sha256(concat_ws('||', CAST(CustomerID AS VARCHAR), {utc_text('UpdatedDate')}))
           AS CustomerKey,
         CustomerID, CustomerName, Email, City, State, SignupDate,
         UpdatedDate AS EffectiveStart,
         lead(UpdatedDate) OVER (PARTITION BY CustomerID
                                 ORDER BY UpdatedDate ASC NULLS FIRST) AS EffectiveEnd
  FROM customer_versions),
gold_dim_customer AS (
  SELECT *, EffectiveEnd IS NULL AS IsCurrent FROM dim_customer)"""

PRODUCTS_CLEAN = f"""
products_clean AS (
  SELECT ProductID, trim(ProductName, ' ') AS ProductName, {initcap('Category')} AS Category,
         {initcap('SubCategory')} AS SubCategory, {money('Price')} AS Price, SupplierID,
         CAST(strptime(UpdatedDate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           AT TIME ZONE 'UTC' AS UpdatedDate,
         SourcePath
  FROM product_feed),
silver_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY
      {desc(['UpdatedDate', 'SourcePath', 'ProductName', 'Category', 'SubCategory', 'Price',
             'SupplierID'])}) AS rn
    FROM products_clean WHERE Price > 0) WHERE rn = 1),
gold_dim_product AS (
  SELECT sha256(CAST(ProductID AS VARCHAR)) AS ProductKey, ProductID, ProductName, Category,
         SubCategory, Price, SupplierID, UpdatedDate
  FROM silver_products)"""

STORES_CLEAN = f"""
stores_clean AS (
  SELECT StoreID, trim(StoreName, ' ') AS StoreName, {initcap('City')} AS City,
         {initcap('State')} AS State, {initcap('Region')} AS Region, SourcePath
  FROM store_feed),
silver_stores AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY StoreID ORDER BY
      {desc(['StoreName', 'City', 'State', 'Region', 'SourcePath'])}) AS rn
    FROM stores_clean) WHERE rn = 1),
gold_dim_store AS (
  SELECT sha256(CAST(StoreID AS VARCHAR)) AS StoreKey, StoreID, StoreName, City, State, Region
  FROM silver_stores)"""

DIM_DATE = f"""
order_days AS (
  SELECT min({utc_day('OrderDate')}) AS lo, max({utc_day('OrderDate')}) AS hi
  FROM silver_orders),
days AS (
  SELECT CAST(d AS DATE) AS FullDate
  FROM order_days, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                   INTERVAL 1 DAY) AS g(d)
  WHERE lo IS NOT NULL),
gold_dim_date AS (
  SELECT CAST(strftime(FullDate, '%Y%m%d') AS INTEGER) AS DateKey, FullDate,
         CAST(year(FullDate) AS INTEGER) AS Year, CAST(quarter(FullDate) AS INTEGER) AS Quarter,
         CAST(month(FullDate) AS INTEGER) AS Month, monthname(FullDate) AS MonthName,
         CAST(week(FullDate) AS INTEGER) AS Week, CAST(day(FullDate) AS INTEGER) AS Day,
         dayname(FullDate) AS DayName
  FROM days)"""

FACT_SALES = f"""
gold_fact_sales AS (
  SELECT sha256(concat_ws('||', CAST(o.OrderID AS VARCHAR), CAST(o.ProductID AS VARCHAR)))
           AS SalesKey,
         o.OrderID, c.CustomerKey, p.ProductKey, s.StoreKey, d.DateKey, o.Quantity,
         o.UnitPrice, CAST(o.Quantity * o.UnitPrice AS DECIMAL(23,2)) AS SalesAmount,
         o.OrderStatus
  FROM silver_orders o
  LEFT JOIN gold_dim_customer c
    ON c.CustomerID = o.CustomerID AND c.EffectiveStart <= o.OrderDate
   AND (c.EffectiveEnd IS NULL OR o.OrderDate < c.EffectiveEnd)
  LEFT JOIN gold_dim_product p ON p.ProductID = o.ProductID
  LEFT JOIN gold_dim_store s ON s.StoreID = o.StoreID
  LEFT JOIN gold_dim_date d ON d.FullDate = {utc_day('o.OrderDate')})"""

ALL_CORE = ",".join([ORDERS_CLEAN, CUSTOMERS_CLEAN, PRODUCTS_CLEAN, STORES_CLEAN, DIM_DATE,
                     FACT_SALES])


def with_core(select: str) -> str:
    """A full query: every core table as a common table expression, then ``select``."""
    return f"WITH {ALL_CORE}\n{select}"
