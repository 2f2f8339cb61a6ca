"""The four clean tables built from the raw tables.

Sales, customers and tickets are cleaned row by row in one projection with
no shuffle. The address table keeps one current row per customer, which is a
partitioned top-1 window, then numbers the rows densely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import (
    clean_price,
    clean_region,
    clean_street,
    is_company_name,
    parse_dob,
    round_to_second,
)
from dealerlake.operators.relational import latest_per_key, with_dense_id
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import TableExistsError, Warehouse

CLEAN_TABLES = ("sales_clean", "customers_clean", "after_sales_clean", "customer_addresses_clean")


def clean_sales(sales_raw: DataFrame) -> DataFrame:
    """Every sale with its price made numeric; all rows and other columns unchanged."""
    return sales_raw.select(
        "vin",
        "customer_id",
        "model",
        "invoice_date",
        clean_price("price").alias("price"),
        "created_at",
    )


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    """Customers without companies, birth dates parsed and the id renamed ``customer_id``."""
    return customers_raw.where(~is_company_name("name")).select(
        F.col("id").alias("customer_id"),
        "name",
        parse_dob("dob").alias("dob"),
        "created_at",
    )


def clean_after_sales(after_sales_raw: DataFrame) -> DataFrame:
    """Every ticket with its number upper-cased (not trimmed); unknown vehicles kept."""
    return after_sales_raw.select(
        F.upper("service_ticket").alias("service_ticket"),
        "vin",
        "customer_id",
        "model",
        "service_date",
        "service_type",
        "created_at",
    )


def current_addresses(addresses_raw: DataFrame) -> DataFrame:
    """Each customer's newest address version, cleaned, without the dense id.

    The newest row wins on ``created_at`` at full precision; ties are broken by
    the row's feed id, then street, city and province, all descending. Rounding
    to the second happens after the choice.
    """
    latest = latest_per_key(
        addresses_raw.select("id", "customer_id", "address", "city", "province", "created_at"),
        ["customer_id"],
        [
            F.col("created_at").desc(),
            F.col("id").desc(),
            F.col("address").desc(),
            F.col("city").desc(),
            F.col("province").desc(),
        ],
    )
    return latest.select(
        "customer_id",
        clean_street("address").alias("address"),
        clean_region("city").alias("city"),
        clean_region("province").alias("province"),
        round_to_second("created_at").alias("created_at"),
    )


def clean_addresses(addresses_raw: DataFrame) -> DataFrame:
    """One standardised current address per customer, numbered 1 to n by customer id."""
    numbered = with_dense_id(current_addresses(addresses_raw), ["customer_id"], "id")
    return numbered.select("id", "customer_id", "address", "city", "province", "created_at")


def clean_all(raw: RawTables) -> dict[str, DataFrame]:
    """The plans of all four clean tables, keyed by table name."""
    return {
        "sales_clean": clean_sales(raw.sales),
        "customers_clean": clean_customers(raw.customers),
        "after_sales_clean": clean_after_sales(raw.after_sales),
        "customer_addresses_clean": clean_addresses(raw.addresses),
    }


def rebuild_clean_tables(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write all four clean tables as new tables; an existing target is an error.

    Returns one row per written table with the number of rows written.
    """
    for table in CLEAN_TABLES:
        if warehouse.exists(table):
            raise TableExistsError(f"clean table {warehouse.database}.{table} already exists")
    counts = []
    for table, plan in clean_all(raw).items():
        counts.append((table, warehouse.materialize(plan, table)))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


# Jobs over a folder of raw tables. Each writes its clean table to a new
# warehouse and returns the table as read back.


def _materialized(spark: SparkSession, folder: str, table: str, warehouse: Warehouse | None) -> DataFrame:
    warehouse = warehouse or Warehouse.fresh(spark, "clean")
    raw = RawTables(spark, folder)
    builders = {
        "sales_clean": lambda: clean_sales(raw.sales),
        "customers_clean": lambda: clean_customers(raw.customers),
        "after_sales_clean": lambda: clean_after_sales(raw.after_sales),
        "customer_addresses_clean": lambda: clean_addresses(raw.addresses),
    }
    plan = builders[table]()
    warehouse.materialize(plan, table)
    return warehouse.table(table)


def sales_clean_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the sales table and store it as ``sales_clean``."""
    return _materialized(spark, folder, "sales_clean", warehouse)


def customers_clean_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the customer table and store it as ``customers_clean``."""
    return _materialized(spark, folder, "customers_clean", warehouse)


def after_sales_clean_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the ticket table and store it as ``after_sales_clean``."""
    return _materialized(spark, folder, "after_sales_clean", warehouse)


def customer_addresses_clean_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Keep each customer's current clean address and store it as ``customer_addresses_clean``."""
    return _materialized(spark, folder, "customer_addresses_clean", warehouse)


def warehouse_clean_rebuild_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build all four clean tables in one run, as the cleaning script does."""
    warehouse = warehouse or Warehouse.fresh(spark, "clean")
    return rebuild_clean_tables(spark, RawTables(spark, folder), warehouse)


# Reference SQL (DuckDB, raw tables as views under their names) stating what
# each clean table holds. Tests compare the Spark plans with these.

SALES_CLEAN_SQL = r"""
SELECT vin, customer_id, model, invoice_date,
       CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS price,
       created_at
FROM (SELECT *, regexp_replace(replace(replace(price, '.', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
      FROM sales_raw)
"""

CUSTOMERS_CLEAN_SQL = r"""
SELECT id AS customer_id, name,
       CASE WHEN dob LIKE '____-__-__' THEN CASE WHEN year(TRY_STRPTIME(dob, '%Y-%m-%d')) >= 1 THEN CAST(TRY_STRPTIME(dob, '%Y-%m-%d') AS DATE) END
            WHEN dob LIKE '____/__/__' THEN CASE WHEN year(TRY_STRPTIME(dob, '%Y/%m/%d')) >= 1 THEN CAST(TRY_STRPTIME(dob, '%Y/%m/%d') AS DATE) END
            WHEN dob LIKE '__/__/____' THEN CASE WHEN year(TRY_STRPTIME(dob, '%d/%m/%Y')) >= 1 THEN CAST(TRY_STRPTIME(dob, '%d/%m/%Y') AS DATE) END
       END AS dob,
       created_at
FROM customers_raw
WHERE NOT starts_with(lower(name), 'pt')
"""

AFTER_SALES_CLEAN_SQL = r"""
SELECT upper(service_ticket) AS service_ticket, vin, customer_id, model, service_date, service_type, created_at
FROM after_sales_raw
"""

CURRENT_ADDRESSES_SQL = r"""
SELECT customer_id,
       'Jl. ' || upper(left(s, 1)) || substr(s, 2) AS address,
       upper(trim(city)) AS city,
       upper(trim(province)) AS province,
       date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_at
FROM (
    SELECT customer_id, city, province, created_at,
           trim(replace(replace(replace(replace(lower(address), 'astra tower ', ''), 'jalan ', ''), 'jl.', ''), 'jl ', '')) AS s
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY created_at DESC, id DESC, address DESC, city DESC, province DESC) AS rn
        FROM customer_addresses_raw
    ) WHERE rn = 1
)
"""

CUSTOMER_ADDRESSES_CLEAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS id, customer_id, address, city, province, created_at
FROM ({CURRENT_ADDRESSES_SQL})
"""

WAREHOUSE_CLEAN_REBUILD_SQL = f"""
SELECT 'sales_clean' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({SALES_CLEAN_SQL})
UNION ALL SELECT 'customers_clean', count(*) FROM ({CUSTOMERS_CLEAN_SQL})
UNION ALL SELECT 'after_sales_clean', count(*) FROM ({AFTER_SALES_CLEAN_SQL})
UNION ALL SELECT 'customer_addresses_clean', count(*) FROM ({CURRENT_ADDRESSES_SQL})
"""
