"""Data-quality reports over the raw tables.

Each report finds one kind of dirt the cleaning step hides or stumbles on:
unparseable prices and birth dates, repeated loads, tickets that merge once
upper-cased, references to unknown customers or vehicles, and per-column
profiles of every raw table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.functions.cleaning import clean_price, dob_outcome, is_company_name, model_key
from dealerlake.operators.relational import join_splitting_hot_keys
from dealerlake.schemas import RAW_SCHEMAS
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse


def price_parse_quarantine(sales_raw: DataFrame) -> DataFrame:
    """Sales rows whose price text cannot become a number, raw text kept for correction."""
    return sales_raw.where(clean_price("price").isNull()).select("vin", "customer_id", "invoice_date", "price")


def dob_parse_audit(customers_raw: DataFrame) -> DataFrame:
    """Kept customer rows counted by what cleaning makes of their birth-date text."""
    kept = customers_raw.where(~is_company_name("name"))
    return (
        kept.groupBy(dob_outcome("dob").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("outcome")
    )


def address_duplicate_loads(addresses_raw: DataFrame) -> DataFrame:
    """Per calendar date of ``created_at``: rows, distinct rows and extra copies, where copies exist."""
    copies = addresses_raw.groupBy(*addresses_raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_day = copies.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return (
        per_day.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
        .where(F.col("n_extra") > 0)
        .orderBy("created_date")
    )


def ticket_case_collisions(after_sales_raw: DataFrame) -> DataFrame:
    """Ticket numbers that several raw spellings share once upper-cased.

    Most numbers have one spelling. They are left out before rows are counted, so counting distinct
    spellings and vehicles, which holds each row twice, takes memory only for what is reported.
    """
    tickets = after_sales_raw.select(F.upper("service_ticket").alias("ticket"), "service_ticket", "vin")
    ends = tickets.groupBy("ticket").agg(F.min("service_ticket").alias("first"), F.max("service_ticket").alias("last"))
    respelled = ends.where(F.col("first") != F.col("last")).select("ticket")
    spellings = join_splitting_hot_keys(tickets, respelled, ["ticket"], "left_semi").groupBy("ticket", "service_ticket", "vin").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = spellings.groupBy("ticket").agg(
        F.count_distinct("service_ticket").alias("n_spellings"),
        F.sum("n").alias("n_rows"),
        F.count_distinct("vin").alias("n_vins"),
    )
    return out.where(F.col("n_spellings") >= 2)


def unsold_vin_tickets(after_sales_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Tickets for vehicles that never appear in the sales table (exact VIN text)."""
    sold = sales_raw.select("vin")
    return after_sales_raw.join(sold, "vin", "left_anti").select(
        F.upper("service_ticket").alias("service_ticket"), "vin", "customer_id", "service_date"
    )


def unknown_customer_references(
    customers_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame, addresses_raw: DataFrame
) -> DataFrame:
    """Customer ids used by sales, tickets or addresses that the customer table does not hold."""
    used = [
        df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name))
        for name, df in (
            ("sales_raw", sales_raw),
            ("after_sales_raw", after_sales_raw),
            ("customer_addresses_raw", addresses_raw),
        )
    ]
    references = reduce(DataFrame.unionByName, used)
    known = customers_raw.select(F.col("id").alias("customer_id"))
    return references.join(known, "customer_id", "left_anti").select("table_name", "customer_id", "n_rows")


def vin_sold_more_than_once(sales_raw: DataFrame) -> DataFrame:
    """Vehicles with at least two distinct sale records."""
    out = (
        sales_raw.distinct()
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
    )
    return out.where(F.col("n_sales") >= 2)


def ticket_buyer_mismatch(after_sales_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Tickets of sold vehicles whose customer is none of the vehicle's recorded buyers."""
    buyers = sales_raw.select("vin", "customer_id").distinct()
    n_buyers = buyers.groupBy("vin").agg(F.count(F.lit(1)).alias("n_buyers"))
    tickets = after_sales_raw.distinct()
    strangers = tickets.join(buyers, ["vin", "customer_id"], "left_anti")
    return strangers.join(n_buyers, "vin").select(
        F.upper("service_ticket").alias("service_ticket"), "vin", "customer_id", "service_date", "n_buyers"
    )


def model_spelling_variants(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Every raw spelling of each model, with its row counts in sales and in tickets."""
    sales = sales_raw.groupBy(F.col("model").alias("spelling")).agg(F.count(F.lit(1)).alias("n_sales"))
    tickets = after_sales_raw.groupBy(F.col("model").alias("spelling")).agg(F.count(F.lit(1)).alias("n_tickets"))
    both = sales.join(tickets, "spelling", "full")
    return both.select(
        model_key("spelling").alias("model_key"),
        "spelling",
        F.coalesce("n_sales", F.lit(0).cast("long")).alias("n_sales"),
        F.coalesce("n_tickets", F.lit(0).cast("long")).alias("n_tickets"),
    ).orderBy("model_key", "spelling")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, blank texts and exact distinct values; plus the table's repeated rows.

    Columns are stacked into (column number, value) pairs and counted per distinct
    pair with map-side combining, so the shuffle carries one row per distinct
    value and partition, not one per cell. The table's repeated-row count is
    a separate aggregation over all columns, attached as a scalar subquery.
    """
    text_cols = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(i).alias("_pos"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)])
    stacked = df.select(F.inline(cells))
    per_value = stacked.groupBy("_pos", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("_pos").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0).cast("long")).alias("n_null"),
        F.coalesce(
            F.sum(F.when(F.col("_pos").isin(text_cols) & (F.trim("value") == ""), F.col("n"))), F.lit(0).cast("long")
        ).alias("n_blank"),
        F.count("value").alias("n_distinct"),
    )
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    repeated = copies.select(F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0).cast("long"))).scalar()
    listed = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "_pos int, column_name string")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_rows", "n_null", "n_blank", "n_distinct")]
    return listed.join(per_column, "_pos", "left").select(  # an empty table has columns too
        F.lit(table_name).alias("table_name"), "column_name", *counts, repeated.alias("n_repeated_rows"), "_pos"
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every given table, as a data-quality scorecard."""
    profiles = reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])
    return profiles.orderBy("table_name", "_pos").drop("_pos")


# Jobs over a folder of raw tables.


def price_parse_quarantine_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """List unparseable prices and store them in the ``sales_price_quarantine`` table."""
    warehouse = warehouse or Warehouse.fresh(spark, "quality")
    warehouse.materialize(price_parse_quarantine(RawTables(spark, folder).sales), "sales_price_quarantine")
    return warehouse.table("sales_price_quarantine")


def dob_parse_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kept customer rows counted by what cleaning makes of their birth-date text. Reads the raw tables of ``folder``."""
    return dob_parse_audit(RawTables(spark, folder).customers)


def address_duplicate_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar date of ``created_at``: rows, distinct rows and extra copies, where copies exist. Reads the raw tables of ``folder``."""
    return address_duplicate_loads(RawTables(spark, folder).addresses)


def ticket_case_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket numbers that several raw spellings share once upper-cased. Reads the raw tables of ``folder``."""
    return ticket_case_collisions(RawTables(spark, folder).after_sales)


def unsold_vin_tickets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets for vehicles that never appear in the sales table (exact VIN text). Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return unsold_vin_tickets(raw.after_sales, raw.sales)


def unknown_customer_references_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids used by sales, tickets or addresses that the customer table does not hold. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return unknown_customer_references(raw.customers, raw.sales, raw.after_sales, raw.addresses)


def vin_sold_more_than_once_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles with at least two distinct sale records. Reads the raw tables of ``folder``."""
    return vin_sold_more_than_once(RawTables(spark, folder).sales)


def ticket_buyer_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets of sold vehicles whose customer is none of the vehicle's recorded buyers. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return ticket_buyer_mismatch(raw.after_sales, raw.sales)


def model_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of each model, with its row counts in sales and in tickets. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return model_spelling_variants(raw.sales, raw.after_sales)


def raw_table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of every given table, as a data-quality scorecard. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return raw_table_profile(
        {
            "customers_raw": raw.customers,
            "sales_raw": raw.sales,
            "after_sales_raw": raw.after_sales,
            "customer_addresses_raw": raw.addresses,
            "address_feed": raw.address_feed,
        }
    )


# Reference SQL (DuckDB, raw tables as views under their names).

CLEAN_PRICE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '.', ''), ',', ''), '^\\s+|\\s+$', '', 'g'), "
    "'-?[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(price, '.', ''), ',', ''), '^\\s+|\\s+$', '', 'g') "
    "AS BIGINT) END"
)

PRICE_PARSE_QUARANTINE_SQL = f"""
SELECT vin, customer_id, invoice_date, price FROM sales_raw WHERE ({CLEAN_PRICE_SQL}) IS NULL
"""

DOB_PARSE_AUDIT_SQL = r"""
SELECT outcome, count(*) AS n_rows FROM (
  SELECT CASE WHEN dob IS NULL THEN 'null_input'
              WHEN NOT (dob LIKE '____-__-__' OR dob LIKE '____/__/__' OR dob LIKE '__/__/____') THEN 'unknown_shape'
              WHEN d IS NULL THEN 'impossible'
              WHEN d = DATE '1900-01-01' THEN 'placeholder'
              ELSE 'parsed' END AS outcome
  FROM (SELECT dob,
               CASE WHEN dob LIKE '____-__-__' THEN CASE WHEN year(TRY_STRPTIME(dob, '%Y-%m-%d')) >= 1 THEN CAST(TRY_STRPTIME(dob, '%Y-%m-%d') AS DATE) END
                    WHEN dob LIKE '____/__/__' THEN CASE WHEN year(TRY_STRPTIME(dob, '%Y/%m/%d')) >= 1 THEN CAST(TRY_STRPTIME(dob, '%Y/%m/%d') AS DATE) END
                    WHEN dob LIKE '__/__/____' THEN CASE WHEN year(TRY_STRPTIME(dob, '%d/%m/%Y')) >= 1 THEN CAST(TRY_STRPTIME(dob, '%d/%m/%Y') AS DATE) END END AS d
        FROM customers_raw WHERE NOT starts_with(lower(name), 'pt')))
GROUP BY outcome
"""

ADDRESS_DUPLICATE_LOADS_SQL = """
SELECT created_date, sum(copies) AS n_rows, count(*) AS n_distinct, sum(copies) - count(*) AS n_extra
FROM (SELECT CAST(created_at AS DATE) AS created_date, count(*) AS copies
      FROM customer_addresses_raw GROUP BY id, customer_id, address, city, province, created_at)
GROUP BY created_date HAVING sum(copies) > count(*)
"""

TICKET_CASE_COLLISIONS_SQL = """
SELECT upper(service_ticket) AS ticket, count(DISTINCT service_ticket) AS n_spellings, count(*) AS n_rows,
       count(DISTINCT vin) AS n_vins
FROM after_sales_raw GROUP BY 1 HAVING count(DISTINCT service_ticket) >= 2
"""

UNSOLD_VIN_TICKETS_SQL = """
SELECT upper(service_ticket) AS service_ticket, vin, customer_id, service_date
FROM after_sales_raw a WHERE NOT EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin = a.vin)
"""

UNKNOWN_CUSTOMER_REFERENCES_SQL = """
SELECT table_name, customer_id, count(*) AS n_rows FROM (
  SELECT 'sales_raw' AS table_name, customer_id FROM sales_raw
  UNION ALL SELECT 'after_sales_raw', customer_id FROM after_sales_raw
  UNION ALL SELECT 'customer_addresses_raw', customer_id FROM customer_addresses_raw) u
WHERE NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.id = u.customer_id)
GROUP BY ALL
"""

VIN_SOLD_MORE_THAN_ONCE_SQL = """
SELECT vin, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM (SELECT DISTINCT * FROM sales_raw) GROUP BY vin HAVING count(*) >= 2
"""

TICKET_BUYER_MISMATCH_SQL = """
WITH buyers AS (SELECT DISTINCT vin, customer_id FROM sales_raw),
     n AS (SELECT vin, count(*) AS n_buyers FROM buyers GROUP BY vin)
SELECT upper(t.service_ticket) AS service_ticket, t.vin, t.customer_id, t.service_date, n.n_buyers
FROM (SELECT DISTINCT * FROM after_sales_raw) t JOIN n ON t.vin = n.vin
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.vin = t.vin AND b.customer_id = t.customer_id)
"""

MODEL_SPELLING_VARIANTS_SQL = """
SELECT upper(strip_accents(trim(spelling))) AS model_key, spelling,
       CAST(coalesce(n_sales, 0) AS BIGINT) AS n_sales, CAST(coalesce(n_tickets, 0) AS BIGINT) AS n_tickets
FROM (SELECT model AS spelling, count(*) AS n_sales FROM sales_raw GROUP BY 1) s
FULL JOIN (SELECT model AS spelling, count(*) AS n_tickets FROM after_sales_raw GROUP BY 1) t USING (spelling)
"""


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    repeated = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    parts = []
    for name, is_text in columns:
        blank = f"sum(CASE WHEN trim({name}) = '' THEN 1 ELSE 0 END)" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({name}) AS n_null, CAST(coalesce({blank}, 0) AS BIGINT) AS n_blank, "
            f"count(DISTINCT {name}) AS n_distinct, CAST({repeated} AS BIGINT) AS n_repeated_rows FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _profiled_columns() -> dict[str, list[tuple[str, bool]]]:
    tables = {name: [(f.name, isinstance(f.dataType, T.StringType)) for f in schema.fields] for name, schema in RAW_SCHEMAS.items()}
    tables["address_feed"] = [("file_name", True), ("id", False), ("customer_id", False)] + [
        (c, True) for c in ("address", "city", "province", "created_at")
    ]
    return tables


RAW_TABLE_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(t, cols) for t, cols in _profiled_columns().items())
