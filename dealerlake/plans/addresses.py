"""Address history views: versions as validity intervals (SCD type 2), change counts,
customers per region and sales by the buyer's current province.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import clean_region, clean_street
from dealerlake.functions.labels import month_label
from dealerlake.plans.marts import CURRENT_ADDRESSES_SQL, SALES_CLEAN_SQL, clean_sales, current_addresses
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse


def _place(row: Column) -> Column:
    """The (address, city, province) part of an ordered address row."""
    return F.struct(row["address"], row["city"], row["province"])


def _rows_and_days(addresses_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each customer's distinct cleaned address rows, and one summary row per customer and day; both tell where versions start.

    Rows are ordered per customer by created_at, then cleaned address, city
    and province. The scan is split so that no customer's history has to be
    ordered by one task:

    1. identical cleaned rows at the same instant are combined (repeated
       loads resend whole files);
    2. runs are found inside (customer, calendar day) window partitions;
    3. each day's first and last version meet across days through a chain of
       one summary row per customer and day, which is bounded by the calendar.

    The rows are shuffled once, by customer and day, for all of these steps.
    """
    cleaned = addresses_raw.select(
        "customer_id",
        "created_at",
        clean_street("address").alias("address"),
        clean_region("city").alias("city"),
        clean_region("province").alias("province"),
        F.to_date("created_at").alias("_day"),
    ).repartition("customer_id", "_day")
    instants = cleaned.groupBy("customer_id", "_day", "created_at", "address", "city", "province").agg(
        F.count(F.lit(1)).alias("n")
    )
    here = F.struct(F.col("address"), F.col("city"), F.col("province"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("created_at", "address", "city", "province")
    local = instants.withColumn("_first_in_day", F.row_number().over(in_day) == 1).withColumn(
        "_changes", ~F.lag(here).over(in_day).eqNullSafe(here)
    )
    ordered = F.struct("created_at", "address", "city", "province")
    days = local.groupBy("customer_id", "_day").agg(
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
        F.sum(F.when(F.col("_changes") & ~F.col("_first_in_day"), 1).otherwise(0)).alias("_inner_starts"),
    )
    chain = Window.partitionBy("customer_id").orderBy("_day")
    previous_last = F.lag("_last").over(chain)
    day_opens_version = previous_last.isNull() | ~_place(previous_last).eqNullSafe(_place(F.col("_first")))
    days = days.withColumn("_opens", day_opens_version.cast("int")).withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner_starts")).over(chain.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return local, days


def _numbered_rows(addresses_raw: DataFrame) -> DataFrame:
    """Each customer's distinct cleaned address rows with the ``_version`` they belong to; ``_start`` is 1 on its first.

    Version numbers are the day's offset (a running count of run starts over
    earlier days) plus the running count inside the day.
    """
    local, days = _rows_and_days(addresses_raw)
    in_day = Window.partitionBy("customer_id", "_day").orderBy("created_at", "address", "city", "province")
    start_here = F.when(F.col("_first_in_day"), F.col("_opens") == 1).otherwise(F.col("_changes"))
    return (
        local.join(days.select("customer_id", "_day", "_opens", "_offset"), ["customer_id", "_day"])
        .withColumn("_start", start_here.cast("int"))
        .withColumn("_version", F.col("_offset") + F.sum("_start").over(in_day))
    )


def version_starts(addresses_raw: DataFrame) -> DataFrame:
    """The first row of each address version: ``customer_id, address, city, province, valid_from``.

    A version starts where the address changes within a day, or with a day whose first address is not the last one
    of the day before. Rows without a customer or an instant start none.
    """
    rows, days = _rows_and_days(addresses_raw)
    within_days = rows.where("_changes AND NOT _first_in_day").select("customer_id", "address", "city", "province", "created_at")
    with_days = days.where("_opens = 1").select("customer_id", "_first.address", "_first.city", "_first.province", "_first.created_at")
    starts = within_days.unionByName(with_days).withColumnRenamed("created_at", "valid_from")
    return starts.where("customer_id IS NOT NULL AND valid_from IS NOT NULL")


def address_versions(addresses_raw: DataFrame) -> DataFrame:
    """Runs of consecutive identical cleaned addresses per customer, one row per version.

    A version's end is the next version's start, found by an equi-join on
    (customer, version number) rather than a window over all versions.
    """
    versions = _numbered_rows(addresses_raw).groupBy("customer_id", "_version", "address", "city", "province").agg(
        F.min("created_at").alias("valid_from"), F.sum("n").alias("n_rows")
    )
    following = versions.select(
        "customer_id", (F.col("_version") - 1).alias("_version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, ["customer_id", "_version"], "left").select(
        "customer_id",
        "address",
        "city",
        "province",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "n_rows",
    )


def address_history_scd2(addresses_raw: DataFrame) -> DataFrame:
    """Each customer's address history as validity intervals."""
    return address_versions(addresses_raw)


def address_change_counts(addresses_raw: DataFrame) -> DataFrame:
    """Per customer: rows, distinct cleaned addresses, first and last seen, and number of versions."""
    basics = addresses_raw.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(clean_street("address")).alias("n_distinct_addresses"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    versions = address_versions(addresses_raw).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_versions"))
    return basics.join(versions, "customer_id")


def current_customers_by_region(addresses_raw: DataFrame) -> DataFrame:
    """Number of customers whose current address is in each province and city."""
    return (
        current_addresses(addresses_raw)
        .groupBy("province", "city")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("province", "city")
    )


def sales_by_province(sales_clean: DataFrame, addresses_raw: DataFrame) -> DataFrame:
    """Monthly sales volume and revenue by the buyer's current province.

    Sales are first summed per (month, buyer), so the join sees one row per
    buyer and month however many vehicles a fleet buyer takes.
    """
    per_buyer = sales_clean.groupBy(month_label("invoice_date").alias("periode"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total")
    )
    provinces = current_addresses(addresses_raw).select("customer_id", "province")
    joined = per_buyer.join(provinces, "customer_id", "left")
    return (
        joined.groupBy("periode", "province")
        .agg(F.sum("n").alias("n_sales"), F.sum("total").alias("total"))
        .orderBy("periode", F.asc_nulls_first("province"))
    )


# Jobs over a folder of raw tables.


def address_history_scd2_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the address history and store it as the ``customer_address_history`` table."""
    warehouse = warehouse or Warehouse.fresh(spark, "history")
    warehouse.materialize(address_history_scd2(RawTables(spark, folder).addresses), "customer_address_history")
    return warehouse.table("customer_address_history")


def address_change_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: rows, distinct cleaned addresses, first and last seen, and number of versions. Reads the raw tables of ``folder``."""
    return address_change_counts(RawTables(spark, folder).addresses)


def current_customers_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of customers whose current address is in each province and city. Reads the raw tables of ``folder``."""
    return current_customers_by_region(RawTables(spark, folder).addresses)


def sales_by_province_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales volume and revenue by the buyer's current province. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return sales_by_province(clean_sales(raw.sales), raw.addresses)


# Reference SQL (DuckDB, raw tables as views under their names).

_CLEANED_HISTORY_SQL = """
SELECT customer_id, created_at,
       'Jl. ' || upper(left(s, 1)) || substr(s, 2) AS address, upper(trim(city)) AS city, upper(trim(province)) AS province
FROM (SELECT *, trim(replace(replace(replace(replace(lower(address), 'astra tower ', ''), 'jalan ', ''), 'jl.', ''), 'jl ', ''))
                AS s FROM customer_addresses_raw)
"""

ADDRESS_HISTORY_SCD2_SQL = f"""
WITH r AS ({_CLEANED_HISTORY_SQL}),
     f AS (SELECT *, CASE WHEN row_number() OVER w = 1
                            OR (lag(address) OVER w, lag(city) OVER w, lag(province) OVER w)
                               IS DISTINCT FROM (address, city, province) THEN 1 ELSE 0 END AS st
           FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, address, city, province)),
     g AS (SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY created_at, address, city, province
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver FROM f),
     v AS (SELECT customer_id, ver, any_value(address) AS address, any_value(city) AS city,
                  any_value(province) AS province, min(created_at) AS valid_from, count(*) AS n_rows
           FROM g GROUP BY customer_id, ver)
SELECT customer_id, address, city, province, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY ver) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY ver) IS NULL AS is_current, n_rows
FROM v
"""

ADDRESS_CHANGE_COUNTS_SQL = f"""
WITH r AS ({_CLEANED_HISTORY_SQL}),
     versions AS (SELECT customer_id, count(*) AS n_versions FROM ({ADDRESS_HISTORY_SCD2_SQL}) GROUP BY customer_id)
SELECT customer_id, count(*) AS n_rows, count(DISTINCT address) AS n_distinct_addresses,
       min(created_at) AS first_seen, max(created_at) AS last_seen, any_value(n_versions) AS n_versions
FROM r JOIN versions USING (customer_id) GROUP BY customer_id
"""

CURRENT_CUSTOMERS_BY_REGION_SQL = f"""
SELECT province, city, count(*) AS n_customers FROM ({CURRENT_ADDRESSES_SQL}) GROUP BY province, city
"""

SALES_BY_PROVINCE_SQL = f"""
SELECT strftime(s.invoice_date, '%Y-%m') AS periode, a.province, count(*) AS n_sales, CAST(sum(s.price) AS BIGINT) AS total
FROM ({SALES_CLEAN_SQL}) s LEFT JOIN ({CURRENT_ADDRESSES_SQL}) a USING (customer_id)
GROUP BY ALL
"""
