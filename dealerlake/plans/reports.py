"""Sales and service reports over the clean tables.

The two daily reports look at one day (the run date minus one). Their
all-days forms compute every run date in a single pass, grouped by day, so a
report history is one job rather than one job per day.

The service report joins tickets to customers and to current addresses on
``customer_id``. One fleet customer can hold a large share of all tickets, so
tickets are first counted per (day, vehicle, customer), and then join once
with names and addresses together, a join in which Spark can split the hot
customer's vehicle-days over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import model_key, normalize_service_type
from dealerlake.functions.labels import month_label, price_class, service_priority, year_label
from dealerlake.operators.grouping import insensitive_group_sum, merge_spellings
from dealerlake.operators.relational import day_before, join_splitting_hot_keys, top_n_with_ties
from dealerlake.plans.marts import (
    AFTER_SALES_CLEAN_SQL,
    CURRENT_ADDRESSES_SQL,
    CUSTOMERS_CLEAN_SQL,
    SALES_CLEAN_SQL,
    clean_after_sales,
    clean_customers,
    clean_sales,
    current_addresses,
)
from dealerlake.sources.tables import RawTables

DEFAULT_RUN_DATE = dt.date(2025, 11, 16)


def sales_report(sales_clean: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Previous day's revenue by month label, price class and model.

    The class comes from each row's own price; models that differ only in
    letter case or accents form one group.
    """
    day = sales_clean.where(F.col("invoice_date") == day_before(run_date))
    rows = day.select(
        month_label("invoice_date").alias("periode"),
        price_class("price").alias("class"),
        "model",
        "price",
    )
    out = insensitive_group_sum(rows, ["periode", "class"], ["model"], {"total": F.sum("price")})
    return out.orderBy("periode", F.asc_nulls_first("class"), "model")


def sales_report_all_days(sales_clean: DataFrame) -> DataFrame:
    """The daily sales report for every run date at once, tagged with its run date."""
    rows = sales_clean.select(
        F.date_add("invoice_date", 1).alias("run_date"),
        month_label("invoice_date").alias("periode"),
        price_class("price").alias("class"),
        "model",
        "price",
    )
    out = insensitive_group_sum(rows, ["run_date", "periode", "class"], ["model"], {"total": F.sum("price")})
    return out.orderBy("run_date", "periode", F.asc_nulls_first("class"), "model")


def _service_counts(
    tickets: DataFrame, customers_clean: DataFrame, addresses: DataFrame, day_cols: list, few_customers: bool = False
) -> DataFrame:
    """Ticket counts per (day columns, vin, customer name, address) with insensitive grouping.

    ``few_customers``: the tickets name a small part of all customers, so the others are left out before the joins.
    """
    per_vehicle = tickets.groupBy(*day_cols, "vin", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    names = customers_clean.select("customer_id", F.col("name").alias("customer_name"))
    streets = addresses.select("customer_id", "address")
    if few_customers:
        wanted = tickets.select("customer_id").distinct()
        names, streets = (t.join(wanted, "customer_id", "left_semi") for t in (names, streets))
    people = names.join(streets, "customer_id", "full")
    joined = join_splitting_hot_keys(per_vehicle, people, ["customer_id"], "left").withColumnRenamed("n", "count_service")
    return merge_spellings(joined, day_cols, ["vin", "customer_name", "address"], ["count_service"])


def service_priority_report(
    after_sales_clean: DataFrame,
    customers_clean: DataFrame,
    addresses_clean: DataFrame,
    run_date=DEFAULT_RUN_DATE,
) -> DataFrame:
    """Previous day's ticket count and priority per vehicle, with customer name and current address.

    A ticket matches every customer row with its id (a repeated customer row
    counts it twice) and, separately, the customer's current address.
    """
    day = after_sales_clean.where(F.col("service_date") == day_before(run_date)).select(
        year_label("service_date").alias("periode"), "vin", "customer_id"
    )
    counts = _service_counts(day, customers_clean, addresses_clean, ["periode"], few_customers=True)
    return counts.withColumn("priority", service_priority("count_service")).orderBy(
        "periode", F.desc("count_service"), "vin", "customer_name", "address"
    )


def service_report_all_days(
    after_sales_clean: DataFrame, customers_clean: DataFrame, addresses_clean: DataFrame
) -> DataFrame:
    """The daily service report for every run date at once, tagged with its run date."""
    rows = after_sales_clean.select(
        F.date_add("service_date", 1).alias("run_date"),
        year_label("service_date").alias("periode"),
        "vin",
        "customer_id",
    )
    counts = _service_counts(rows, customers_clean, addresses_clean, ["run_date", "periode"])
    return counts.withColumn("priority", service_priority("count_service")).orderBy(
        "run_date", "periode", F.desc("count_service"), "vin", "customer_name", "address"
    )


def monthly_sales_by_class(sales_clean: DataFrame) -> DataFrame:
    """Whole-month revenue and volume by price class and normalised model."""
    return (
        sales_clean.groupBy(
            month_label("invoice_date").alias("periode"),
            price_class("price").alias("class"),
            model_key("model").alias("model_key"),
        )
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("total"))
        .orderBy("periode", F.asc_nulls_first("class"), "model_key")
    )


def price_class_distribution(sales_clean: DataFrame) -> DataFrame:
    """Monthly count, revenue and average price per price class, unclassified included."""
    agg = sales_clean.groupBy(
        month_label("invoice_date").alias("periode"), price_class("price").alias("class")
    ).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count("price").alias("n_priced"),
        F.sum("price").alias("total"),
    )
    return agg.withColumn(
        "avg_price", F.when(F.col("n_priced") > 0, F.col("total").cast("double") / F.col("n_priced"))
    ).orderBy("periode", F.asc_nulls_first("class"))


def sales_rollup_by_period(sales_clean: DataFrame) -> DataFrame:
    """Totals by (year, month, class) with month, year and grand subtotals.

    One ``rollup`` computes all four levels in one aggregation; the grouping id
    tells a subtotal's null from a null price class.
    """
    rows = sales_clean.select(
        F.year("invoice_date").alias("year"),
        F.month("invoice_date").alias("month"),
        price_class("price").alias("class"),
        "price",
    )
    agg = rows.rollup("year", "month", "class").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(F.col("price").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total"),
    )
    level = (
        F.when(F.col("_gid") == 0, "class")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return agg.select(
        level.alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "class",
        "n_sales",
        "total",
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.asc_nulls_last("level"), "class")


def daily_sales_trend(sales_clean: DataFrame) -> DataFrame:
    """Daily sales count and revenue, with revenue over the seven calendar days ending each day.

    Each day's revenue is sent to itself and the six following days, then
    summed per receiving day; days without sales simply send nothing. This
    keeps the work spread over tasks instead of one global ordered window.
    """
    daily = sales_clean.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.coalesce(F.sum("price"), F.lit(0).cast("long")).alias("revenue"),
    )
    spread = daily.select("invoice_date", "revenue", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k")).select(
        F.date_add("invoice_date", F.col("k")).alias("invoice_date"), "revenue"
    )
    trailing = spread.groupBy("invoice_date").agg(F.sum("revenue").alias("revenue_7d"))
    return daily.join(trailing, "invoice_date").orderBy("invoice_date")


def top_models_per_month(sales_clean: DataFrame, n: int = 3) -> DataFrame:
    """The best-selling models by revenue in each month, ties kept."""
    revenue = (
        sales_clean.groupBy(month_label("invoice_date").alias("periode"), model_key("model").alias("model_key"))
        .agg(F.sum("price").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_n_with_ties(revenue, ["periode"], [F.col("revenue").desc()], n)
    return ranked.select("periode", "model_key", "revenue", F.col("rank").cast("int")).orderBy(
        "periode", "rank", "model_key"
    )


def top_serviced_vehicles(after_sales_raw: DataFrame, n: int = 10) -> DataFrame:
    """The most serviced vehicles of each year, exact repeated tickets counted once, ties kept."""
    per_vehicle = (
        after_sales_raw.distinct()
        .groupBy(F.year("service_date").alias("year"), "vin")
        .agg(F.count(F.lit(1)).alias("n_tickets"), F.count_distinct("customer_id").alias("n_customers"))
    )
    ranked = top_n_with_ties(per_vehicle, ["year"], [F.col("n_tickets").desc()], n)
    return ranked.select(
        F.col("year").cast("int"), "vin", "n_tickets", F.col("rank").cast("int"), "n_customers"
    ).orderBy("year", "rank", "vin")


def service_type_mix(after_sales_raw: DataFrame) -> DataFrame:
    """Monthly ticket counts and shares by normalised service type."""
    counts = after_sales_raw.groupBy(
        month_label("service_date").alias("periode"),
        normalize_service_type("service_type").alias("service_type"),
    ).agg(F.count(F.lit(1)).alias("n_tickets"))
    month_total = F.sum("n_tickets").over(Window.partitionBy("periode"))
    return counts.withColumn("share", F.col("n_tickets") / month_total).orderBy("periode", "service_type")


def yearly_service_counts(after_sales_clean: DataFrame) -> DataFrame:
    """Per vehicle and year: tickets, distinct tickets, service days, first and last service, busiest day."""
    per_day = after_sales_clean.groupBy(
        F.year("service_date").alias("year"), "vin", "service_date"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_year = per_day.groupBy("year", "vin").agg(
        F.sum("n").alias("n_tickets"),
        F.count(F.lit(1)).alias("n_service_days"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.max("n").alias("max_tickets_per_day"),
    )
    distinct_tickets = (
        after_sales_clean.select(F.year("service_date").alias("year"), "vin", "service_ticket")
        .distinct()
        .groupBy("year", "vin")
        .agg(F.count(F.lit(1)).alias("n_distinct_tickets"))
    )
    out = per_year.join(distinct_tickets, ["year", "vin"])
    return out.select(
        F.col("year").cast("int"),
        "vin",
        "n_tickets",
        "n_distinct_tickets",
        "n_service_days",
        "first_service_date",
        "last_service_date",
        "max_tickets_per_day",
    )


def daily_kpis(sales_clean: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """One row per calendar day with sales or tickets: sales, revenue, tickets, serviced vehicles, first-time buyers.

    Revenue sums clean prices (nulls ignored, 0 when none); a first-time
    buyer is a customer whose earliest invoice falls on that day. Each input
    is reduced to one row per day before the days are joined.
    """
    sales = sales_clean.groupBy(F.col("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.coalesce(F.sum("price"), F.lit(0).cast("long")).alias("revenue")
    )
    first_buys = (
        sales_clean.groupBy("customer_id")
        .agg(F.min("invoice_date").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_first_time_buyers"))
    )
    service = after_sales_raw.groupBy(F.col("service_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tickets"), F.count_distinct("vin").alias("n_serviced_vins")
    )
    days = sales.join(service, "day", "full").join(first_buys, "day", "left")
    zero = F.lit(0).cast("long")
    return days.select(
        "day",
        F.coalesce("n_sales", zero).alias("n_sales"),
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("n_tickets", zero).alias("n_tickets"),
        F.coalesce("n_serviced_vins", zero).alias("n_serviced_vins"),
        F.coalesce("n_first_time_buyers", zero).alias("n_first_time_buyers"),
    ).orderBy("day")


# Jobs over a folder of raw tables.


def daily_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales and service indicators from the raw tables."""
    raw = RawTables(spark, folder)
    return daily_kpis(clean_sales(raw.sales), raw.after_sales)


def sales_report_job(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The daily sales report from the raw sales table."""
    return sales_report(clean_sales(RawTables(spark, folder).sales), run_date)


def sales_report_all_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales report history for every run date."""
    return sales_report_all_days(clean_sales(RawTables(spark, folder).sales))


def service_priority_report_job(spark: SparkSession, folder: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The daily service priority report from the raw tables.

    Only the day's customers matter, so the address history is semi-joined to
    them before the per-customer window; the window then ranks a day's worth
    of customers instead of the whole history.
    """
    raw = RawTables(spark, folder)
    tickets = clean_after_sales(raw.after_sales)
    day_customers = tickets.where(F.col("service_date") == day_before(run_date)).select("customer_id")
    addresses = current_addresses(raw.addresses.join(day_customers, "customer_id", "left_semi"))
    customers = clean_customers(raw.customers.join(day_customers.withColumnRenamed("customer_id", "id"), "id", "left_semi"))
    return service_priority_report(tickets, customers, addresses, run_date)


def service_report_all_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """The service report history for every run date."""
    raw = RawTables(spark, folder)
    return service_report_all_days(
        clean_after_sales(raw.after_sales), clean_customers(raw.customers), current_addresses(raw.addresses)
    )


def monthly_sales_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-month revenue and volume by price class and normalised model. Reads the raw tables of ``folder``."""
    return monthly_sales_by_class(clean_sales(RawTables(spark, folder).sales))


def price_class_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count, revenue and average price per price class, unclassified included. Reads the raw tables of ``folder``."""
    return price_class_distribution(clean_sales(RawTables(spark, folder).sales))


def sales_rollup_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals by (year, month, class) with month, year and grand subtotals. Reads the raw tables of ``folder``."""
    return sales_rollup_by_period(clean_sales(RawTables(spark, folder).sales))


def daily_sales_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales count and revenue, with revenue over the seven calendar days ending each day. Reads the raw tables of ``folder``."""
    return daily_sales_trend(clean_sales(RawTables(spark, folder).sales))


def top_models_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling models by revenue in each month, ties kept. Reads the raw tables of ``folder``."""
    return top_models_per_month(clean_sales(RawTables(spark, folder).sales))


def top_serviced_vehicles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most serviced vehicles of each year, exact repeated tickets counted once, ties kept. Reads the raw tables of ``folder``."""
    return top_serviced_vehicles(RawTables(spark, folder).after_sales)


def service_type_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ticket counts and shares by normalised service type. Reads the raw tables of ``folder``."""
    return service_type_mix(RawTables(spark, folder).after_sales)


def yearly_service_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and year: tickets, distinct tickets, service days, first and last service, busiest day. Reads the raw tables of ``folder``."""
    return yearly_service_counts(clean_after_sales(RawTables(spark, folder).after_sales))


# Reference SQL (DuckDB, raw tables as views under their names).

PRICE_CLASS_SQL = """CASE WHEN price BETWEEN 100000000 AND 250000000 THEN 'LOW'
            WHEN price BETWEEN 250000001 AND 400000000 THEN 'MEDIUM'
            WHEN price > 400000000 THEN 'HIGH' END"""

MODEL_KEY_SQL = "upper(strip_accents(trim(model)))"

SALES_REPORT_SQL = f"""
SELECT periode, class, min(model) AS model, CAST(sum(price) AS BIGINT) AS total
FROM (SELECT strftime(invoice_date, '%Y-%m') AS periode, {PRICE_CLASS_SQL} AS class, model, price
      FROM ({SALES_CLEAN_SQL}) WHERE invoice_date = DATE '2025-11-15')
GROUP BY periode, class, upper(strip_accents(model))
ORDER BY periode, class NULLS FIRST, model
"""

SALES_REPORT_ALL_DAYS_SQL = f"""
SELECT run_date, periode, class, min(model) AS model, CAST(sum(price) AS BIGINT) AS total
FROM (SELECT CAST(invoice_date + INTERVAL 1 DAY AS DATE) AS run_date, strftime(invoice_date, '%Y-%m') AS periode,
             {PRICE_CLASS_SQL} AS class, model, price
      FROM ({SALES_CLEAN_SQL}))
GROUP BY run_date, periode, class, upper(strip_accents(model))
"""

_SERVICE_JOINED_SQL = f"""
SELECT CAST(t.service_date + INTERVAL 1 DAY AS DATE) AS run_date, strftime(t.service_date, '%Y') AS periode,
       t.service_date, t.vin, c.name AS customer_name, a.address
FROM ({AFTER_SALES_CLEAN_SQL}) t
LEFT JOIN ({CUSTOMERS_CLEAN_SQL}) c ON t.customer_id = c.customer_id
LEFT JOIN ({CURRENT_ADDRESSES_SQL}) a ON t.customer_id = a.customer_id
"""

SERVICE_PRIORITY_REPORT_SQL = f"""
SELECT periode, min(vin) AS vin, min(customer_name) AS customer_name, min(address) AS address,
       count(*) AS count_service,
       CASE WHEN count(*) > 10 THEN 'HIGH' WHEN count(*) >= 5 THEN 'MED' ELSE 'LOW' END AS priority
FROM ({_SERVICE_JOINED_SQL}) WHERE service_date = DATE '2025-11-15'
GROUP BY periode, upper(strip_accents(vin)), upper(strip_accents(customer_name)), upper(strip_accents(address))
ORDER BY periode, count_service DESC
"""

SERVICE_REPORT_ALL_DAYS_SQL = f"""
SELECT run_date, periode, min(vin) AS vin, min(customer_name) AS customer_name, min(address) AS address,
       count(*) AS count_service,
       CASE WHEN count(*) > 10 THEN 'HIGH' WHEN count(*) >= 5 THEN 'MED' ELSE 'LOW' END AS priority
FROM ({_SERVICE_JOINED_SQL})
GROUP BY run_date, periode, upper(strip_accents(vin)), upper(strip_accents(customer_name)), upper(strip_accents(address))
"""

MONTHLY_SALES_BY_CLASS_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS periode, {PRICE_CLASS_SQL} AS class, {MODEL_KEY_SQL} AS model_key,
       count(*) AS n_sales, CAST(sum(price) AS BIGINT) AS total
FROM ({SALES_CLEAN_SQL}) GROUP BY ALL
"""

PRICE_CLASS_DISTRIBUTION_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS periode, {PRICE_CLASS_SQL} AS class,
       count(*) AS n_sales, count(price) AS n_priced, CAST(sum(price) AS BIGINT) AS total,
       CASE WHEN count(price) > 0 THEN sum(price) / count(price) END AS avg_price
FROM ({SALES_CLEAN_SQL}) GROUP BY ALL
"""

SALES_ROLLUP_BY_PERIOD_SQL = f"""
SELECT CASE grouping(y, m, class) WHEN 0 THEN 'class' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, class, count(*) AS n_sales,
       CAST(sum(price) AS DECIMAL(38,0)) AS total
FROM (SELECT year(invoice_date) AS y, month(invoice_date) AS m, {PRICE_CLASS_SQL} AS class, price
      FROM ({SALES_CLEAN_SQL}))
GROUP BY ROLLUP (y, m, class)
"""

DAILY_SALES_TREND_SQL = f"""
WITH d AS (SELECT invoice_date, count(*) AS n_sales, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
           FROM ({SALES_CLEAN_SQL}) GROUP BY invoice_date)
SELECT a.invoice_date, a.n_sales, a.revenue, CAST(sum(b.revenue) AS BIGINT) AS revenue_7d
FROM d a JOIN d b ON b.invoice_date BETWEEN a.invoice_date - INTERVAL 6 DAY AND a.invoice_date
GROUP BY a.invoice_date, a.n_sales, a.revenue
"""

TOP_MODELS_PER_MONTH_SQL = f"""
SELECT periode, model_key, revenue, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY periode ORDER BY revenue DESC) AS rank FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS periode, {MODEL_KEY_SQL} AS model_key,
           CAST(sum(price) AS BIGINT) AS revenue
    FROM ({SALES_CLEAN_SQL}) GROUP BY ALL HAVING sum(price) IS NOT NULL))
WHERE rank <= 3
"""

TOP_SERVICED_VEHICLES_SQL = """
SELECT CAST(year AS INTEGER) AS year, vin, n_tickets, CAST(rank AS INTEGER) AS rank, n_customers FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY n_tickets DESC) AS rank FROM (
    SELECT year(service_date) AS year, vin, count(*) AS n_tickets, count(DISTINCT customer_id) AS n_customers
    FROM (SELECT DISTINCT * FROM after_sales_raw) GROUP BY ALL))
WHERE rank <= 10
"""

SERVICE_TYPE_MIX_SQL = """
SELECT periode, service_type, n_tickets, n_tickets / sum(n_tickets) OVER (PARTITION BY periode) AS share FROM (
  SELECT strftime(service_date, '%Y-%m') AS periode, upper(trim(service_type)) AS service_type, count(*) AS n_tickets
  FROM after_sales_raw GROUP BY ALL)
"""

YEARLY_SERVICE_COUNTS_SQL = f"""
WITH t AS ({AFTER_SALES_CLEAN_SQL}),
     per_day AS (SELECT year(service_date) AS year, vin, service_date, count(*) AS n FROM t GROUP BY ALL)
SELECT CAST(p.year AS INTEGER) AS year, p.vin, sum(n) AS n_tickets,
       (SELECT count(DISTINCT service_ticket) FROM t WHERE year(t.service_date) = p.year AND t.vin = p.vin) AS n_distinct_tickets,
       count(*) AS n_service_days, min(service_date) AS first_service_date, max(service_date) AS last_service_date,
       max(n) AS max_tickets_per_day
FROM per_day p GROUP BY p.year, p.vin
"""

DAILY_KPIS_SQL = f"""
WITH s AS ({SALES_CLEAN_SQL}),
     sd AS (SELECT invoice_date AS day, count(*) AS n_sales, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
            FROM s GROUP BY 1),
     fb AS (SELECT day, count(*) AS n_first_time_buyers
            FROM (SELECT customer_id, min(invoice_date) AS day FROM s GROUP BY customer_id) GROUP BY day),
     t AS (SELECT service_date AS day, count(*) AS n_tickets, count(DISTINCT vin) AS n_serviced_vins
           FROM after_sales_raw GROUP BY 1)
SELECT day, CAST(coalesce(n_sales, 0) AS BIGINT) AS n_sales, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(n_tickets, 0) AS BIGINT) AS n_tickets, CAST(coalesce(n_serviced_vins, 0) AS BIGINT) AS n_serviced_vins,
       CAST(coalesce(n_first_time_buyers, 0) AS BIGINT) AS n_first_time_buyers
FROM sd FULL JOIN t USING (day) LEFT JOIN fb USING (day)
"""
