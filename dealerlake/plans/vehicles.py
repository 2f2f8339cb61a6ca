"""Vehicle-level views: 360 summaries, first service after sale, service episodes and intervals,
comeback rates, service rates per model and purchase-cohort retention.

Per-vehicle windows run over distinct service days, never over raw tickets:
a vehicle has at most one row per calendar day, so even a fleet vehicle's
window partition stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import clean_price, model_key, normalize_service_type
from dealerlake.functions.labels import month_label
from dealerlake.operators.relational import latest_per_key
from dealerlake.sources.tables import RawTables


def _zero():
    """A 64-bit zero, for counts of groups that have no rows."""
    return F.lit(0).cast("long")


def _visit_days(after_sales_raw: DataFrame) -> DataFrame:
    """Distinct (vin, service_date) with the number of ticket rows on that day."""
    return after_sales_raw.groupBy("vin", "service_date").agg(F.count(F.lit(1)).alias("n_tickets"))


def vehicle_360(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """One row per vehicle seen in sales or tickets: model, sale, buyer, price and service summary.

    Exact repeated rows count once. Sold vehicles take buyer, price and model
    from their latest sale; unsold ones from their latest ticket.
    """
    sales = sales_raw.distinct().select(
        "vin", "customer_id", "invoice_date", clean_price("price").alias("price"), model_key("model").alias("mk")
    )
    sold = sales.groupBy("vin").agg(
        F.max(F.struct("invoice_date", "customer_id", "price", "mk")).alias("last_sale"),
        F.min("invoice_date").alias("first_invoice_date"),
    )
    tickets = after_sales_raw.distinct().select(
        "vin",
        "customer_id",
        "service_date",
        model_key("model").alias("mk"),
        normalize_service_type("service_type").alias("service_type"),
    )
    serviced = tickets.groupBy("vin").agg(
        F.max(F.struct("service_date", "customer_id", "mk")).alias("last_ticket"),
        F.count(F.lit(1)).alias("n_tickets"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.count_distinct("service_type").alias("n_service_types"),
    )
    both = sold.join(serviced, "vin", "full")
    is_sold = F.col("last_sale").isNotNull()
    return both.select(
        "vin",
        is_sold.alias("sold"),
        F.when(is_sold, F.col("last_sale.mk")).otherwise(F.col("last_ticket.mk")).alias("model_key"),
        F.when(is_sold, F.col("last_sale.customer_id")).otherwise(F.col("last_ticket.customer_id")).alias("buyer_id"),
        F.col("last_sale.price").alias("price"),
        "first_invoice_date",
        F.coalesce("n_tickets", _zero()).alias("n_tickets"),
        "first_service_date",
        "last_service_date",
        F.coalesce("n_service_types", _zero()).alias("n_service_types"),
    )


def first_service_after_sale(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Days from each sold vehicle's first sale to its first service on or after that day."""
    sale = sales_raw.groupBy("vin").agg(F.min("invoice_date").alias("sale_date"))
    visits = _visit_days(after_sales_raw)
    joined = sale.join(visits, "vin", "left")
    after = F.col("service_date") >= F.col("sale_date")
    out = joined.groupBy("vin", "sale_date").agg(
        F.min(F.when(after, F.col("service_date"))).alias("first_service_date"),
        F.coalesce(F.sum(F.when(~after, F.col("n_tickets"))), _zero()).alias("n_tickets_before_sale"),
    )
    return out.select(
        "vin",
        "sale_date",
        "first_service_date",
        F.datediff("first_service_date", "sale_date").alias("days_to_first_service"),
        "n_tickets_before_sale",
    )


def service_episodes(after_sales_raw: DataFrame, gap_days: int = 3) -> DataFrame:
    """Each vehicle's service days grouped into episodes no more than ``gap_days`` apart."""
    days = _visit_days(after_sales_raw)
    w = Window.partitionBy("vin").orderBy("service_date")
    starts = F.when(
        F.lag("service_date").over(w).isNull()
        | (F.datediff("service_date", F.lag("service_date").over(w)) > gap_days),
        1,
    ).otherwise(0)
    numbered = days.withColumn("_start", starts).withColumn("_episode", F.sum("_start").over(w))
    return (
        numbered.groupBy("vin", "_episode")
        .agg(
            F.min("service_date").alias("episode_start"),
            F.max("service_date").alias("episode_end"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("n_tickets").alias("n_tickets"),
        )
        .drop("_episode")
    )


def service_comeback_rate(after_sales_raw: DataFrame, within_days: int = 30) -> DataFrame:
    """Monthly share of visits followed by the same vehicle's next visit within ``within_days``."""
    visits = after_sales_raw.select("vin", "service_date").distinct()
    w = Window.partitionBy("vin").orderBy("service_date")
    gap = F.datediff(F.lead("service_date").over(w), F.col("service_date"))
    flagged = visits.withColumn("_comeback", F.when(gap.between(1, within_days), 1).otherwise(0))
    out = flagged.groupBy(month_label("service_date").alias("periode")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.sum("_comeback").cast("long").alias("n_comebacks")
    )
    return out.withColumn("rate", F.col("n_comebacks") / F.col("n_visits")).orderBy("periode")


def model_service_rate(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Service tickets per sold vehicle for each normalised model."""
    sold = sales_raw.select("vin", model_key("model").alias("model_key")).distinct()
    per_vin = after_sales_raw.distinct().groupBy("vin").agg(F.count(F.lit(1)).alias("n"))
    joined = sold.join(per_vin, "vin", "left")
    out = joined.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.coalesce(F.sum("n"), _zero()).alias("n_tickets")
    )
    return out.withColumn("tickets_per_vehicle", F.col("n_tickets") / F.col("n_vehicles")).orderBy("model_key")


def _month_index(col) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def purchase_cohort_service_retention(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """For vehicles grouped by month of first sale, the share serviced in each later month."""
    first_sale = sales_raw.groupBy("vin").agg(F.min("invoice_date").alias("first_sale"))
    cohorts = first_sale.select("vin", month_label("first_sale").alias("cohort"), _month_index("first_sale").alias("c"))
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_cohort"))
    active = after_sales_raw.select("vin", _month_index("service_date").alias("s")).distinct()
    joined = cohorts.join(active, "vin").withColumn("months_since", (F.col("s") - F.col("c")).cast("int"))
    counts = (
        joined.where(F.col("months_since") >= 0)
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    return (
        counts.join(cohort_sizes, "cohort")
        .select(
            "cohort",
            "months_since",
            "n_cohort",
            "n_active",
            (F.col("n_active") / F.col("n_cohort")).alias("rate"),
        )
        .orderBy("cohort", "months_since")
    )


def service_interval_stats(after_sales_raw: DataFrame) -> DataFrame:
    """Days between consecutive service days per vehicle, summarised per model of its latest ticket.

    The lower median is found exactly without collecting a group: intervals
    are counted per (model, length), and a running count over the lengths
    picks the first length whose running count reaches half the group.
    """
    keyed = after_sales_raw.select("vin", "service_date", model_key("model").alias("model_key")).distinct()
    latest = latest_per_key(keyed, ["vin"], [F.col("service_date").desc(), F.col("model_key").asc()]).select(
        "vin", "model_key"
    )
    days = after_sales_raw.select("vin", "service_date").distinct()
    w = Window.partitionBy("vin").orderBy("service_date")
    intervals = days.select(
        "vin", F.datediff("service_date", F.lag("service_date").over(w)).alias("days")
    ).where(F.col("days").isNotNull())
    counted = intervals.join(latest, "vin").groupBy("model_key", "days").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("model_key").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("model_key")
    ranked = counted.withColumn("_cum", F.sum("n").over(running)).withColumn("_total", F.sum("n").over(whole))
    half = F.ceil(F.col("_total") / F.lit(2))
    return (
        ranked.groupBy("model_key")
        .agg(
            F.sum("n").alias("n_intervals"),
            (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("mean_days"),
            F.min("days").cast("int").alias("min_days"),
            F.max("days").cast("int").alias("max_days"),
            F.min(F.when(F.col("_cum") >= half, F.col("days"))).cast("int").alias("median_days"),
        )
        .orderBy("model_key")
    )


def vehicle_ownership_history(sales_raw: DataFrame) -> DataFrame:
    """Each vehicle's chain of buyers as validity intervals.

    Exact repeated sales rows count once. A vehicle's sales are ordered by
    invoice date (then recording time, then buyer); consecutive sales to the
    same buyer form one ownership. One row per ownership: its sequence number,
    buyer, first invoice date, the next owner's first invoice date (null for
    the current owner) and the number of invoices in it. Windows run per
    vehicle, and a vehicle has only a handful of sales.
    """
    sales = sales_raw.distinct().select("vin", "customer_id", "invoice_date", "created_at")
    w = Window.partitionBy("vin").orderBy("invoice_date", "created_at", "customer_id")
    starts = F.when(
        F.row_number().over(w) == 1, 1
    ).when(~F.lag("customer_id").over(w).eqNullSafe(F.col("customer_id")), 1).otherwise(0)
    runs = sales.withColumn("_start", starts).withColumn("owner_seq", F.sum("_start").over(w).cast("int"))
    owners = runs.groupBy("vin", "owner_seq").agg(
        F.first("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("owned_from"),
        F.count(F.lit(1)).alias("n_invoices"),
    )
    wo = Window.partitionBy("vin").orderBy("owner_seq")
    return owners.select(
        "vin",
        "owner_seq",
        "customer_id",
        "owned_from",
        F.lead("owned_from").over(wo).alias("owned_to"),
        F.lead("owned_from").over(wo).isNull().alias("is_current"),
        "n_invoices",
    )


# Jobs over a folder of raw tables.


def vehicle_ownership_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's chain of buyers as validity intervals. Reads the raw tables of ``folder``."""
    return vehicle_ownership_history(RawTables(spark, folder).sales)


def vehicle_360_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vehicle seen in sales or tickets: model, sale, buyer, price and service summary. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return vehicle_360(raw.sales, raw.after_sales)


def first_service_after_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each sold vehicle's first sale to its first service on or after that day. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return first_service_after_sale(raw.sales, raw.after_sales)


def service_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's service days grouped into episodes no more than ``gap_days`` apart. Reads the raw tables of ``folder``."""
    return service_episodes(RawTables(spark, folder).after_sales)


def service_comeback_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of visits followed by the same vehicle's next visit within ``within_days``. Reads the raw tables of ``folder``."""
    return service_comeback_rate(RawTables(spark, folder).after_sales)


def model_service_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Service tickets per sold vehicle for each normalised model. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return model_service_rate(raw.sales, raw.after_sales)


def purchase_cohort_service_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """For vehicles grouped by month of first sale, the share serviced in each later month. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return purchase_cohort_service_retention(raw.sales, raw.after_sales)


def service_interval_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive service days per vehicle, summarised per model of its latest ticket. Reads the raw tables of ``folder``."""
    return service_interval_stats(RawTables(spark, folder).after_sales)


# Reference SQL (DuckDB, raw tables as views under their names).

_CLEAN_PRICE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '.', ''), ',', ''), '^\\s+|\\s+$', '', 'g'), "
    "'-?[0-9]+') THEN TRY_CAST(regexp_replace(replace(replace(price, '.', ''), ',', ''), '^\\s+|\\s+$', '', 'g') "
    "AS BIGINT) END"
)

VEHICLE_360_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sales_raw),
     t AS (SELECT DISTINCT * FROM after_sales_raw),
     last_sale AS (SELECT vin, customer_id, {_CLEAN_PRICE_SQL} AS price, upper(strip_accents(trim(model))) AS mk FROM (
        SELECT *, row_number() OVER (PARTITION BY vin ORDER BY invoice_date DESC, customer_id DESC,
               {_CLEAN_PRICE_SQL} DESC NULLS LAST, upper(strip_accents(trim(model))) DESC) AS rn FROM s) WHERE rn = 1),
     sold AS (SELECT vin, min(invoice_date) AS first_invoice_date FROM s GROUP BY vin),
     last_ticket AS (SELECT vin, customer_id, upper(strip_accents(trim(model))) AS mk FROM (
        SELECT *, row_number() OVER (PARTITION BY vin ORDER BY service_date DESC, customer_id DESC,
               upper(strip_accents(trim(model))) DESC) AS rn FROM t) WHERE rn = 1),
     serviced AS (SELECT vin, count(*) AS n_tickets, min(service_date) AS first_service_date,
                         max(service_date) AS last_service_date,
                         count(DISTINCT upper(trim(service_type))) AS n_service_types FROM t GROUP BY vin),
     vins AS (SELECT vin FROM s UNION SELECT vin FROM t)
SELECT v.vin, sold.vin IS NOT NULL AS sold,
       CASE WHEN sold.vin IS NOT NULL THEN ls.mk ELSE lt.mk END AS model_key,
       CASE WHEN sold.vin IS NOT NULL THEN ls.customer_id ELSE lt.customer_id END AS buyer_id,
       ls.price, sold.first_invoice_date, CAST(coalesce(sv.n_tickets, 0) AS BIGINT) AS n_tickets,
       sv.first_service_date, sv.last_service_date, CAST(coalesce(sv.n_service_types, 0) AS BIGINT) AS n_service_types
FROM vins v LEFT JOIN sold USING (vin) LEFT JOIN last_sale ls USING (vin)
LEFT JOIN last_ticket lt USING (vin) LEFT JOIN serviced sv USING (vin)
"""

FIRST_SERVICE_AFTER_SALE_SQL = """
WITH sale AS (SELECT vin, min(invoice_date) AS sale_date FROM sales_raw GROUP BY vin)
SELECT s.vin, s.sale_date, min(t.service_date) FILTER (WHERE t.service_date >= s.sale_date) AS first_service_date,
       CAST(date_diff('day', s.sale_date, min(t.service_date) FILTER (WHERE t.service_date >= s.sale_date)) AS INTEGER)
         AS days_to_first_service,
       count(t.service_date) FILTER (WHERE t.service_date < s.sale_date) AS n_tickets_before_sale
FROM sale s LEFT JOIN after_sales_raw t ON t.vin = s.vin
GROUP BY s.vin, s.sale_date
"""

SERVICE_EPISODES_SQL = """
WITH d AS (SELECT vin, service_date, count(*) AS n FROM after_sales_raw GROUP BY ALL),
     f AS (SELECT *, CASE WHEN lag(service_date) OVER w IS NULL
                            OR date_diff('day', lag(service_date) OVER w, service_date) > 3 THEN 1 ELSE 0 END AS st
           FROM d WINDOW w AS (PARTITION BY vin ORDER BY service_date)),
     e AS (SELECT *, sum(st) OVER (PARTITION BY vin ORDER BY service_date) AS ep FROM f)
SELECT vin, min(service_date) AS episode_start, max(service_date) AS episode_end, count(*) AS n_days,
       CAST(sum(n) AS BIGINT) AS n_tickets
FROM e GROUP BY vin, ep
"""

SERVICE_COMEBACK_RATE_SQL = """
WITH v AS (SELECT DISTINCT vin, service_date FROM after_sales_raw),
     f AS (SELECT service_date,
                  CASE WHEN date_diff('day', service_date, lead(service_date) OVER (PARTITION BY vin ORDER BY service_date))
                            BETWEEN 1 AND 30 THEN 1 ELSE 0 END AS cb FROM v)
SELECT strftime(service_date, '%Y-%m') AS periode, count(*) AS n_visits, CAST(sum(cb) AS BIGINT) AS n_comebacks,
       sum(cb) / count(*) AS rate
FROM f GROUP BY 1
"""

MODEL_SERVICE_RATE_SQL = """
WITH sold AS (SELECT DISTINCT vin, upper(strip_accents(trim(model))) AS model_key FROM sales_raw),
     t AS (SELECT vin, count(*) AS n FROM (SELECT DISTINCT * FROM after_sales_raw) GROUP BY vin)
SELECT model_key, count(*) AS n_vehicles, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tickets,
       coalesce(sum(n), 0) / count(*) AS tickets_per_vehicle
FROM sold LEFT JOIN t USING (vin) GROUP BY model_key
"""

PURCHASE_COHORT_SERVICE_RETENTION_SQL = """
WITH c AS (SELECT vin, min(invoice_date) AS fs FROM sales_raw GROUP BY vin),
     c2 AS (SELECT vin, strftime(fs, '%Y-%m') AS cohort, year(fs) * 12 + month(fs) AS cm FROM c),
     sizes AS (SELECT cohort, count(*) AS n_cohort FROM c2 GROUP BY cohort),
     a AS (SELECT DISTINCT vin, year(service_date) * 12 + month(service_date) AS sm FROM after_sales_raw)
SELECT c2.cohort, CAST(a.sm - c2.cm AS INTEGER) AS months_since, sizes.n_cohort, count(*) AS n_active,
       count(*) / sizes.n_cohort AS rate
FROM c2 JOIN a USING (vin) JOIN sizes USING (cohort)
WHERE a.sm - c2.cm >= 0
GROUP BY c2.cohort, a.sm - c2.cm, sizes.n_cohort
"""

SERVICE_INTERVAL_STATS_SQL = """
WITH k AS (SELECT vin, model_key FROM (
             SELECT vin, upper(strip_accents(trim(model))) AS model_key,
                    row_number() OVER (PARTITION BY vin ORDER BY service_date DESC, upper(strip_accents(trim(model))) ASC) AS rn
             FROM after_sales_raw) WHERE rn = 1),
     d AS (SELECT DISTINCT vin, service_date FROM after_sales_raw),
     i AS (SELECT vin, date_diff('day', lag(service_date) OVER (PARTITION BY vin ORDER BY service_date), service_date) AS days
           FROM d)
SELECT model_key, count(*) AS n_intervals, avg(days) AS mean_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM i JOIN k USING (vin) WHERE days IS NOT NULL GROUP BY model_key
"""

VEHICLE_OWNERSHIP_HISTORY_SQL = """
WITH s AS (SELECT vin, customer_id, invoice_date, created_at FROM (SELECT DISTINCT * FROM sales_raw)),
     f AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(customer_id) OVER w IS DISTINCT FROM customer_id
                          THEN 1 ELSE 0 END AS st
           FROM s WINDOW w AS (PARTITION BY vin ORDER BY invoice_date, created_at, customer_id)),
     g AS (SELECT *, sum(st) OVER (PARTITION BY vin ORDER BY invoice_date, created_at, customer_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner_seq FROM f),
     o AS (SELECT vin, owner_seq, any_value(customer_id) AS customer_id, min(invoice_date) AS owned_from,
                  count(*) AS n_invoices FROM g GROUP BY vin, owner_seq)
SELECT vin, CAST(owner_seq AS INTEGER) AS owner_seq, customer_id, owned_from,
       lead(owned_from) OVER (PARTITION BY vin ORDER BY owner_seq) AS owned_to,
       lead(owned_from) OVER (PARTITION BY vin ORDER BY owner_seq) IS NULL AS is_current, n_invoices
FROM o
"""
