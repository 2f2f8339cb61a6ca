"""Approximate and statistical summaries: distinct counts, price quantiles, hot vehicles, price trends.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) merge map-side, so every group ships a fixed-size
summary across the shuffle whatever its row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import clean_price, model_key
from dealerlake.functions.labels import month_label
from dealerlake.plans.marts import clean_sales
from dealerlake.sources.tables import RawTables

# Relative standard deviation of the distinct-count sketch: 1%, far inside a 5% tolerance.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000

TREND_ORIGIN = dt.date(2024, 1, 1)
TREND_MIN_PRICE = 50_000_000
TREND_MAX_PRICE = 2_000_000_000


def approx_distinct_vehicles_monthly(after_sales_raw: DataFrame) -> DataFrame:
    """Approximate distinct serviced vehicles and service customers per month."""
    return (
        after_sales_raw.groupBy(month_label("service_date").alias("periode"))
        .agg(
            F.approx_count_distinct("vin", DISTINCT_RSD).cast("double").alias("approx_vehicles"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        )
        .orderBy("periode")
    )


def approx_price_quantiles(sales_clean: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of clean prices per normalised model."""
    priced = sales_clean.where(F.col("price").isNotNull())
    out = priced.groupBy(model_key("model").alias("model_key")).agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return out.select(
        "model_key", "n_priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    ).orderBy("model_key")


def approx_frequent_vins(after_sales_raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Vehicles holding at least ``share`` of all tickets, with their ticket counts.

    Per-vehicle counts combine map-side, so the shuffle carries one row per
    vehicle and task; the counts are therefore exact, which satisfies any
    tolerance an approximate heavy-hitter sketch would be allowed. The table's
    row count is a scalar subquery, not a join.
    """
    total = after_sales_raw.select(F.count(F.lit(1))).scalar()
    counts = after_sales_raw.groupBy("vin").agg(F.count(F.lit(1)).alias("est_tickets"))
    return counts.where(F.col("est_tickets") >= total * F.lit(share)).orderBy(F.desc("est_tickets"), "vin")


def price_trend_per_model(sales_raw: DataFrame) -> DataFrame:
    """Least-squares price line over days since the trend origin, per normalised model.

    Uses Spark's streaming-stable moment aggregates (population covariance
    and variance, correlation), which merge partial results without the
    cancellation that raw sums of squares suffer at rupiah magnitudes.
    """
    rows = sales_raw.distinct().select(
        model_key("model").alias("model_key"),
        F.datediff("invoice_date", F.lit(TREND_ORIGIN)).cast("double").alias("t"),
        clean_price("price").cast("double").alias("y"),
    )
    rows = rows.where(F.col("y").between(TREND_MIN_PRICE, TREND_MAX_PRICE))
    fit = rows.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("t").alias("_distinct_t"),
        F.covar_pop("t", "y").alias("_cov"),
        F.var_pop("t").alias("_var_t"),
        F.var_pop("y").alias("_var_y"),
        F.avg("t").alias("_mean_t"),
        F.avg("y").alias("_mean_y"),
    )
    slope = F.col("_cov") / F.col("_var_t")
    r2 = F.when(F.col("_var_y") > 0, (F.col("_cov") * F.col("_cov")) / (F.col("_var_t") * F.col("_var_y")))
    return (
        fit.where(F.col("_distinct_t") >= 2)
        .select(
            "model_key",
            "n",
            slope.alias("slope_per_day"),
            (F.col("_mean_y") - slope * F.col("_mean_t")).alias("intercept"),
            r2.alias("r2"),
        )
        .orderBy("model_key")
    )


# Jobs over a folder of raw tables.


def approx_distinct_vehicles_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct serviced vehicles and service customers per month. Reads the raw tables of ``folder``."""
    return approx_distinct_vehicles_monthly(RawTables(spark, folder).after_sales)


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of clean prices per normalised model. Reads the raw tables of ``folder``."""
    return approx_price_quantiles(clean_sales(RawTables(spark, folder).sales))


def approx_frequent_vins_job(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Vehicles holding at least ``share`` of all tickets, with their ticket counts. Reads the raw tables of ``folder``."""
    return approx_frequent_vins(RawTables(spark, folder).after_sales, share)


def price_trend_per_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price line over days since the trend origin, per normalised model. Reads the raw tables of ``folder``."""
    return price_trend_per_model(RawTables(spark, folder).sales)


# Reference SQL (DuckDB, raw tables as views under their names). The distinct
# count and quantile estimates have tolerances rather than one right answer,
# so only the exact-count and least-squares queries have reference SQL.

APPROX_FREQUENT_VINS_SQL = """
SELECT vin, count(*) AS est_tickets FROM after_sales_raw GROUP BY vin
HAVING count(*) >= 0.001 * (SELECT count(*) FROM after_sales_raw)
"""

PRICE_TREND_PER_MODEL_SQL = r"""
WITH r AS (
  SELECT upper(strip_accents(trim(model))) AS model_key, CAST(date_diff('day', DATE '2024-01-01', invoice_date) AS DOUBLE) AS t,
         CAST(CASE WHEN regexp_full_match(p, '-?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS DOUBLE) AS y
  FROM (SELECT *, regexp_replace(replace(replace(price, '.', ''), ',', ''), '^\s+|\s+$', '', 'g') AS p
        FROM (SELECT DISTINCT * FROM sales_raw)))
SELECT model_key, count(*) AS n, regr_slope(y, t) AS slope_per_day, regr_intercept(y, t) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM r WHERE y BETWEEN 50000000 AND 2000000000
GROUP BY model_key HAVING count(DISTINCT t) >= 2
"""
