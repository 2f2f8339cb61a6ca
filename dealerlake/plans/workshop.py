"""Planning the workshop: whom to remind of maintenance, and how many tickets to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import normalize_service_type
from dealerlake.operators.relational import join_splitting_hot_keys, latest_per_key
from dealerlake.plans.marts import current_addresses
from dealerlake.sources.tables import RawTables


def service_reminder_list(
    sales_raw: DataFrame,
    after_sales_raw: DataFrame,
    customers_raw: DataFrame,
    addresses_raw: DataFrame,
    as_of: dt.date = dt.date(2026, 4, 1),
    due_after: int = 180,
) -> DataFrame:
    """Sold vehicles without sale or maintenance for more than ``due_after`` days before ``as_of``, with their owner's address.

    The latest buyer is the owner. Rows dated ``as_of`` or later are ignored.
    """
    sold = sales_raw.where(F.col("invoice_date") < F.lit(as_of)).groupBy("vin").agg(
        F.max(F.struct("invoice_date", "created_at", "customer_id")).alias("sale")
    )
    maintained = (
        after_sales_raw.where((F.col("service_date") < F.lit(as_of)) & (normalize_service_type("service_type") == "PM"))
        .groupBy("vin")
        .agg(F.max("service_date").alias("maintained"))
    )
    idle = F.datediff(F.lit(as_of), "last_date")
    overdue = (
        sold.join(maintained, "vin", "left")
        .select("vin", F.col("sale.customer_id").alias("customer_id"), F.greatest("sale.invoice_date", "maintained").alias("last_date"))
        .where(idle > due_after)
    )
    names = latest_per_key(customers_raw, ["id"], [F.desc("created_at"), F.asc("name")]).select(F.col("id").alias("customer_id"), "name")
    people = names.join(current_addresses(addresses_raw).drop("created_at"), "customer_id", "full")
    return join_splitting_hot_keys(overdue, people, ["customer_id"], "left").select(
        "vin",
        F.col("customer_id").alias("owner_id"),
        "name",
        "address",
        "city",
        "province",
        "last_date",
        (idle - F.lit(due_after)).alias("days_overdue"),
    )


def workshop_load_forecast(after_sales_raw: DataFrame, cut: dt.date = dt.date(2026, 1, 5), weeks: int = 8) -> DataFrame:
    """Expected and actual tickets per service type for each of the ``weeks`` weeks from ``cut``.

    The forecast is the mean of the type's weekly averages over the last 8 and the last
    26 weeks before ``cut``: the first follows changes, the second steadies it.
    """
    week = F.floor(F.datediff("service_date", F.lit(cut)) / 7).cast("int")
    weekly = after_sales_raw.distinct().groupBy(normalize_service_type("service_type").alias("service_type"), week.alias("week")).agg(
        F.count("*").alias("n")
    )
    average = lambda length: F.coalesce(F.sum(F.when(F.col("week") >= -length, F.col("n"))), F.lit(0)) / length
    expected = weekly.where("week < 0").groupBy("service_type").agg(((average(8) + average(26)) / 2).alias("predicted_tickets"))
    coming = expected.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    return coming.join(weekly, ["service_type", "week"], "left").select(
        F.date_add(F.lit(cut), F.col("week") * 7).alias("week_start"),
        "service_type",
        F.coalesce("n", F.lit(0)).alias("actual_tickets"),
        "predicted_tickets",
    )


def service_reminder_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles overdue for maintenance. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return service_reminder_list(raw.sales, raw.after_sales, raw.customers, raw.addresses)


def workshop_load_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly ticket forecast. Reads the raw tables of ``folder``."""
    return workshop_load_forecast(RawTables(spark, folder).after_sales)
