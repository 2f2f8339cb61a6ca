"""Service bills against service tickets: what was earned, and what is unbilled, billed again or without a ticket.

Ticket numbers are compared in upper case. Rows that are then equal in every
column are repeated loads and count once. Both sides are reduced to one row
per ticket number before they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import model_key, normalize_service_type
from dealerlake.functions.labels import month_label
from dealerlake.sources.tables import RawTables


def loaded_once(rows: DataFrame) -> DataFrame:
    """The rows with ticket numbers in upper case, without repeats."""
    return rows.withColumn("service_ticket", F.upper("service_ticket")).distinct()


def _exact_sum(col: str) -> Column:
    """A sum that can't overflow, 0 where there is nothing to add."""
    return F.coalesce(F.sum(F.col(col).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)")


def _bills_per_ticket(bills_raw: DataFrame) -> DataFrame:
    return loaded_once(bills_raw).groupBy("service_ticket").agg(
        F.count("*").alias("n_bills"),
        F.min("bill_date").alias("first_bill_date"),
        _exact_sum("labour").alias("labour"),
        _exact_sum("parts").alias("parts"),
    )


def ticket_billing_reconciliation(after_sales_raw: DataFrame, bills_raw: DataFrame) -> DataFrame:
    """One row per ticket number of either table: its tickets, its bills, the billed amount and a status."""
    tickets = loaded_once(after_sales_raw).groupBy("service_ticket").agg(
        F.count("*").alias("n_tickets"), F.min("service_date").alias("first_service_date")
    )
    both = tickets.join(_bills_per_ticket(bills_raw), "service_ticket", "full").fillna(0, ["n_tickets", "n_bills"])
    status = (
        F.when(F.col("n_tickets") == 0, "no_ticket")
        .when(F.col("n_bills") == 0, "unbilled")
        .when(F.col("n_bills") == 1, "billed")
        .otherwise("billed_again")
    )
    amount = F.coalesce(F.col("labour") + F.col("parts"), F.lit(0)).cast("decimal(38,0)")
    return both.select(
        "service_ticket",
        status.alias("status"),
        "n_tickets",
        "n_bills",
        "first_service_date",
        "first_bill_date",
        amount.alias("amount"),
    )


def service_revenue_by_type(bills_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Billed labour and parts per month of service and service type; bills without a ticket form a row of nulls.

    Of several tickets with a bill's number, the one recorded first counts.
    """
    tickets = (
        after_sales_raw.groupBy(F.upper("service_ticket").alias("service_ticket"))
        .agg(F.min(F.struct("created_at", "service_date", normalize_service_type("service_type").alias("type"))).alias("t"))
        .select("service_ticket", month_label("t.service_date").alias("periode"), F.col("t.type").alias("service_type"))
    )
    out = _bills_per_ticket(bills_raw).join(tickets, "service_ticket", "left").groupBy("periode", "service_type").agg(
        F.sum("n_bills").alias("n_bills"), F.sum("labour").alias("labour"), F.sum("parts").alias("parts")
    )
    return out.withColumn("total", (F.col("labour") + F.col("parts")).cast("decimal(38,0)"))


BAND_DAYS = 90


def service_cost_by_vehicle_age(
    sales_raw: DataFrame, after_sales_raw: DataFrame, bills_raw: DataFrame, as_of: str = "2026-04-01"
) -> DataFrame:
    """Service cost per vehicle in each 90-day band after its first sale, by model. Only bands that ended before ``as_of`` count.

    A bill counts in the band of its ticket's service date. Of several tickets with a bill's number, the one
    recorded first counts.
    """
    sold = sales_raw.groupBy("vin").agg(F.min(F.struct("invoice_date", model_key("model").alias("model_key"))).alias("sale"))
    n_bands = F.floor(F.datediff(F.lit(as_of).cast("date"), "sale.invoice_date") / BAND_DAYS).cast("int")
    vehicles = sold.select("vin", "sale.invoice_date", "sale.model_key", n_bands.alias("n_bands")).where("n_bands > 0")
    bands = F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1)).alias("band")
    observed = vehicles.groupBy("model_key", "n_bands").agg(F.count("*").alias("n")).select("model_key", bands, "n")
    observed = observed.groupBy("model_key", "band").agg(F.sum("n").alias("n_vehicles"))

    first = F.min(F.struct("created_at", "service_date", normalize_service_type("service_type").alias("type"), "vin"))
    tickets = after_sales_raw.groupBy(F.upper("service_ticket").alias("service_ticket")).agg(first.alias("t"))
    cost = (F.col("labour") + F.col("parts")).cast("decimal(38,0)").alias("cost")
    billed = _bills_per_ticket(bills_raw).join(tickets, "service_ticket").select("t.vin", "t.service_date", cost)
    visits = after_sales_raw.select("vin", "service_date", F.lit(0).cast("decimal(38,0)").alias("cost")).unionByName(billed)
    visits = visits.groupBy("vin", "service_date").agg(F.sum("cost").alias("cost")).join(vehicles, "vin")
    band = F.floor(F.datediff("service_date", "invoice_date") / BAND_DAYS).cast("int")
    per_vehicle = visits.withColumn("band", band).where("band >= 0 AND band < n_bands").groupBy("model_key", "band", "vin").agg(F.sum("cost").alias("cost"))
    serviced = per_vehicle.groupBy("model_key", "band").agg(F.count("*").alias("n_serviced"), F.sum("cost").cast("decimal(38,0)").alias("cost"))
    out = observed.join(serviced, ["model_key", "band"], "left").fillna(0, ["n_serviced"])
    out = out.withColumn("cost", F.coalesce("cost", F.lit(0)).cast("decimal(38,0)"))
    return out.select("model_key", "band", "n_vehicles", "n_serviced", "cost", (F.col("cost").cast("double") / F.col("n_vehicles")).alias("cost_per_vehicle"))


def service_bill_estimates(after_sales_raw: DataFrame, bills_raw: DataFrame, cut: str = "2026-01-01") -> DataFrame:
    """Estimated and actual bill of each ticket serviced on ``cut`` or later.

    The estimate is the median amount of the tickets of the same service type, from bills dated before ``cut``
    only; for a type without such bills it is the median of all types, and 0 where nothing was billed before.
    """
    first = F.min(F.struct("service_date", "created_at", normalize_service_type("service_type").alias("service_type")))
    tickets = after_sales_raw.groupBy(F.upper("service_ticket").alias("service_ticket")).agg(first.alias("t"))
    tickets = tickets.select("service_ticket", "t.service_date", "t.service_type")
    amount = sum(F.coalesce(F.col(part).cast("decimal(20,0)"), F.lit(0)) for part in ("labour", "parts"))
    amounts = loaded_once(bills_raw).groupBy("service_ticket").agg(
        F.sum(amount).cast("decimal(38,0)").alias("actual_amount"),
        F.sum(F.when(F.col("bill_date") < F.lit(cut).cast("date"), amount)).cast("double").alias("earlier_amount"),
    )
    billed = tickets.join(amounts, "service_ticket", "left")
    median = F.percentile_approx("earlier_amount", 0.5, 10_000)
    per_type = billed.where("earlier_amount IS NOT NULL").groupBy("service_type").agg(median.alias("typical_amount"))
    overall = billed.agg(median).scalar()
    return billed.where(F.col("service_date") >= F.lit(cut).cast("date")).join(per_type, "service_type", "left").select(
        "service_ticket",
        "service_date",
        "actual_amount",
        F.coalesce("typical_amount", overall, F.lit(0.0)).alias("predicted_amount"),
    )


def service_bill_estimates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated bills of recent tickets. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return service_bill_estimates(raw.after_sales, raw.bills)


def service_cost_by_vehicle_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Service cost per vehicle and age band. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return service_cost_by_vehicle_age(raw.sales, raw.after_sales, raw.bills)


def ticket_billing_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match every ticket with its bills. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return ticket_billing_reconciliation(raw.after_sales, raw.bills)


def service_revenue_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Service revenue per month and type. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return service_revenue_by_type(raw.bills, raw.after_sales)
