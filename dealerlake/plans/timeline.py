"""Everything known about a customer in order of time, for the service desk and for data requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import normalize_service_type
from dealerlake.operators.relational import join_splitting_hot_keys
from dealerlake.plans.addresses import version_starts
from dealerlake.plans.marts import clean_sales
from dealerlake.runtime import stored
from dealerlake.sources.tables import RawTables


def _events(rows: DataFrame, kind: str | Column, date: str | Column, reference: Column, amount: Column) -> DataFrame:
    return rows.select(
        "customer_id",
        F.to_date(date).alias("event_date"),
        (F.lit(kind) if isinstance(kind, str) else kind).alias("event_type"),
        reference.cast("string").alias("reference"),
        amount.cast("decimal(38,0)").alias("amount"),
    )


def _visits_and_bills(after_sales_raw: DataFrame, bills_raw: DataFrame) -> DataFrame:
    """An event for each ticket, and for each bill with a ticket. Both tables are shuffled once, together, by ticket number."""
    tickets, bills = after_sales_raw.withColumn("is_bill", F.lit(False)), bills_raw.withColumn("is_bill", F.lit(True))
    both = tickets.unionByName(bills, allowMissingColumns=True).withColumn("service_ticket", F.upper("service_ticket"))
    both = both.repartition("service_ticket").distinct()
    recorded = F.struct("created_at", "service_date", normalize_service_type("service_type").alias("type"), "customer_id")
    first = F.min(F.when(~F.col("is_bill"), recorded)).over(Window.partitionBy("service_ticket"))
    owner = F.when(F.col("service_ticket").isNotNull(), first["customer_id"])
    billed = sum(F.coalesce(F.col(part).cast("decimal(20,0)"), F.lit(0)) for part in ("labour", "parts"))

    def either(bill: Column, ticket: Column) -> Column:
        return F.when(F.col("is_bill"), bill).otherwise(ticket)

    owned = both.withColumn("customer_id", either(owner, F.col("customer_id")))
    date = either(F.to_date("bill_date"), F.to_date("service_date"))
    return _events(owned, either(F.lit("bill"), F.lit("service")), date, F.col("service_ticket"), F.when(F.col("is_bill"), billed))


def timeline_events(
    customers_raw: DataFrame, addresses_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame, bills_raw: DataFrame
) -> DataFrame:
    """One row per registration, address version, purchase, service ticket and bill of a customer."""
    none = F.lit(None)
    registered = customers_raw.groupBy(F.col("id").alias("customer_id")).agg(F.min("created_at").alias("created_at"))
    return (
        _events(registered, "registered", "created_at", none, none)
        .unionByName(_events(clean_sales(sales_raw.distinct()), "purchase", "invoice_date", F.col("vin"), F.col("price")))
        .unionByName(_visits_and_bills(after_sales_raw, bills_raw))
        .unionByName(_events(version_starts(addresses_raw), "address", "valid_from", F.col("address"), none))
        .where("customer_id IS NOT NULL AND event_date IS NOT NULL")
    )


def with_spend_to_date(events: DataFrame, most_events: int = 100_000) -> DataFrame:
    """``events`` with the customer's amounts up to and including each event's day.

    A customer's events are accumulated by one task. Those of customers with more than ``most_events``, such as
    fleets, are summed per day first, so that the running total passes over days, and stay spread over the tasks.
    """
    by_date = Window.partitionBy("customer_id").orderBy("event_date")
    # At most one row for each ``most_events`` events.
    large = F.broadcast(events.groupBy("customer_id").count().where(F.col("count") > most_events).select("customer_id"))

    def so_far(amount: str) -> Column:
        return F.coalesce(F.sum(amount).over(by_date), F.lit(0)).cast("decimal(38,0)").alias("spend_to_date")

    small = events.join(large, "customer_id", "left_anti").select("*", so_far("amount"))
    fleets = events.join(large, "customer_id", "left_semi")
    days = fleets.groupBy("customer_id", "event_date").agg(F.sum("amount").alias("spent")).select("customer_id", "event_date", so_far("spent"))
    return small.unionByName(join_splitting_hot_keys(fleets, days, ["customer_id", "event_date"]))


def customer_timeline(
    customers_raw: DataFrame, addresses_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame, bills_raw: DataFrame
) -> DataFrame:
    """One row per registration, address version, purchase, service ticket and bill, with the spend up to that day.

    Repeated loads count once. A bill belongs to the customer of the ticket with its number, the one recorded
    first if there are several; bills without a ticket are left out. The events are stored once, as finding them
    takes most of the work and the running totals read them several times.
    """
    events = stored(timeline_events(customers_raw, addresses_raw, sales_raw, after_sales_raw, bills_raw), "timeline-events")
    return with_spend_to_date(events).select("customer_id", "event_date", "event_type", "reference", "amount", "spend_to_date")


def customer_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's history. Reads the raw tables of ``folder``."""
    raw = RawTables(spark, folder)
    return customer_timeline(raw.customers, raw.addresses, raw.sales, raw.after_sales, raw.bills)
