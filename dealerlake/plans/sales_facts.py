"""Sales with the address of their day, and published sales reports that late rows have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import clean_region, clean_street, model_key
from dealerlake.functions.labels import price_class
from dealerlake.plans.marts import clean_sales
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse


def sales_with_address_at_sale(sales_clean: DataFrame, addresses_raw: DataFrame) -> DataFrame:
    """Every sale with its price class and the buyer's newest address recorded by the end of the invoice day.

    Addresses and sales are first reduced to one row per customer and day, so the
    search for the newest earlier address is bounded by the calendar for any customer.
    """
    place = F.struct(
        "created_at",
        clean_street("address").alias("address"),
        clean_region("city").alias("city"),
        clean_region("province").alias("province"),
    )
    recorded = addresses_raw.select("customer_id", F.to_date("created_at").alias("invoice_date"), place.alias("place"))
    sold = sales_clean.select("customer_id", "invoice_date").distinct()
    days = recorded.unionByName(sold, allowMissingColumns=True).groupBy("customer_id", "invoice_date").agg(F.max("place").alias("place"))
    so_far = Window.partitionBy("customer_id").orderBy("invoice_date")
    known = days.withColumn("place", F.last("place", ignorenulls=True).over(so_far))
    return sales_clean.join(known, ["customer_id", "invoice_date"], "left").select(
        "vin",
        "customer_id",
        "invoice_date",
        model_key("model").alias("model_key"),
        "price",
        price_class("price").alias("class"),
        "place.address",
        "place.city",
        "place.province",
    )


def sales_report_restatements(sales_clean: DataFrame) -> DataFrame:
    """Groups of the daily sales report that got rows after it ran: the total published, the total now, the late rows.

    A report runs at the midnight that ends the day it covers.
    """
    run_date = F.date_add("invoice_date", 1)
    rows = sales_clean.select(
        run_date.alias("run_date"),
        price_class("price").alias("class"),
        model_key("model").alias("model_key"),
        F.col("price").cast("decimal(20,0)").alias("price"),
        F.coalesce(F.col("created_at") >= run_date.cast("timestamp_ntz"), F.lit(False)).alias("late"),
    )
    out = rows.groupBy("run_date", "class", "model_key").agg(
        F.sum(F.when(~F.col("late"), F.col("price"))).cast("decimal(38,0)").alias("published_total"),
        F.sum("price").cast("decimal(38,0)").alias("current_total"),
        F.count_if("late").alias("n_late"),
    )
    return out.where("n_late > 0")


def sales_with_address_at_sale_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the sales facts of the raw tables of ``folder`` as ``sales_with_address``."""
    warehouse = warehouse or Warehouse.fresh(spark, "facts")
    raw = RawTables(spark, folder)
    warehouse.materialize(sales_with_address_at_sale(clean_sales(raw.sales), raw.addresses), "sales_with_address")
    return warehouse.table("sales_with_address")


def sales_report_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Published sales reports that no longer hold. Reads the raw tables of ``folder``."""
    return sales_report_restatements(clean_sales(RawTables(spark, folder).sales))
