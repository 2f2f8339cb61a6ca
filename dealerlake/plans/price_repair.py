"""Sale prices read as they were meant, with a mark on those that are still doubtful."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions._columns import as_col
from dealerlake.functions.cleaning import clean_price, model_key
from dealerlake.operators.relational import join_splitting_hot_keys
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse

#: How far from its model's typical price a price may lie, up or down.
PLAUSIBLE_FACTOR = 3


def repaired_price(col) -> Column:
    """Price text as a number, without a leading currency mark ``Rp`` and without a decimal part of one or two digits."""
    amount = F.regexp_replace(as_col(col), r"^\s*(?i:rp)?|\s+$", "")
    return clean_price(F.regexp_replace(amount, r"[.,][0-9]{1,2}$", ""))


def repair_sales_prices(sales_raw: DataFrame) -> DataFrame:
    """Every sale with the price as reported, the repaired one, its model's typical price and a status.

    The typical price is the lower median of a model's prices, credit notes left out.
    """
    rows = sales_raw.select(
        "vin",
        "customer_id",
        "invoice_date",
        model_key("model").alias("model_key"),
        clean_price("price").alias("reported_price"),
        repaired_price("price").alias("price"),
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").cast("long")
    typical = rows.where("price >= 0").groupBy("model_key").agg(median.alias("typical_price"))
    price, usual = F.col("price"), F.col("typical_price")
    implausible = (price >= 0) & ((price > PLAUSIBLE_FACTOR * usual) | (PLAUSIBLE_FACTOR * price < usual))
    status = (
        F.when(price.isNull(), "unreadable")
        .when(implausible, "implausible")
        .when(~price.eqNullSafe(F.col("reported_price")), "repaired")
        .otherwise("ok")
    )
    joined = join_splitting_hot_keys(rows, typical, ["model_key"], "left").withColumn("status", status)
    return joined.select("vin", "customer_id", "invoice_date", "model_key", "reported_price", "price", "typical_price", "status")


def sales_price_repair_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the repaired sales of the raw tables of ``folder`` as ``sales_repaired``."""
    warehouse = warehouse or Warehouse.fresh(spark, "prices")
    warehouse.materialize(repair_sales_prices(RawTables(spark, folder).sales), "sales_repaired")
    return warehouse.table("sales_repaired")
