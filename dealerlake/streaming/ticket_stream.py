"""Streaming jobs over service tickets and sales rows.

* ``running_service_counts``: running ticket count and priority per vehicle
  and service day; late rows still count, since the state is kept per key.
* ``deduplicate_tickets``: one row per upper-cased ticket number, the copy
  with the earliest ``created_at``; the state store remembers every ticket
  seen, so restarts neither forget nor duplicate.
* ``daily_counts_with_lateness``: daily ticket counts that close once the
  stream's watermark (the latest service day seen, less a lateness
  allowance) has passed the day; a closed day is emitted once and never
  changes, and rows for it that arrive afterwards are dropped. Spark drops
  late rows against the previous micro-batch's watermark, so a row read in
  the very batch that closes its day still counts.
* ``hourly_sales_revenue``: sales count, revenue and unpriced rows per clock
  hour of recording.

Each stream reads a folder of Parquet files with the raw table's schema and
runs until it has caught up, resuming from its checkpoint on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.functions.cleaning import clean_price
from dealerlake.functions.labels import service_priority
from dealerlake.schemas import AFTER_SALES_RAW, SALES_RAW
from dealerlake.sources.warehouse import Warehouse
from dealerlake.streaming.changelog import compact_changes, current_rows, run_until_caught_up, write_changes

SERVICE_COUNT_CHANGES = "service_count_changes"
TICKET_DEDUP_CHANGES = "ticket_dedup_changes"
DAILY_CLOSED_COUNTS = "daily_ticket_counts_closed"
HOURLY_REVENUE_CHANGES = "hourly_sales_revenue_changes"

MICROS_PER_DAY = 86_400_000_000


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def _stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    """New files of a folder; ``files_per_batch`` splits a backlog into batches, else one batch takes all of it."""
    reader = spark.readStream.schema(_nullable(schema))
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def running_service_counts(
    spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ticket count and priority per (service_date, vin) over everything streamed so far."""
    tickets = _stream(spark, folder, AFTER_SALES_RAW, files_per_batch)
    counts = tickets.groupBy("service_date", "vin").agg(F.count(F.lit(1)).alias("n_tickets"))
    writer = counts.writeStream.outputMode("update").foreachBatch(write_changes(warehouse, SERVICE_COUNT_CHANGES))
    run_until_caught_up(writer, checkpoint)
    compact_changes(warehouse, SERVICE_COUNT_CHANGES, ["service_date", "vin"])
    latest = current_rows(warehouse, SERVICE_COUNT_CHANGES, ["service_date", "vin"])
    return latest.select("service_date", "vin", "n_tickets", service_priority("n_tickets").alias("priority"))


def deduplicate_tickets(
    spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """One row per upper-cased ticket number: the copy with the earliest ``created_at``."""
    tickets = _stream(spark, folder, AFTER_SALES_RAW, files_per_batch)
    first = tickets.groupBy(F.upper("service_ticket").alias("service_ticket")).agg(
        F.min(F.struct("created_at", "vin", "customer_id", "model", "service_date", "service_type")).alias("first")
    )
    writer = first.select("service_ticket", "first.*").writeStream.outputMode("update").foreachBatch(
        write_changes(warehouse, TICKET_DEDUP_CHANGES)
    )
    run_until_caught_up(writer, checkpoint)
    compact_changes(warehouse, TICKET_DEDUP_CHANGES, ["service_ticket"])
    latest = current_rows(warehouse, TICKET_DEDUP_CHANGES, ["service_ticket"])
    return latest.select("service_ticket", "vin", "customer_id", "model", "service_date", "service_type", "created_at")


def daily_counts_with_lateness(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    allowed_lateness: str = "3 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily ticket counts by service day, each day closed once the stream passes it by the allowance.

    The event time is the service day's midnight on the epoch clock, so day
    boundaries do not depend on the session time zone.
    """
    tickets = _stream(spark, folder, AFTER_SALES_RAW, files_per_batch)
    event = F.timestamp_seconds(F.unix_date("service_date").cast("long") * F.lit(86_400))
    counts = (
        tickets.withColumn("event_time", event)
        .withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    day = F.date_from_unix_date((F.unix_micros(F.col("window.start")) / F.lit(MICROS_PER_DAY)).cast("int"))
    closed = counts.select(day.alias("service_date"), "n_tickets")
    writer = closed.writeStream.outputMode("append").foreachBatch(write_changes(warehouse, DAILY_CLOSED_COUNTS))
    run_until_caught_up(writer, checkpoint)
    return current_rows(warehouse, DAILY_CLOSED_COUNTS, ["service_date"])


def hourly_sales_revenue(
    spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sales rows, revenue and unpriced rows per clock hour of ``created_at``, late rows included."""
    sales = _stream(spark, folder, SALES_RAW, files_per_batch).withColumn("clean_price", clean_price("price"))
    hourly = sales.groupBy(F.window("created_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("clean_price").alias("revenue"),
        F.count(F.when(F.col("clean_price").isNull(), 1)).alias("n_unpriced"),
    )
    rows = hourly.select(F.col("window.start").alias("window_start"), "n_sales", "revenue", "n_unpriced")
    writer = rows.writeStream.outputMode("update").foreachBatch(write_changes(warehouse, HOURLY_REVENUE_CHANGES))
    run_until_caught_up(writer, checkpoint)
    compact_changes(warehouse, HOURLY_REVENUE_CHANGES, ["window_start"])
    latest = current_rows(warehouse, HOURLY_REVENUE_CHANGES, ["window_start"])
    return latest.select(
        "window_start", "n_sales", F.coalesce("revenue", F.lit(0).cast("long")).alias("revenue"), "n_unpriced"
    )
