"""Loading the daily customer-address files into the warehouse.

* ``ingest_day`` loads one business day's file after arrival, emptiness and
  schema checks; a file that fails any check writes nothing.
* ``backfill`` checks and loads every day of a range in one job and is safe to
  rerun: it replaces whole business-day partitions, so a rerun rewrites the
  same rows and other days stay untouched.
* ``load_with_quarantine`` loads file rows one by one, sending bad rows to a
  quarantine table with the first rule they break.
* ``merge_current_addresses`` upserts accepted feed rows into the clean
  current-address table.

Also the read-only feed reports: arrival, schema violations, per-file
summaries and late rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import parse_feed_integer, parse_feed_timestamp
from dealerlake.plans.address_table import (
    ADDRESS_COLUMNS,
    CLEAN_ADDRESS_TABLE,
    stored_addresses,
    upsert_addresses,
)
from dealerlake.plans.marts import current_addresses
from dealerlake.schemas import ADDRESS_LOAD, CUSTOMER_ADDRESSES_RAW
from dealerlake.sources.feed import (
    feed_file_name,
    file_date,
    file_outcomes,
    first_failed_rule,
    list_feed_files,
    loadable_rows,
    read_feed,
    read_feed_text,
    rule_violations,
)
from dealerlake.sources.warehouse import Warehouse

RAW_ADDRESS_TABLE = "customer_addresses_raw"
LOADED_ADDRESS_TABLE = "customer_addresses_loaded"
QUARANTINE_TABLE = "customer_addresses_quarantine"


class FeedRejected(ValueError):
    """A feed file failed a check; nothing of it was written."""


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _days(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(_as_date(start)), F.lit(_as_date(end)))).alias("biz_date")
    )


def business_day(interval_start, lag_days: int = 1) -> dt.date:
    """The business day a scheduled run loads: ``lag_days`` before its interval start."""
    return _as_date(interval_start) - dt.timedelta(days=lag_days)


def ingest_day(
    spark: SparkSession,
    feed_folder: str,
    interval_start,
    warehouse: Warehouse,
    table: str = RAW_ADDRESS_TABLE,
    lag_days: int = 1,
    on_reject: str = "raise",
) -> tuple[DataFrame, int]:
    """Load one business day's file into the raw address table.

    Fails with ``FileNotFoundError`` when the file is absent or empty. A file
    with no data row, or with any row breaking a row check, is rejected and
    nothing is written: ``FeedRejected`` is raised, or with
    ``on_reject="skip"`` no rows are returned. Otherwise appends every row
    (repeats kept, text unchanged, created_at parsed) and returns the appended
    rows and their count. Loading the same file twice appends it twice.
    """
    day = business_day(interval_start, lag_days)
    name = feed_file_name(day)
    listing = list_feed_files(spark, feed_folder, name_glob=name).where(F.col("file_name") == name)
    found = listing.select("length").collect()
    if not found or found[0]["length"] == 0:
        raise FileNotFoundError(f"no feed file {name} for business day {day}")
    path = listing.select("path").first()["path"]
    text = read_feed_text(spark, [path])
    outcome = file_outcomes(text).collect()
    rejected = not outcome or outcome[0]["n_rows"] == 0 or outcome[0]["n_bad"] > 0
    if rejected and on_reject == "skip":
        return loadable_rows(text).select(*ADDRESS_COLUMNS).limit(0), 0
    if not outcome or outcome[0]["n_rows"] == 0:
        raise FeedRejected(f"{name} has no data rows")
    if outcome[0]["n_bad"] > 0:
        reasons = (
            text.select(first_failed_rule(text).alias("rule"))
            .where(F.col("rule").isNotNull())
            .groupBy("rule")
            .count()
            .collect()
        )
        detail = ", ".join(f"{r['rule']}: {r['count']}" for r in reasons)
        raise FeedRejected(f"{name} rejected ({detail})")
    rows = loadable_rows(text).select(*ADDRESS_COLUMNS)
    if not warehouse.exists(table):
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} "
            f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in CUSTOMER_ADDRESSES_RAW.fields)}) "
            "USING parquet"
        )
    n_rows = warehouse.append(rows, table)
    return rows, n_rows


def backfill(
    spark: SparkSession,
    feed_folder: str,
    start,
    end,
    warehouse: Warehouse,
    table: str = LOADED_ADDRESS_TABLE,
) -> DataFrame:
    """Check and load every business day from ``start`` to ``end``; returns each day's outcome.

    Status per day: 'loaded', 'missing' (no file) or 'rejected' (empty file,
    no data rows, or a failed row check). Loaded days replace their own
    ``biz_date`` partition, so reruns leave the table unchanged.
    """
    warehouse.create_day_partitioned(table, ADDRESS_LOAD)
    days = _days(spark, start, end)
    files = list_feed_files(spark, feed_folder).join(days, "biz_date", "left_semi")
    in_range = [r["path"] for r in files.select("path").collect()]
    if in_range:
        text = read_feed_text(spark, in_range)
        outcomes = file_outcomes(text).select(file_date("file_name").alias("biz_date"), "n_rows", "loadable")
    else:
        outcomes = spark.createDataFrame([], "biz_date date, n_rows long, loadable boolean")
    status = (
        days.join(files.select("biz_date", "length"), "biz_date", "left")
        .join(outcomes, "biz_date", "left")
        .select(
            "biz_date",
            F.when(F.col("length").isNull(), "missing")
            .when(F.coalesce("loadable", F.lit(False)), "loaded")
            .otherwise("rejected")
            .alias("status"),
            F.when(F.coalesce("loadable", F.lit(False)), F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        )
    )
    status = status.checkpoint()
    loaded_days = status.where(F.col("status") == "loaded").select("biz_date")
    if in_range and loaded_days.limit(1).count() > 0:
        rows = loadable_rows(text).withColumn("biz_date", file_date("file_name"))
        rows = rows.join(loaded_days, "biz_date", "left_semi").select(*ADDRESS_COLUMNS, "biz_date")
        warehouse.overwrite_days(rows, table)
    return status.orderBy("biz_date")


def arrival_check(spark: SparkSession, feed_folder: str, start, end) -> DataFrame:
    """For every day from ``start`` to ``end``: whether its file exists and holds at least one byte."""
    files = list_feed_files(spark, feed_folder).where(F.col("length") > 0).select("biz_date").distinct()
    present = files.withColumn("present", F.lit(True))
    return (
        _days(spark, start, end)
        .join(present, "biz_date", "left")
        .select("biz_date", F.coalesce("present", F.lit(False)).alias("present"))
        .orderBy("biz_date")
    )


def feed_csv_read(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Every data line of every feed file, bound by header name, ids as integers."""
    return read_feed(spark, feed_folder)


def feed_schema_violations(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Rule violations per feed file and column."""
    return rule_violations(read_feed_text(spark, feed_folder)).orderBy("file_name", "column_name", "rule")


def feed_file_summary(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Per feed file: rows, customers, repeated lines, created_at range and whether it would load."""
    text = read_feed_text(spark, feed_folder).drop("_row")
    lines = text.groupBy(*text.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_file = lines.groupBy("file_name").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_distinct(parse_feed_integer("customer_id")).alias("n_customers"),
        F.min(parse_feed_timestamp("created_at")).alias("min_created_at"),
        F.max(parse_feed_timestamp("created_at")).alias("max_created_at"),
        F.sum(F.when(first_failed_rule(lines).isNotNull(), F.col("copies")).otherwise(0)).alias("_n_bad"),
    )
    listing = list_feed_files(spark, feed_folder).select("file_name", "biz_date")
    out = listing.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        "biz_date",
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        F.coalesce("n_customers", F.lit(0).cast("long")).alias("n_customers"),
        F.coalesce("n_repeated", F.lit(0).cast("long")).alias("n_repeated"),
        "min_created_at",
        "max_created_at",
        ((F.coalesce("n_rows", F.lit(0)) > 0) & (F.coalesce("_n_bad", F.lit(0)) == 0)).alias("loadable"),
    ).orderBy("file_name")


def quarantine_rows(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Every feed line with its parsed created_at, status and the first rule it breaks."""
    text = read_feed_text(spark, feed_folder)
    return text.select(
        "file_name",
        parse_feed_integer("id").alias("id"),
        parse_feed_integer("customer_id").alias("customer_id"),
        "address",
        "city",
        "province",
        parse_feed_timestamp("created_at").alias("created_at"),
        F.when(first_failed_rule(text).isNull(), "loaded").otherwise("quarantined").alias("status"),
        first_failed_rule(text).alias("reason"),
    )


def load_with_quarantine(spark: SparkSession, feed_folder: str, warehouse: Warehouse) -> DataFrame:
    """Append valid feed lines to the raw address table and bad ones, with reasons, to the quarantine table.

    The checked lines are checkpointed once, so both writes and the returned
    result come from one read of the files.
    """
    checked = quarantine_rows(spark, feed_folder).checkpoint()
    warehouse.append(checked.where(F.col("status") == "loaded").select(*ADDRESS_COLUMNS), RAW_ADDRESS_TABLE)
    warehouse.append(checked.where(F.col("status") == "quarantined"), QUARANTINE_TABLE)
    return checked


def accepted_feed_rows(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Rows of every feed file that a daily load would accept, in the raw table's shape."""
    text = read_feed_text(spark, feed_folder)
    good_files = file_outcomes(text).where("loadable").select("file_name")
    return loadable_rows(text).join(good_files, "file_name", "left_semi").select(*ADDRESS_COLUMNS)


def merge_current_addresses(
    warehouse: Warehouse, addresses_raw: DataFrame, incoming: DataFrame, table: str = CLEAN_ADDRESS_TABLE
) -> DataFrame:
    """Upsert incoming raw address rows into the stored clean current-address table.

    For each incoming customer, its newest incoming row competes with the
    newest stored raw row at full precision (the clean table keeps only whole
    seconds); the winner replaces the stored row, keeping its id. Untouched
    customers keep their rows and ids; new customers get ids after the largest
    stored id. The result is the clean table over the raw rows together with
    the incoming ones.
    """
    touched = incoming.select("customer_id").distinct()
    candidates = addresses_raw.join(touched, "customer_id", "left_semi").select(*ADDRESS_COLUMNS).unionByName(
        incoming.select(*ADDRESS_COLUMNS)
    )
    upsert_addresses(warehouse, current_addresses(candidates), table)
    return stored_addresses(warehouse, table)


def late_address_rows(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Feed lines recorded on a calendar day before their file's date, and how many days before."""
    rows = loadable_rows(read_feed_text(spark, feed_folder))
    late = rows.select(
        "file_name",
        "id",
        "customer_id",
        "created_at",
        F.datediff(file_date("file_name"), F.to_date("created_at")).alias("days_late"),
    )
    return late.where(F.col("days_late") >= 1)


__all__ = [
    "FeedRejected",
    "accepted_feed_rows",
    "arrival_check",
    "backfill",
    "business_day",
    "feed_csv_read",
    "feed_file_summary",
    "feed_schema_violations",
    "ingest_day",
    "late_address_rows",
    "load_with_quarantine",
    "merge_current_addresses",
    "quarantine_rows",
]
