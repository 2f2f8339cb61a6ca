"""Streaming jobs over the daily address files.

``ingest_new_files`` watches the feed folder and loads each newly arrived
file once. The stream itself only tracks which files have been seen (a
``binaryFile`` source with the contents pruned away, checkpointed); each
micro-batch checks and loads its files with the batch loader, writing whole
business-day partitions, so a replayed batch rewrites the same day instead
of duplicating it. Rejected files are recorded and, like loaded ones, never
retried: a corrected file is reloaded with ``backfill``.

``maintain_current_addresses`` keeps each customer's newest address as file
lines arrive. File contents are parsed inside the stream (header bound by
name, one record per line), lines failing a row check are skipped, and a
stateful aggregation keeps the newest row per customer in Spark's state
store. Each batch updates its changed customers in the stored clean address
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import (
    FEED_NULL_TOKENS,
    clean_region,
    clean_street,
    feed_null,
    parse_feed_integer,
    parse_feed_timestamp,
    round_to_second,
)
from dealerlake.plans.address_table import stored_addresses, upsert_addresses
from dealerlake.schemas import ADDRESS_LOAD, FEED_COLUMNS
from dealerlake.sources.feed import FEED_GLOB, csv_fields, file_date, file_outcomes, first_failed_rule, loadable_rows, read_feed_text
from dealerlake.sources.warehouse import Warehouse
from dealerlake.streaming.changelog import run_until_caught_up

STREAM_ADDRESS_TABLE = "customer_addresses_loaded"
STREAM_STATUS_TABLE = "customer_address_file_status"

_STATUS_DDL = "file_name string, status string, n_rows bigint, biz_date date"

# Schema of Spark's binaryFile source; a streaming source needs it up front.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _file_arrivals(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", FEED_GLOB)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select("path")
    )


def _load_batch(warehouse: Warehouse, table: str, status_table: str):
    spark = warehouse.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        if not paths:
            return
        text = read_feed_text(spark, paths).checkpoint()
        outcomes = file_outcomes(text)
        loaded = outcomes.where("loadable").select("file_name")
        rows = loadable_rows(text).join(loaded, "file_name", "left_semi")
        rows = rows.select(*[c for c in ADDRESS_LOAD.fieldNames() if c != "biz_date"], file_date("file_name").alias("biz_date"))
        if loaded.limit(1).count() > 0:
            warehouse.overwrite_days(rows, table)
        arrived = spark.createDataFrame([(p.rsplit("/", 1)[1],) for p in paths], "file_name string")
        status = arrived.join(outcomes, "file_name", "left").select(  # a file of only a header has no outcome
            "file_name",
            F.when(F.col("loadable"), "loaded").otherwise("rejected").alias("status"),
            F.when(F.col("loadable"), F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
            file_date("file_name").alias("biz_date"),
        )
        warehouse.overwrite_days(status, status_table)

    return handle


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    table: str = STREAM_ADDRESS_TABLE,
    files_per_batch: int = 8,
) -> DataFrame:
    """Load every feed file that arrived since the last run, each once; returns the per-file status table."""
    warehouse.create_day_partitioned(table, ADDRESS_LOAD)
    status_cols = ", ".join(f"`{c.split()[0]}` {c.split()[1]}" for c in _STATUS_DDL.split(", "))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {warehouse.name(STREAM_STATUS_TABLE)} ({status_cols}) USING parquet "
        "PARTITIONED BY (`biz_date`) OPTIONS (partitionOverwriteMode 'dynamic')"
    )
    writer = _file_arrivals(spark, folder, files_per_batch).writeStream.foreachBatch(
        _load_batch(warehouse, table, STREAM_STATUS_TABLE)
    )
    run_until_caught_up(writer, checkpoint)
    return warehouse.table(STREAM_STATUS_TABLE)


#: Stands for a line break inside quotes; a private-use character that no feed sends.
QUOTED_BREAK = "\ue00a"


def parsed_feed_lines(files: DataFrame, null_tokens=FEED_NULL_TOKENS) -> DataFrame:
    """Feed lines parsed from ``binaryFile`` rows (``path``, ``content``), bound by the file's header.

    Works on batch and streaming DataFrames alike. Quoted fields may hold line breaks.
    """
    text = F.decode(F.col("content"), "UTF-8")
    # Between quotes, line breaks are set aside while the text is cut into lines. Doubled quotes keep the count even.
    aside = F.transform(
        F.split(text, '"'),
        lambda part, i: F.when(i % 2 == 1, F.translate(part, "\n", QUOTED_BREAK)).otherwise(F.replace(part, F.lit("\r\n"), F.lit("\n"))),
    )
    lines = F.split(F.array_join(aside, '"'), "\n")
    # Generated columns are computed once per file; as a plain expression, the header would be cut from the whole text again for each line.
    cut = F.transform(
        F.array(lines),
        lambda all_lines: F.struct(
            csv_fields(F.element_at(all_lines, 1)).alias("_header"),
            F.slice(all_lines, 2, F.greatest(F.size(all_lines) - 1, F.lit(1))).alias("_lines"),
        ),
    )
    whole = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), F.inline(cut))
    body = whole.select("file_name", "_header", F.explode("_lines").alias("_line")).where(F.col("_line") != "")
    parsed = body.select("file_name", "_header", csv_fields(F.translate("_line", QUOTED_BREAK, "\n")).alias("_fields"))
    by_name = [
        feed_null(
            F.try_element_at(F.col("_fields"), F.array_position(F.col("_header"), name).cast("int")), null_tokens
        ).alias(name)
        for name in FEED_COLUMNS
    ]
    return parsed.select("file_name", *by_name)


def maintain_current_addresses(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Keep the clean address table current from arriving feed lines; returns the stored table."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", FEED_GLOB)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(folder)
        .select("path", "content")
    )
    lines = parsed_feed_lines(files)
    accepted = lines.where(first_failed_rule(lines).isNull()).select(
        parse_feed_integer("customer_id").alias("customer_id"),
        parse_feed_timestamp("created_at").alias("created_at"),
        parse_feed_integer("id").alias("id"),
        "address",
        "city",
        "province",
    )
    newest = accepted.groupBy("customer_id").agg(
        F.max(F.struct("created_at", "id", "address", "city", "province")).alias("latest")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        upsert_addresses(warehouse, _cleaned(batch))

    writer = newest.select("customer_id", "latest.*").writeStream.outputMode("update").foreachBatch(store)
    run_until_caught_up(writer, checkpoint)
    return stored_addresses(warehouse)


def _cleaned(newest: DataFrame) -> DataFrame:
    return newest.select(
        "customer_id",
        clean_street("address").alias("address"),
        clean_region("city").alias("city"),
        clean_region("province").alias("province"),
        round_to_second("created_at").alias("created_at"),
    )
