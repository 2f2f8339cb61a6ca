"""Keeping the clean sales table current by cleaning only rows recorded since the last run.

Each run reads the committed runs' high-water mark (the latest ``created_at``
processed), cleans the raw rows recorded after it (and, optionally, up to a
cut-off), writes them into the clean table's own ``run_id`` partition, and
only then records the run with its new high-water mark. The clean table is
declared for dynamic partition overwrite, so a run that failed after writing
its rows but before recording itself is simply redone under the same run id
and replaces its own partition: nothing is added twice, and no other run's
rows are touched. A run with no new rows records nothing and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.plans.marts import clean_sales
from dealerlake.sources.tables import RawTables
from dealerlake.sources.warehouse import Warehouse

INCREMENTAL_TABLE = "sales_clean"
RUNS_TABLE = "sales_clean_runs"

_CLEAN_DDL = (
    "`vin` string, `customer_id` bigint, `model` string, `invoice_date` date, `price` bigint, "
    "`created_at` timestamp_ntz, `run_id` bigint"
)
_RUNS_DDL = "`high_water` timestamp_ntz, `n_rows` bigint, `run_id` bigint"


def _declare(warehouse: Warehouse) -> None:
    for table, ddl in ((INCREMENTAL_TABLE, _CLEAN_DDL), (RUNS_TABLE, _RUNS_DDL)):
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} ({ddl}) USING parquet "
            "PARTITIONED BY (`run_id`) OPTIONS (partitionOverwriteMode 'dynamic')"
        )


def run_incremental_clean(warehouse: Warehouse, sales_raw: DataFrame, upto: dt.datetime | None = None) -> int:
    """Clean the sales rows recorded after the last committed run (up to ``upto``); returns rows added."""
    _declare(warehouse)
    runs = warehouse.table(RUNS_TABLE).agg(F.max("high_water").alias("hw"), F.max("run_id").alias("last")).first()
    high_water, last_run = runs["hw"], runs["last"]
    run_id = 0 if last_run is None else last_run + 1
    new_rows = sales_raw
    if high_water is not None:
        new_rows = new_rows.where(F.col("created_at") > F.lit(high_water))
    if upto is not None:
        new_rows = new_rows.where(F.col("created_at") <= F.lit(upto))
    cleaned = clean_sales(new_rows).withColumn("run_id", F.lit(run_id).cast("long")).checkpoint()
    summary = cleaned.agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("hw")).first()
    if summary["n"] == 0:
        return 0
    warehouse.overwrite_days(cleaned, INCREMENTAL_TABLE)
    record = warehouse.spark.createDataFrame([(summary["hw"], summary["n"], run_id)], _RUNS_DDL.replace("`", ""))
    warehouse.overwrite_days(record, RUNS_TABLE)
    return summary["n"]


def incremental_sales_clean(warehouse: Warehouse) -> DataFrame:
    """The clean sales rows of all committed runs, in the clean table's columns."""
    committed = warehouse.table(RUNS_TABLE).select("run_id")
    return (
        warehouse.table(INCREMENTAL_TABLE)
        .join(committed, "run_id", "left_semi")
        .select("vin", "customer_id", "model", "invoice_date", "price", "created_at")
    )


def sales_clean_incremental_job(
    spark: SparkSession,
    folder: str,
    cutoffs=(dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), None),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process the sales table in runs ending at ``cutoffs`` (None: everything), then once more with nothing new."""
    warehouse = warehouse or Warehouse.fresh(spark, "incremental")
    sales_raw = RawTables(spark, folder).sales
    for upto in cutoffs:
        run_incremental_clean(warehouse, sales_raw, upto)
    run_incremental_clean(warehouse, sales_raw)
    return incremental_sales_clean(warehouse)
