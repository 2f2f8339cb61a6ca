"""One scheduled day end to end: ingest the day's address file, rebuild the clean tables, run both reports.

The warehouse holds the raw tables (loaded once with ``load_raw_tables``).
A run loads the business day's file into the raw address table, rebuilds
the four clean tables from the raw tables (replacing the previous versions
only after each new one is written), and stores the day's two reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dealerlake.plans.ingest import ingest_day
from dealerlake.plans.marts import clean_all
from dealerlake.plans.reports import sales_report, service_priority_report
from dealerlake.schemas import RAW_TABLES
from dealerlake.sources.tables import RawTables, WarehouseRawTables
from dealerlake.sources.warehouse import Warehouse


def load_raw_tables(warehouse: Warehouse, folder: str) -> None:
    """Copy the four raw tables of a folder into the warehouse (tables that exist are kept)."""
    raw = RawTables(warehouse.spark, folder)
    readers = {
        "customers_raw": lambda: raw.customers,
        "sales_raw": lambda: raw.sales,
        "after_sales_raw": lambda: raw.after_sales,
        "customer_addresses_raw": lambda: raw.addresses,
    }
    for table in RAW_TABLES:
        if not warehouse.exists(table):
            warehouse.materialize(readers[table](), table)


def refresh_day(spark: SparkSession, warehouse: Warehouse, feed_folder: str, interval_start) -> DataFrame:
    """Run one scheduled day; returns (step, table_name, n_rows) for everything written."""
    interval_start = dt.date.fromisoformat(interval_start) if isinstance(interval_start, str) else interval_start
    steps = []
    _, n_loaded = ingest_day(spark, feed_folder, interval_start, warehouse)
    steps.append(("ingest", "customer_addresses_raw", n_loaded))
    raw = WarehouseRawTables(warehouse)
    for table, plan in clean_all(raw).items():
        steps.append(("clean", table, warehouse.replace(plan, table)))
    sales = sales_report(warehouse.table("sales_clean"), interval_start)
    steps.append(("report", "sales_report", warehouse.replace(sales, "sales_report")))
    service = service_priority_report(
        warehouse.table("after_sales_clean"),
        warehouse.table("customers_clean"),
        warehouse.table("customer_addresses_clean"),
        interval_start,
    )
    steps.append(("report", "service_priority_report", warehouse.replace(service, "service_priority_report")))
    return spark.createDataFrame(steps, "step string, table_name string, n_rows bigint")
