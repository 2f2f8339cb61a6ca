"""Reading the dealer's raw tables from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlake.schemas import BILLS_TABLE, FEED_TABLE, RAW_TABLES


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``{folder}/{name}.parquet``.

    The Parquet scan prunes columns and pushes filters, so callers simply
    select and filter what they need.
    """
    if name not in (*RAW_TABLES, FEED_TABLE, BILLS_TABLE):
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A raw or clean table registered in the catalog."""
    return spark.table(name)


class RawTables:
    """The four raw warehouse tables, the service bills and the address feed table of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def customers(self) -> DataFrame:
        return self._read("customers_raw")

    @property
    def sales(self) -> DataFrame:
        return self._read("sales_raw")

    @property
    def after_sales(self) -> DataFrame:
        return self._read("after_sales_raw")

    @property
    def addresses(self) -> DataFrame:
        return self._read("customer_addresses_raw")

    @property
    def bills(self) -> DataFrame:
        return self._read(BILLS_TABLE)

    @property
    def address_feed(self) -> DataFrame:
        return self._read(FEED_TABLE)


class WarehouseRawTables(RawTables):
    """The raw tables as stored in a warehouse database rather than in a folder."""

    def __init__(self, warehouse):
        super().__init__(warehouse.spark, warehouse.location)
        self.warehouse = warehouse

    def _read(self, name: str) -> DataFrame:
        return self.warehouse.table(name)
