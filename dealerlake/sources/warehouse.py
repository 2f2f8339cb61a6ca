"""The analytic warehouse: a catalog database of Parquet tables at a chosen location.

Sinks:
- ``materialize`` stores a result as a new table and fails if it exists.
- ``append`` adds a batch by column name; loading a batch twice duplicates it.
- ``insert_into`` fills a declared table positionally, after casting to its types.
- ``overwrite_days`` replaces only the business days present in a batch, for
  tables declared with dynamic partition overwrite, so reruns are safe.
- ``replace`` publishes a fully written new version of a table and keeps the
  previous one; nothing in the warehouse is deleted.

A table that ``materialize`` or ``replace`` wrote is a view of its current version,
``<table>_version_<id>``. Publishing a version redirects the view in a single catalog
update, so a crash at any point leaves either the old or the new contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.runtime import checkpoint_root, unique_name, work_dir
from dealerlake.schemas import RAW_SCHEMAS, ddl


#: Property of a table's view that names the version it shows.
VERSION_PROPERTY = "current_version"


class TableExistsError(FileExistsError):
    """Raised when a create-as-select target already exists."""


class Warehouse:
    """A database in the session catalog whose tables live under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._dynamic_tables: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's shared checkpoint folder."""
        return cls(spark, unique_name(purpose), work_dir(spark, purpose))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create_raw_tables(self) -> None:
        """Declare the four typed raw tables; tables that exist are left alone."""
        for table, schema in RAW_SCHEMAS.items():
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(schema)}) USING parquet")

    def load_rows(self, table: str, rows: list[tuple]) -> int:
        """Append literal rows to a declared table, typed by the table's schema."""
        df = self.spark.createDataFrame(rows, self.table(table).schema)
        return self.append(df, table)

    def create_day_partitioned(self, table: str, schema: T.StructType, day_col: str = "biz_date") -> None:
        """Declare a table partitioned by business day whose overwrites replace only the days written."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(schema)}) USING parquet "
            f"PARTITIONED BY (`{day_col}`) OPTIONS (partitionOverwriteMode 'dynamic')"
        )

    def stored_name(self, table: str) -> str:
        """The catalog table that holds the rows of ``table``: its current version, or the table itself."""
        if not self.exists(table) or self.spark.catalog.getTable(f"{self.database}.{table}").tableType != "VIEW":
            return table
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {r["key"]: r["value"] for r in properties}[VERSION_PROPERTY]

    def _publish(self, version: str, table: str, replace: bool) -> None:
        """Make ``version`` the contents of ``table``."""
        if replace and self.exists(table) and self.stored_name(table) == table:  # declared as a plain table; becomes its own first version
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(unique_name(f'{table}_version'))}")
        create = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
        self.spark.sql(f"{create} {self.name(table)} TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') AS SELECT * FROM {self.name(version)}")

    def _write_version(self, df: DataFrame, table: str, **options: str) -> str:
        version = unique_name(f"{table}_version")
        df.write.format("parquet").options(**options).saveAsTable(self.name(version))
        return version

    def materialize(self, df: DataFrame, table: str, counted: bool = True, **options: str) -> int | None:
        """Store ``df`` as a new table; an existing target is an error. Returns the number of rows written.

        Counting opens every written file once more; a caller that does not need the number leaves it out with ``counted``.
        ``options`` are those of the Parquet writer, such as ``compression``.
        """
        if self.exists(table):
            raise TableExistsError(f"table {self.database}.{table} already exists")
        version = self._write_version(df, table, **options)
        self._publish(version, table, replace=False)
        return self.row_count(version) if counted else None

    def row_count(self, table: str) -> int:
        """Rows stored in a table, read from the Parquet footers rather than the data."""
        return self.table(table).count()

    def append(self, df: DataFrame, table: str) -> int:
        """Append by column name; returns the number of rows appended.

        The batch is checkpointed, counted and then written, so the count is right while others
        write to the table, and no stored file is read.
        """
        checkpoint_root(self.spark)
        rows = df.checkpoint()
        if not self.exists(table):
            return self.materialize(rows, table)
        rows = rows.select(*[F.col(c) for c in self.table(table).columns])
        writer = rows.write.mode("append").format("parquet")
        if partitions := self.partition_columns(table):
            writer = writer.partitionBy(*partitions)
        writer.saveAsTable(self.name(self.stored_name(table)))
        self._refresh(table)
        return rows.count()

    def _refresh(self, table: str) -> None:
        """Forget which files the table had: a stream's batch is written by another session than this one."""
        self.spark.catalog.refreshTable(f"{self.database}.{self.stored_name(table)}")

    def partition_columns(self, table: str) -> list[str]:
        """The table's partition columns, in order."""
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{self.stored_name(table)}") if c.isPartition]

    def partitions(self, table: str) -> list[str]:
        """The partitions of a partitioned table as the catalog lists them, like ``day=2026-03-01``; no stored file is read."""
        return [r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(self.stored_name(table))}").collect()]

    def insert_into(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Insert positionally into a declared table after casting to its column types."""
        target = self.table(table).schema
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]).write.insertInto(
            self.name(self.stored_name(table)), overwrite=overwrite
        )
        self._refresh(table)

    def replace(self, df: DataFrame, table: str) -> int:
        """Replace a table's contents with ``df``, which may read the table itself. Returns the number of rows written.

        The new version is published only after it is written. The previous ones stay
        (see ``retired_versions``) until the warehouse's retention policy clears them.
        """
        version = self._write_version(df, table)
        self._publish(version, table, replace=True)
        return self.row_count(version)

    def retired_versions(self, table: str) -> list[str]:
        """Names of the versions of a table that are no longer read, with their change logs."""
        prefix, current = f"{table}_version_", self.stored_name(table)
        names = (t.name for t in self.spark.catalog.listTables(self.database))
        return sorted(n for n in names if n.startswith(prefix) and not n.startswith(current))

    def replace_partitioned(self, df: DataFrame, table: str, partition_col: str) -> None:
        """Replace a partitioned table, keeping its partitioning and dynamic overwrite, via a staged copy."""
        staging = unique_name(f"{table}_version")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.name(staging)} ({columns}) USING parquet "
            f"PARTITIONED BY (`{partition_col}`) OPTIONS (partitionOverwriteMode 'dynamic')"
        )
        self.insert_into(df, staging, overwrite=True)
        self._publish(staging, table, replace=True)

    def overwrite_days(self, df: DataFrame, table: str) -> None:
        """Replace the business days present in ``df``; other days stay untouched."""
        stored = self.stored_name(table)
        if stored not in self._dynamic_tables:
            self._require_dynamic(stored)
            self._dynamic_tables.add(stored)
        self.insert_into(df, stored, overwrite=True)

    def _require_dynamic(self, table: str) -> None:
        """Refuse a table whose overwrites would replace more than the partitions written."""
        options = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        props = {r["key"]: r["value"] for r in options}
        desc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        storage = " ".join(str(r["data_type"]) for r in desc if r["col_name"] in ("Storage Properties", "Location"))
        if "partitionOverwriteMode=dynamic" not in storage and props.get("partitionOverwriteMode") != "dynamic":
            raise ValueError(f"{table} is not declared for dynamic partition overwrite")
