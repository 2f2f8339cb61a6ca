"""The stored clean address table: one row per customer, as a base and a log of changes.

An update appends the rows that it changes to the log and leaves the base alone, so it writes in
proportion to its changes. An update that was applied before changes nothing, so a
replayed batch is harmless. Readers take a customer's last change, or else the base row.
``compact_addresses`` folds the log into a new base, which is published in one step. A log
belongs to one version of the base, so at that moment it is no longer read.

A customer keeps its id for good, and new customers are numbered after the largest one. Updates
and compactions of a table must run one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.relational import latest_per_key, with_dense_id
from dealerlake.runtime import checkpoint_root, work_dir
from dealerlake.schemas import CUSTOMER_ADDRESSES_RAW, ddl
from dealerlake.sources.warehouse import Warehouse

CLEAN_ADDRESS_TABLE = "customer_addresses_clean"
ADDRESS_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at")
UPDATE_COL = "update_number"


def change_log(warehouse: Warehouse, table: str = CLEAN_ADDRESS_TABLE) -> str:
    """The name of the log that belongs to the table's current version."""
    return f"{warehouse.stored_name(table)}_changes"


def _last_changes(warehouse: Warehouse, table: str) -> DataFrame | None:
    """The last change of each customer since the base was written; None if there was none."""
    log = change_log(warehouse, table)
    if not warehouse.exists(log):
        return None
    return latest_per_key(warehouse.table(log), ["customer_id"], [F.desc(UPDATE_COL)]).select(*ADDRESS_COLUMNS)


def stored_addresses(warehouse: Warehouse, table: str = CLEAN_ADDRESS_TABLE) -> DataFrame:
    """The current row of each customer."""
    base, changes = warehouse.table(table).select(*ADDRESS_COLUMNS), _last_changes(warehouse, table)
    if changes is None:
        return base
    return base.join(changes.select("customer_id"), "customer_id", "left_anti").select(*ADDRESS_COLUMNS).unionByName(changes)


def _in_session(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows``, stored and read back by the warehouse's own session.

    A stream's batch belongs to a session that plans without adaptive execution, in which each
    later join would run as many tasks as there are shuffle partitions, however few rows changed.
    """
    path = work_dir(warehouse.spark, "changed-addresses")
    rows.write.parquet(path)
    return warehouse.spark.read.schema(rows.schema).parquet(path)


def upsert_addresses(warehouse: Warehouse, changed: DataFrame, table: str = CLEAN_ADDRESS_TABLE) -> int:
    """Replace or add the row of each customer in ``changed`` (one clean row per customer, without an id).

    Returns the number of rows written: customers whose stored row is the same already are skipped.
    """
    spark = warehouse.spark
    checkpoint_root(spark)
    if not warehouse.exists(table):
        warehouse.materialize(spark.createDataFrame([], ddl(CUSTOMER_ADDRESSES_RAW)), table)
    changed = _in_session(warehouse, changed.select(*ADDRESS_COLUMNS[1:]))
    before = stored_addresses(warehouse, table).join(changed.select("customer_id"), "customer_id", "left_semi").select(*ADDRESS_COLUMNS).checkpoint()
    known = changed.join(before.select("id", "customer_id"), "customer_id").select(*ADDRESS_COLUMNS).subtract(before)
    log = change_log(warehouse, table)
    largest, update = warehouse.table(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0], 1
    if warehouse.exists(log):
        last = warehouse.table(log).agg(F.max("id"), F.max(UPDATE_COL)).first()
        largest, update = max(largest, last[0] or 0), (last[1] or 0) + 1
    new = with_dense_id(changed.join(before, "customer_id", "left_anti"), ["customer_id"], "id").withColumn("id", F.col("id") + F.lit(largest))
    rows = known.unionByName(new.select(*ADDRESS_COLUMNS)).withColumn(UPDATE_COL, F.lit(update).cast("long")).checkpoint()
    return 0 if rows.isEmpty() else warehouse.append(rows.hint("rebalance"), log)


def compact_addresses(warehouse: Warehouse, table: str = CLEAN_ADDRESS_TABLE) -> bool:
    """Write base and changes as a new base. Returns False if there were no changes.

    Run it when reading the log has become slow, for example once it holds a tenth of the customers.
    """
    if not warehouse.exists(table) or not warehouse.exists(change_log(warehouse, table)):
        return False
    warehouse.replace(stored_addresses(warehouse, table), table)
    return True
