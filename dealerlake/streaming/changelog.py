"""Sinking stateful streaming aggregations as a change log, and reading back the current rows.

A streaming aggregation in ``update`` mode emits, each micro-batch, the new
value of every key that changed. ``write_changes`` appends those rows to a
table partitioned by batch id, replacing the batch's own partition, so a
replayed batch after a failure rewrites the same rows instead of adding
them again. ``current_rows`` keeps the last change of each key, a top-1 per
key that Spark limits map-side before the shuffle.

Each batch therefore costs work proportional to its changes, never to the
size of the table, and the state itself lives in Spark's checkpointed state
store, so a restart resumes where the stream stopped. ``compact_changes``
folds a long log back into its current rows between runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dealerlake.operators.relational import latest_per_key
from dealerlake.sources.warehouse import Warehouse

BATCH_COL = "batch_id"


def write_changes(warehouse: Warehouse, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows under its batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        if not warehouse.exists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
            warehouse.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} ({columns}) USING parquet "
                f"PARTITIONED BY (`{BATCH_COL}`) OPTIONS (partitionOverwriteMode 'dynamic')"
            )
        warehouse.overwrite_days(rows, table)

    return sink


def current_rows(warehouse: Warehouse, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest change of every key in a change-log table.

    A batch holds one row per key, so the rows of a log with a single batch, such as a compacted one, are current as they are.
    """
    log = warehouse.table(table)
    if len(batches := warehouse.partitions(table)) == 1:
        return log.where(batches[0]).drop(BATCH_COL)
    return latest_per_key(log, list(keys), [F.col(BATCH_COL).desc()]).drop(BATCH_COL)


COMPACTED_BATCH = -1


def compact_changes(warehouse: Warehouse, table: str, keys: Sequence[str], max_batches: int = 1) -> bool:
    """Rewrite a change log as its current rows once it holds more than ``max_batches`` batches.

    Run only while no stream writes to the log. The current rows go under
    batch id -1, which no micro-batch uses, so later changes still win and a
    replayed batch can never overwrite them. The compacted log is written as
    a new table first and swapped in afterwards. Returns whether it compacted.
    """
    if not warehouse.exists(table):
        return False
    if len(warehouse.partitions(table)) <= max_batches:
        return False
    current = current_rows(warehouse, table, keys).withColumn(BATCH_COL, F.lit(COMPACTED_BATCH).cast("long"))
    warehouse.replace_partitioned(current.checkpoint(), table, BATCH_COL)
    return True


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
