"""Appending a validated batch to a table of an external relational database over JDBC.

The database, its driver jar and credentials are the caller's: pass the JDBC
URL and connection properties (user, password, driver class). Rows are
written in parallel, one connection per partition, each partition in its own
transaction; ``num_partitions`` caps the concurrent connections so a large
batch does not overwhelm the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    batch_size: int = 1000,
) -> None:
    """Append ``df`` to ``table`` by column name."""
    options = dict(properties)
    options.update({"batchsize": str(batch_size), "numPartitions": str(num_partitions)})
    df.write.jdbc(url=url, table=table, mode="append", properties=options)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table back, split into ``num_partitions`` range queries on a numeric column when given."""
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=properties)
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )
