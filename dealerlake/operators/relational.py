"""Relational building blocks: latest row per key, joins with hot keys, dense ids, date filters.

All of them are plain DataFrame plans. ``latest_per_key`` keeps the
``row_number() = 1`` shape so that Spark inserts a partial group limit before
the shuffle: each map task forwards at most one row per key, so a key that
holds a third of all rows still moves only one row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.runtime import checkpoint_root


def _order(cols: Sequence) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c) if isinstance(c, str) else c)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (give descending columns for 'latest').

    Add tie-breaking columns to ``order`` to make the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n_with_ties(df: DataFrame, partition: Sequence[str], order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked at most ``n`` within each partition, ties kept (``rank`` semantics)."""
    w = Window.partitionBy(*partition).orderBy(*_order(order))
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def join_splitting_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """An equi-join on ``keys`` in which Spark can spread a hot key over several tasks.

    Adaptive execution splits a key only if both inputs are shuffled for the join
    itself. An input that an aggregate or an earlier join has already partitioned by
    ``keys`` is not shuffled again, so its hot keys stay whole. Joining on one bit of a
    hash of the keys as well makes Spark shuffle both, and takes next to no room there.
    """
    spread = F.xxhash64(*keys).bitwiseAND(F.lit(1))
    return left.withColumn("_spread", spread).join(right.withColumn("_spread", spread), [*keys, "_spread"], how).drop("_spread")


def rows_that_may_match(rows: DataFrame, keys: DataFrame, key: str, most_bits: int = 1 << 27) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others, without a shuffle of ``rows``.

    Use it before a join that needs few of many wide rows. Each of ``keys`` sets one bit, chosen by its hash, in a
    bitmap that is broadcast: 8 bits for each row of ``keys``, up to ``most_bits``, beyond which more other rows pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(max(1, min(8 * keys.count(), most_bits))))
    chunk, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmap = keys.groupBy(chunk.alias("_chunk")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.col("_bits").substr((position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_chunk", chunk).join(F.broadcast(bitmap), "_chunk")
    return found.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)


def day_before(run_date) -> Column:
    """The day before a run date, as a date literal folded by the optimizer."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date - dt.timedelta(days=1))


def with_dense_id(df: DataFrame, order: Sequence[str], name: str = "id") -> DataFrame:
    """Number the rows 1 to n in ``order`` without sending all rows through one task.

    The rows are range-partitioned and sorted, then checkpointed so that the
    partition layout is fixed. Each partition's row count is a table with one
    row per partition, so its running total and the broadcast of it are bounded
    by the partition count, not by the data. A row's id is its partition's
    offset plus its position inside the partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (
        df.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = ordered.withColumn("_part", F.shiftright("_seq", 33)).withColumn(
        "_pos", F.col("_seq").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = located.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return numbered.drop("_seq", "_part", "_pos", "_offset")
