"""Helpers shared by the corpus operators: reading columns as bytes, stored intermediate tables, word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from dealerlake.runtime import work_dir

#: Odd multiplier that chains the hashes of consecutive words into one hash of the sequence.
CHAIN = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


@contextmanager
def stored_tables() -> Iterator[list[str]]:
    """The folders that ``store`` writes in this block, in order."""
    paths: list[str] = []
    token = _stored.set(paths)
    try:
        yield paths
    finally:
        _stored.reset(token)


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``store`` wrote. Nothing may read them any more."""
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, purpose)
    if (paths := _stored.get()) is not None:
        paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of a string column as UTF-8 bytes, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def rows_in_slices(batches: Iterable[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows, so that only few texts are Python objects at a time.

    Workers serve one task after another and seldom give memory back, so their largest step counts.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= CHAIN
        out += hashes[i : i + n]
    return mix(out)
