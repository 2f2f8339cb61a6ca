"""Vectors in blocks: many rows of an embeddings table packed into one row that holds a matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, embedding`` (array of double) without vectors that are null, empty or hold null or non-finite components."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(id_column).alias("vec_id"), vector.alias("embedding"))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def in_blocks(vectors: DataFrame, rows: int, *numbers: str) -> DataFrame:
    """Pack ``vec_id, embedding`` into rows ``ids`` and ``matrix`` (little-endian 64-bit numbers) of at most ``rows`` vectors.

    Each of the integer columns ``numbers`` becomes a column like ``ids``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            whole = [pa.array([table.column(name).to_numpy().astype("<i8").tobytes()]) for name in ("vec_id", *numbers)]
            return pa.RecordBatch.from_arrays([pa.array([matrix_of(table.column("embedding")).astype("<f8").tobytes()]), *whole], ["matrix", "ids", *numbers])

        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                if held + part.num_rows > rows:
                    yield block(waiting)
                    waiting, held = [], 0
                waiting.append(part)
                held += part.num_rows
        if held:
            yield block(waiting)

    return vectors.select("vec_id", "embedding", *numbers).mapInArrow(pack, ", ".join(f"{name} binary" for name in ("matrix", "ids", *numbers)))


def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of a block."""
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(matrix, "<f8").reshape(len(numbers), -1)


def best_of_each_row(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores in each row, equal scores by smaller id; -inf or the least integer is left out."""
    least = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    if scores.shape[1] > k:
        kth = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero((scores >= kth[:, None]) & (scores > least))
    else:
        row, column = np.nonzero(scores > least)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]
