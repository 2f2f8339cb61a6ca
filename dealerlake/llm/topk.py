"""Exact top-k search by refining histograms of the scores.

Queries and candidates are packed into blocks, and each pair of blocks is one
matrix product. A first pass counts scores in wide bins and finds, for each
query, the bin that holds its k-th highest score over all candidates. Further
passes split that bin until it is one score wide. The last pass returns the
scores at or above it, and ties at the border go to the smaller ids. Only
counts and final rows leave a task, never the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, store
from dealerlake.llm.vectors import best_of_each_row, in_blocks, unpack, usable_vectors

SCALE = 256
QUERY_ROWS, CANDIDATE_ROWS = 512, 4096
BIN_BITS = 12  # each pass narrows a range of scores by this factor of two
EXACT_IN_DOUBLE = 2**53
NOTHING = np.iinfo(np.int64).min


def integer_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, exact: in double precision if no sum can exceed 53 bits, else in 64-bit integers."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < EXACT_IN_DOUBLE:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def _scores_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of a pair of blocks; a query is no candidate of its own."""
    (q_ids, q), (c_ids, c) = unpack(row["q_ids"], row["q_matrix"]), unpack(row["ids"], row["matrix"])
    scores = integer_scores(q, c)
    scores[q_ids[:, None] == c_ids[None, :]] = NOTHING
    return q_ids, c_ids, scores


def _count_bins(k: int, shift: int):
    """For each query the occupied bins, from the top down to where a block alone has ``k`` scores: lower ones can't matter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, _, scores = _scores_of(row)
                low = np.frombuffer(row["low"], "<i8")[:, None]
                at = np.where(scores >= low, (scores - np.where(scores >= low, low, 0)) >> shift, -1)  # bins above the range count too
                q, column = best_of_each_row(at.astype(float), np.arange(at.shape[1]), k)
                keep = at[q, column] >= 0
                pairs, n = np.unique(np.stack([q[keep], at[q, column][keep]]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[pairs[0]]), pa.array(low[pairs[0], 0] + (pairs[1] << shift)), pa.array(n.astype(np.int64))], ["query_id", "bin", "n"])

    return count


def _final_rows(k: int):
    """Scores at or above each query's k-th highest, of ties at most ``k`` from a block: those with the smallest ids."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, c_ids, scores = _scores_of(row)
                scores[scores < np.frombuffer(row["low"], "<i8")[:, None]] = NOTHING
                q, c = best_of_each_row(scores, c_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[q]), pa.array(c_ids[c]), pa.array(scores[q, c])], ["query_id", "vec_id", "score"])

    return select


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` candidates with the highest inner product, ties to the smaller id.

    Both have ``vec_id`` and ``embedding`` (whole numbers, equally long, as array<double>). Rows of the
    query's own id are no candidates. Returns query_id, rank (from 1), vec_id, score; fewer than ``k``
    rows for a query if there are fewer candidates.
    """
    blocks = store(in_blocks(candidates, CANDIDATE_ROWS), "candidate-blocks")
    norm = lambda df: df.select(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0
    bound = int((norm(queries) * norm(candidates)) ** 0.5) + 2  # no product is larger than the norms allow
    shift = max(0, (2 * bound).bit_length() - BIN_BITS)
    lows = queries.select(F.col("vec_id").alias("query_id"), F.lit(-bound).cast("long").alias("low"))
    while True:
        ranged = queries.join(lows, queries.vec_id == lows.query_id).select("vec_id", "embedding", "low")
        packed = in_blocks(ranged, QUERY_ROWS, "low").withColumnsRenamed({"ids": "q_ids", "matrix": "q_matrix"})
        pairs = blocks.crossJoin(packed)  # blocks of queries against blocks of rows
        if shift < 0:
            found = pairs.mapInArrow(_final_rows(k), "query_id long, vec_id long, score long")
            order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        counts = pairs.mapInArrow(_count_bins(k, shift), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        kth = counts.withColumn("above", above).groupBy("query_id").agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.min("bin")).alias("low"))
        lows = store(kth, "score-ranges")
        shift = -1 if shift == 0 else max(0, shift - BIN_BITS)


def nearest_scaled_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best of all embeddings for every 50th one, by the inner product of components scaled to whole numbers."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    scaled = store(vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(SCALE * x).cast("double"))), "scaled-vectors")
    return top_k(scaled.where("vec_id % 50 = 0"), scaled, 5)
