"""Approximate nearest neighbours by inner product: multiprobe hashing with Gaussian projections.

Vectors get one more component that makes all of them equally long, so the
largest inner product is the smallest distance. Each hash table cuts a few
Gaussian projections (which are 2-stable) into cells, and a bucket is one
combination of cells. From a query's projections follows how likely each
bucket holds a neighbour at the expected distance. The query visits its own
bucket and perturbed ones in this order until the visited ones hold a
neighbour with the wanted probability. Candidates of all tables are ranked
by their exact inner product.

The first search expects the same distance for every query. What it finds tells
each query's own distance, and a second search visits the further buckets that
this one calls for: all of them if fewer neighbours than wanted were found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, store
from dealerlake.llm.vectors import in_blocks, matrix_of, unpack, usable_vectors

QUERY_ROWS, CANDIDATE_ROWS = 512, 4096


@dataclass(frozen=True)
class IndexSettings:
    """Shape of the hash tables."""

    tables: int = 2
    projections: int = 3  # for each table
    cells: int = 6  # for each projection; the outer ones are open
    width: float = 0.75  # of a cell, in standard deviations of a projection
    found: float = 0.97  # wanted chance that some table's visited buckets hold a neighbour
    sample_rows: int = 4000  # vectors that the expected distance is estimated on
    seed: int = 11


@dataclass
class HashIndex:
    """Projections and cell borders; a few kilobytes whatever the number of vectors."""

    settings: IndexSettings
    length: float  # common length of the extended vectors
    cosine: float  # expected between a query and its neighbours in the first search
    directions: np.ndarray  # (dimensions + 1) x (tables * projections)
    shifts: np.ndarray

    def project(self, vectors: np.ndarray, extend: bool) -> np.ndarray:
        """Projections in standard deviations: candidates are extended to the common length, queries scaled to it."""
        if extend:
            rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
            return np.column_stack([vectors, rest]) @ self.directions / self.length
        scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.column_stack([scaled, np.zeros(len(vectors))]) @ self.directions

    def borders(self) -> np.ndarray:
        """Inner cell borders of each projection (rows)."""
        s = self.settings
        return (np.arange(1, s.cells) - s.cells / 2) * s.width + self.shifts[:, None]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in every table (columns); numbers of different tables differ."""
        s = self.settings
        cell = (self.project(vectors, True)[:, :, None] >= self.borders()).sum(2).reshape(len(vectors), s.tables, s.projections)
        return (cell * s.cells ** np.arange(s.projections)).sum(2) + np.arange(s.tables) * s.cells**s.projections

    def visits(self, queries: np.ndarray, cosines: np.ndarray | float) -> np.ndarray:
        """True where a query (row) visits a bucket (column, all tables side by side) for neighbours at its expected cosine."""
        s = self.settings
        cosine = np.broadcast_to(cosines, len(queries))[:, None, None]
        spread = np.sqrt(np.maximum(1 - cosine**2, 1e-4))
        z = (self.borders() - cosine * self.project(queries, False)[:, :, None]) / spread / math.sqrt(2)
        below = np.pad((1 + np.vectorize(math.erf, otypes=[float])(z)) / 2, ((0, 0), (0, 0), (1, 1)), constant_values=((0, 0), (0, 0), (0, 1)))
        chance = np.diff(below, axis=2).reshape(len(queries), s.tables, s.projections, s.cells)
        out = []
        for table in range(s.tables):
            whole = np.ones((len(queries), 1))
            for p in range(s.projections):
                whole = (chance[:, table, p, :, None] * whole[:, None, :]).reshape(len(queries), -1)
            order = np.argsort(-whole, axis=1)
            before = np.cumsum(np.take_along_axis(whole, order, 1), 1) - np.take_along_axis(whole, order, 1)
            visit = np.zeros(whole.shape, bool)
            np.put_along_axis(visit, order, before < 1 - (1 - s.found) ** (1 / s.tables), 1)
            out.append(visit)
        return np.column_stack(out)

    def further_visits(self, queries: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Like ``visits``, without the buckets of the first search; a query with cosine -1 visits one whole table, which holds every vector."""
        more = self.visits(queries, cosines) & ~self.visits(queries, self.cosine)
        more[cosines <= -1] = np.arange(more.shape[1]) < self.settings.cells**self.settings.projections
        return more


def fit_index(vectors: DataFrame, k: int, settings: IndexSettings = IndexSettings()) -> HashIndex | None:
    """Draw the projections, and estimate how close a k-th neighbour is from at most ``sample_rows`` vectors; None without vectors."""
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    longest, count = vectors.agg(F.max(square), F.count("*")).first()
    if not count:
        return None
    length = math.sqrt(longest)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample_rows).toArrow()["embedding"].combine_chunks()
    x = matrix_of(sample)
    cosine = 0.5
    if len(x) > 1:
        scores = x[:500] @ x.T / np.linalg.norm(x[:500], axis=1, keepdims=True) / length
        scores[np.arange(len(scores)), np.arange(len(scores))] = -np.inf
        rank = min(len(x) - 1, max(1, round(k * len(x) / count)))
        cosine = float(np.clip(np.quantile(np.sort(scores, axis=1)[:, -rank], 0.25), 0.05, 0.99))
    rng = np.random.default_rng(settings.seed)
    n = settings.tables * settings.projections
    return HashIndex(settings, length, cosine, rng.normal(size=(x.shape[1] + 1, n)), rng.uniform(-0.5, 0.5, n) * settings.width)


def _best_distinct(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query, where a vector counts once; ties go to the smaller id."""
    order = np.lexsort((-score, vec, query))
    query, vec, score = query[order], vec[order], score[order]
    once = np.append(True, (np.diff(query) != 0) | (np.diff(vec) != 0))[: len(query)]
    query, vec, score = query[once], vec[once], score[once]
    order = np.lexsort((vec, -score, query))
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return query[order], vec[order], score[order]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each pair of rows, always summed in the same order, so that equal vectors score equally."""
    return np.concatenate([np.zeros(0), *((a[i : i + 50_000] * b[i : i + 50_000]).sum(axis=1) for i in range(0, len(a), 50_000))])


def _finalists(scores: np.ndarray, k: int, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores in each row, and of those that rounding may have put just below them."""
    least = np.partition(scores, -k, axis=1)[:, -k] - slack if scores.shape[1] > k else np.full(len(scores), -np.inf)
    return np.nonzero((scores >= least[:, None]) & (scores > -np.inf))


def _search_blocks(k: int, buckets_per_table: int):
    """The ``k`` best candidates of each query in a task's pairs of blocks, looking only into buckets that the query visits.

    Candidates that score below the query's ``least`` are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}  # by block of queries
        for batch in batches:
            for row in batch.to_pylist():
                (q_ids, q), (ids, matrix) = unpack(row["q_ids"], row["q_matrix"]), unpack(row["ids"], row["matrix"])
                bucket = np.frombuffer(row["bucket"], "<i8")
                visits = np.unpackbits(np.frombuffer(row["visits"], np.uint8)).reshape(len(q_ids), -1).astype(bool)
                some = visits[:, np.unique(bucket)].any(axis=1)
                if not some.any():
                    continue
                q_ids, q, visits, least = q_ids[some], q[some], visits[some], np.frombuffer(row["least"], "<f8")[some]
                scores = np.full((len(q_ids), len(ids)), -np.inf)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                    visitors = np.flatnonzero(visits[:, bucket[a]])
                    if len(visitors):
                        scores[visitors, a:b] = q[visitors] @ matrix[a:b].T
                scores[(q_ids[:, None] == ids[None, :]) | (scores < least[:, None])] = -np.inf
                found = [best[row["q_ids"]]] if row["q_ids"] in best else []
                slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(matrix, axis=1).max()
                tables = np.searchsorted(bucket // buckets_per_table, np.arange(bucket[-1] // buckets_per_table + 2))
                for a, b in zip(tables, tables[1:]):  # a vector is in each table once
                    at, column = _finalists(scores[:, a:b], k, slack)
                    for start in range(0, len(at), 200_000):  # many equal vectors make many finalists
                        some_at, some_column = at[start : start + 200_000], column[start : start + 200_000] + a
                        exact = inner_products(q[some_at], matrix[some_column])
                        found = [_best_distinct(*map(np.concatenate, zip(*found, (q_ids[some_at], ids[some_column], exact), strict=True)), k)]
                if not found:
                    continue
                best[row["q_ids"]] = found[0]
        for rows in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int, settings: IndexSettings = IndexSettings()) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each query, by inner product: query_id, rank (from 1), vec_id, score.

    Both have ``vec_id`` and ``embedding`` (equally long arrays of double). A query is no candidate of its
    own; ties go to the smaller id; zero vectors take no part. Every vector is indexed in every table.
    """
    some = F.exists("embedding", lambda x: x != 0)
    vectors, queries = vectors.where(some), queries.where(some)
    index = fit_index(vectors, k, settings)
    if index is None:
        return queries.limit(0).selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0.0D AS score")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bucket = index.buckets(matrix_of(batch.column(1)))
                for table in range(settings.tables):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bucket[:, table])], ["vec_id", "embedding", "bucket"])

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q = unpack(row["ids"], row["matrix"])
                yield asking(ids, q, index.visits(q, index.cosine), np.full(len(ids), -np.inf))

    def visiting_more(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q = unpack(row["ids"], row["matrix"])
                millionths = np.frombuffer(row["millionths"], "<i8")
                visits = index.further_visits(q, millionths / 1e6)
                least = np.where(millionths > -1_000_000, (millionths - 1) / 1e6 * np.linalg.norm(q, axis=1) * index.length, -np.inf)  # just below the k-th score found
                if (some := visits.any(axis=1)).any():
                    yield asking(ids[some], q[some], visits[some], least[some])

    def asking(ids: np.ndarray, q: np.ndarray, visits: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"q_matrix": q.tobytes(), "q_ids": ids.tobytes(), "visits": np.packbits(visits).tobytes(), "least": least.tobytes()}])

    def search(asked: DataFrame) -> DataFrame:
        return blocks.crossJoin(asked).mapInArrow(_search_blocks(k, settings.cells**settings.projections), "query_id long, vec_id long, score double")  # blocks of queries against blocks of rows

    def ranked(found: DataFrame) -> DataFrame:
        merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    entries = vectors.select("vec_id", "embedding").mapInArrow(hashed, "vec_id long, embedding array<double>, bucket long")
    blocks = store(in_blocks(entries.sortWithinPartitions("bucket"), CANDIDATE_ROWS, "bucket"), "hash-buckets")
    visits = "q_matrix binary, q_ids binary, visits binary, least binary"
    first = store(ranked(search(store(in_blocks(queries, QUERY_ROWS).mapInArrow(visiting, visits), "query-blocks"))), "first-neighbours")

    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)) * index.length
    last = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    cosine = F.coalesce(F.col("score") / size, F.lit(-1.0))  # of the k-th neighbour found; -1 if there are fewer
    own = store(queries.join(last, "vec_id", "left").select("vec_id", "embedding", F.floor(cosine * 1_000_000).alias("millionths")), "own-distances")
    asked_again = store(in_blocks(own, QUERY_ROWS, "millionths").mapInArrow(visiting_more, visits), "further-query-blocks")
    return ranked(first.drop("rank").unionByName(search(asked_again)))


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every 20th one."""
    vectors = store(usable_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20)
