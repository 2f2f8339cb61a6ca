"""Exact k-means on integer vectors, with zone maps along a Hilbert curve.

1. Vectors are put in the order of a Hilbert curve through their space and packed
   into blocks. Neighbours on the curve are close in space, so a block's box, the least
   and greatest value of each component, is small. Blocks, boxes and sums are stored once.
2. In each round the box alone tells which centroids can be nearest to any vector of
   a block. Where one is left, the block's stored sum is all that the round needs.
   The others are compared with their few candidates in one matrix product.
3. Only counts and sums for each centroid leave a task.

All arithmetic is on integers, so a result depends neither on the order of the rows nor on the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, store
from dealerlake.llm.vectors import matrix_of, usable_vectors

#: Scaled components must stay below this, so that a squared distance of 64 components fits 64 bits.
LARGEST = 2**27


@dataclass(frozen=True)
class ClusterSettings:
    """Shape of the clustering."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64  # a component x counts as the integer floor(scale * x)
    seed: int = 1  # the first centroids are the vectors with the smallest sha256 of "seed:id"
    block_rows: int = 1024
    curve_bits: int = 3  # for each component


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row on a Hilbert curve, as bytes that sort like it. Components are integers below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and exchanges,
    then Gray-code what is left.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            exchange = np.where(reflect, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(reflect, below, exchange)
            axis ^= exchange
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= ((axes[-1] >> level) & 1) * ((1 << level) - 1)
    axes ^= turned
    levels = np.stack([(axes >> level) & 1 for level in range(bits - 1, -1, -1)])  # bits x components x rows
    packed = np.packbits(levels.reshape(-1, axes.shape[1]).astype(np.uint8), axis=0).T
    return [row.tobytes() for row in packed]


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows and centroids."""
    largest = max(int(np.abs(rows).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    exact = np.float64 if 4 * largest**2 * rows.shape[1] < 2**53 else np.int64  # whole numbers in doubles are exact up to there
    a, b = rows.astype(exact), centroids.astype(exact)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a point of the box, in ascending order.

    One centroid near the box is the yardstick. Another drops out if even at the box's most favourable corner it is farther.
    """
    yardstick = centroids[squared_distances((low + high)[None, :] // 2, centroids)[0].argmin()]
    towards = centroids - yardstick
    lead = 2 * np.maximum(low * towards, high * towards).sum(1) + (yardstick**2).sum() - (centroids**2).sum(1)
    return np.flatnonzero(lead >= 0)


def _spread(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each component; they only shape the curve."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, dimensions))
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch.column(0)).astype(float)
                total += [np.full(dimensions, len(x)), x.sum(0), (x * x).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), *map(pa.array, total)], ["component", "n", "total", "squares"])

    rows = vectors.select("cells").mapInArrow(sums, "component long, n double, total double, squares double")
    rows = rows.groupBy("component").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("component").collect()  # one row for each component
    n, total, squares = np.array([r[1:] for r in rows]).reshape(-1, 3).T
    mean = total / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0)) + 1e-9


def _blocks(vectors: DataFrame, settings: ClusterSettings) -> DataFrame:
    """Vectors packed along the curve: ids, matrix, box (low, high) and componentwise sum of each block."""
    mean, deviation = _spread(vectors, settings.dimensions)
    top = 2**settings.curve_bits - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = (matrix_of(batch.column(1)) - mean) / deviation * (top + 1) / 4 + (top + 1) / 2
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(np.clip(np.floor(steps), 0, top), settings.curve_bits))], ["vec_id", "cells", "curve"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, settings.block_rows):
                part = batch.slice(start, settings.block_rows)
                x = matrix_of(part.column(1)).astype("<i8")
                parts = part.column(0).to_numpy().astype("<i8"), x, x.min(0), x.max(0), x.sum(0)
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], ["ids", "matrix", "low", "high", "total"])

    placed = vectors.mapInArrow(place, "vec_id long, cells array<long>, curve binary")
    ordered = placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")  # the id spreads equal vectors
    return ordered.select("vec_id", "cells").mapInArrow(pack, "ids binary, matrix binary, low binary, high binary, total binary")


def _assign(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number) and squared distance of each vector in a block."""
    near = candidates(np.frombuffer(row["low"], "<i8"), np.frombuffer(row["high"], "<i8"), centroids)
    distances = squared_distances(np.frombuffer(row["matrix"], "<i8").reshape(-1, centroids.shape[1]), centroids[near])
    best = distances.argmin(1)
    return near[best], distances[np.arange(len(best)), best]


def _sums(centroids: np.ndarray):
    """Number and componentwise sum of the vectors nearest to each centroid, over one task's blocks."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                near = candidates(np.frombuffer(row["low"], "<i8"), np.frombuffer(row["high"], "<i8"), centroids)
                if len(near) == 1:
                    total[near[0]] += np.append(np.frombuffer(row["total"], "<i8"), len(row["matrix"]) // 8 // width)
                    continue
                cluster, _ = _assign(row, centroids)
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                x = np.frombuffer(row["matrix"], "<i8").reshape(-1, width)[order]
                total[present] += np.column_stack([np.add.reduceat(x, first), np.diff(first, append=len(x))])
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places // (width + 1)), pa.array(places % (width + 1)), pa.array(total.ravel())], ["cluster", "component", "total"])

    return sums


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = blocks.mapInArrow(_sums(centroids), "cluster long, component long, total long")
    rows = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()  # clusters * (dimensions + 1) rows
    total = {(r["cluster"], r["component"]): int(r["total"]) for r in rows}
    out, width = centroids.copy(), centroids.shape[1]
    for c in range(len(out)):
        if n := total.get((c, width), 0):
            out[c] = [total[c, i] // n for i in range(width)]
    return out


def cluster_vectors(embeddings: DataFrame, settings: ClusterSettings = ClusterSettings()) -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of each vector (``vec_id, cluster, distance``), and the centroids.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Left out are vectors that are null, of another
    length, or hold null, non-finite or (from 2**27 after scaling) huge components. Repeated rows count as often as
    they occur. With fewer vectors than clusters, each is a centroid; without any, the result is empty.
    """
    fits = (F.size("embedding") == settings.dimensions) & F.forall("embedding", lambda x: F.abs(x * settings.scale) < LARGEST)
    cells = F.transform("embedding", lambda x: F.floor(x * settings.scale))
    vectors = store(usable_vectors(embeddings).where(fits).select("vec_id", cells.alias("cells")), "integer-vectors")
    chosen = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(chosen, "cells").limit(settings.clusters).collect()
    centroids = np.array([r["cells"] for r in first], np.int64).reshape(-1, settings.dimensions)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    blocks = store(_blocks(vectors, settings), "vector-blocks")
    for _ in range(settings.rounds):
        centroids = _moved(blocks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance = _assign(row, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["ids"], "<i8")), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.select("ids", "matrix", "low", "high").mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids


def cluster_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    found = store(found, "vector-clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)]
    per_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
