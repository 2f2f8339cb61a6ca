"""Groups of near-duplicate documents: MinHash banding, signature comparison, exact confirmation, components.

1. Each document is a set of hashed word shingles. Minima of many universal hash
   functions over the set are its signature; runs of minima, the bands, are bucket keys.
2. Documents with equal sets collapse into one, and so do buckets with equal members.
3. Each document is compared with the smallest one that it shares a bucket with. This
   connects most near-copies at the cost of one comparison each.
4. Only buckets whose documents are not all connected by then are searched for further
   links. Signatures tell which pairs may be similar enough, and their full sets decide.
   Connected pairs are skipped, so n documents yield fewer than n links. Large buckets
   are split, and each two parts are compared in a task.
5. The links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import mix, read_table, rows_in_slices, sequence_hashes, store, utf8, word_hashes
from dealerlake.llm.components import connected_components
from dealerlake.operators.relational import join_splitting_hot_keys, rows_that_may_match


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and shape of the signatures. With these, a pair at the limit is missed once in 5,000 or less."""

    percent: int = 80  # smallest Jaccard similarity of a link
    words: int = 5  # of a shingle
    bands: int = 36
    rows: int = 7  # minima of a band
    part_shingles: int = 400_000  # a bucket with more shingles or documents is split into parts of about this size
    part_documents: int = 4_000
    seed: int = 3


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z in lower case; a shorter text is one shingle, an empty one none."""
    found = word_hashes((text or b"").lower().split())
    if 0 < len(found) < words:
        return mix(sequence_hashes(found, len(found)) + np.uint64(len(found)))
    return np.unique(sequence_hashes(found, words))


class Signatures:
    """Minima of universal hash functions (multiply, add, keep the upper half)."""

    def __init__(self, settings: NearDuplicateSettings):
        rng = np.random.default_rng(settings.seed)
        self.shape = settings.bands, settings.rows
        n = settings.bands * settings.rows
        self.factors = rng.integers(0, 2**63, (n, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = rng.integers(0, 2**63, (n, 1), np.uint64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The signature of a set that is not empty."""
        least = np.full(len(self.factors), np.iinfo(np.uint64).max)
        for at in range(0, len(shingles), 512):
            hashed = shingles[None, at : at + 512] * self.factors
            hashed += self.shifts
            np.minimum(least, hashed.min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)

    def bands(self, signature: np.ndarray) -> np.ndarray:
        """One bucket key for each band."""
        parts = signature.reshape(self.shape).astype(np.uint64)
        key = np.arange(self.shape[0], dtype=np.uint64)
        for column in parts.T:
            key = mix(key + column * np.uint64(0x9E3779B97F4A7C15))
        return key.view(np.int64)


def _describe(settings: NearDuplicateSettings):
    """Set size, digest of the set, and bucket keys of each text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(settings)
        for batch in rows_in_slices(batches):
            sizes, digests, bands = [], [], []
            for text in utf8(batch.column(1)):
                shingles = shingle_set(text, settings.words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(signatures.bands(signatures.of(shingles)) if len(shingles) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "content", "bands"])

    return describe


def confirmed_links(sets: list[np.ndarray], signatures: np.ndarray, percent: int, other_part: np.ndarray | None = None, component: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what is similar enough: fewer than there are sets, and none within a component found before.

    ``other_part``: compare only pairs of which exactly one is marked. ``component``: sets with equal values are
    connected from the start. Each set is compared with those that it is not connected to yet, so no list of pairs
    is kept. Pairs whose signatures reach the limit come first, as they connect most sets; then those down to four
    standard errors below it.
    """
    n, limit = signatures.shape[1], percent / 100
    sizes = np.array([len(s) for s in sets])
    component, links = np.arange(len(sets)) if component is None else component.copy(), []
    for least, below in ((limit, np.inf), (limit - 4 * (limit * (1 - limit) / n) ** 0.5, limit)):
        for i in range(len(sets) - 1):
            others = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
            if other_part is not None:
                others = others[other_part[others] != other_part[i]]
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            same = (signatures[others] == signatures[i]).mean(axis=1)
            near = (same >= least) & (same < below)
            for j in others[near][np.argsort(-same[near], kind="stable")].tolist():
                if component[i] != component[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        component[component == component[j]] = component[i]
                        links.append((i, j))
    return links


def _link_parts(settings: NearDuplicateSettings):
    """Links between the components of a part of a bucket, or between those of two parts."""

    def link(group: pa.Table) -> pa.Table:
        signatures = Signatures(settings)
        group = group.sort_by("doc_id")
        component, part = group["component"].to_numpy(), group["part"].to_numpy()
        sets = [shingle_set(t, settings.words) for t in utf8(group["text"].combine_chunks())]
        other_part = part == part.max() if part.min() != part.max() else None
        links = confirmed_links(sets, np.stack([signatures.of(s) for s in sets]), settings.percent, other_part, component)
        return pa.table({"u": pa.array([component[i] for i, _ in links], pa.int64()), "v": pa.array([component[j] for _, j in links], pa.int64())})

    return link


def _parts(settings: NearDuplicateSettings):
    """Into how many parts a group of documents is split."""
    return F.ceil(F.greatest(F.sum("n_shingles") / settings.part_shingles, F.count("*") / settings.part_documents)).cast("int")


def _hub_links(members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links ``u, v`` between documents and the smallest one that each shares a bucket with."""
    tried = members.where("doc_id > hub").groupBy("doc_id", "n_shingles").agg(F.min("hub").alias("hub"))
    parts = tried.groupBy("hub").agg(_parts(settings).alias("parts"))
    others = join_splitting_hot_keys(tried, parts, ["hub"]).select("hub", (F.pmod(F.xxhash64("doc_id"), "parts") + 1).cast("int").alias("slice"), "doc_id")
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(1), "parts")).alias("slice"), F.col("hub").alias("doc_id"))
    part = F.when(F.col("doc_id") == F.col("hub"), 0).otherwise(1).alias("part")
    met = others.unionByName(hubs).join(texts, "doc_id").select("hub", "slice", part, "doc_id", F.col("doc_id").alias("component"), "text")
    return met.groupBy("hub", "slice").applyInArrow(_link_parts(settings), "u long, v long")


def _bucket_links(members: DataFrame, components: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links ``u, v`` between components (``id, component``) with documents in the same bucket."""
    labelled = members.join(components, members.doc_id == components.id, "left").withColumn("component", F.coalesce("component", "doc_id")).drop("id")
    open_buckets = labelled.groupBy("band").agg(_parts(settings).alias("parts"), F.min("component").alias("least"), F.max("component").alias("most"))
    placed = join_splitting_hot_keys(labelled, open_buckets.where("least < most"), ["band"])
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = placed.select("band", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "doc_id", "component").join(texts, "doc_id")
    return met.groupBy("band", "a", "b").applyInArrow(_link_parts(settings), "u long, v long")


def near_duplicate_groups(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text); other columns are ignored.

    Documents are linked if their shingle sets' Jaccard similarity is ``percent`` or more. ``component_id`` is
    the smallest doc_id that links lead to. Null and empty texts have no shingles and are alone.
    """
    docs = docs.select("doc_id", "text")
    described = store(docs.mapInArrow(_describe(settings), "doc_id long, n_shingles long, content binary, bands array<long>"), "signatures")
    contents = store(described.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    one_each = described.join(contents, (described.doc_id == contents.first_id) & (described.content == contents.content), "left_semi")
    entries = one_each.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    members = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"), members.alias("members")).where("n > 1")
    buckets = buckets.groupBy("hub", "n", "members").agg(F.min("band").alias("band")).select("band", "hub")
    members = store(join_splitting_hot_keys(entries, buckets, ["band"]), "bucket-members")
    # Most texts are in no bucket. The few of them that pass are left out by the joins with members.
    texts = store(rows_that_may_match(docs, members, "doc_id"), "bucket-texts")

    near_hubs = connected_components(_hub_links(members, texts, settings))
    joined = connected_components(_bucket_links(members, near_hubs, texts, settings)).select(F.col("id").alias("component"), F.col("component").alias("least"))
    groups = near_hubs.unionByName(joined.select(F.col("component").alias("id"), "component"))
    groups = join_splitting_hot_keys(groups, joined, ["component"], "left").select("id", F.coalesce("least", "component").alias("component"))

    known = contents.join(groups, contents.first_id == groups.id, "left").select("content", F.coalesce("component", "first_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.join(known, "content", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85: doc_id, n_shingles, component_id, kept."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), NearDuplicateSettings(percent=85))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
