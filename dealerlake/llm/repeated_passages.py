"""Passages that repeat across documents, found with compressed full-text indexes.

Every window of 50 words has an anchor: the run of 25 words in it with the
smallest hash. Equal windows have equal anchors, so only stretches of text
whose anchor occurs in several documents can repeat. Each different stretch
is sent once, with others of its anchor, to a shard. The shard builds an
FM-index of its stretches and streams them through it: backward search
gives how much of each window is matched elsewhere, and a full match is
confirmed on the words' hashes. The work follows the amount of shared text,
and a passage that a third of all documents holds is indexed once.

A phrase of 25 words or more with ever different surroundings gives an anchor
with too many different stretches for one shard. The windows of such an anchor
become stretches of their own, anchored by the hash of all their words, so that
only those that really repeat go on, and to different shards.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import CHAIN, mix, read_table, rows_in_slices, store, utf8, word_hashes
from dealerlake.llm.fm_index import LEVELS, FMIndex
from dealerlake.operators.relational import join_splitting_hot_keys

WINDOW_WORDS = 50
STRETCHES_PER_SHARD = 4000
#: What separates words is ASCII white space.
WORD = re.compile(rb"[^ \t-\r]+")
UNCHAIN = np.uint64(pow(int(CHAIN), -1, 2**64))


class RunHashes:
    """Hashes of any run of a document's words, each in constant time."""

    def __init__(self, words: np.ndarray):
        powers = np.cumprod(np.full(len(words), CHAIN))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
        self.scale = np.cumprod(np.full(len(words) + 1, UNCHAIN))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of words ``start`` to ``end`` (exclusive), for each pair."""
        return mix((self.sums[end] - self.sums[start]) * self.scale[start] + (end - start).astype(np.uint64))


def single_windows(words: np.ndarray, parts: list[dict], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window of the stretches ``parts`` as a stretch of its own, in the form that ``stretches`` gives."""
    first = np.concatenate([np.arange(p["first"], p["first"] + p["windows"]) for p in parts])
    content = RunHashes(words).of(first, first + window).view(np.int64)
    return content, content, first, np.ones_like(first)


def stretches(words: np.ndarray, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a document's windows into stretches of one anchor: anchor, content hash, first word, number of windows."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    anchor, runs = window // 2, RunHashes(words)
    at = np.arange(len(words) - anchor + 1)
    least = sliding_window_view(runs.of(at, at + anchor), window - anchor + 1).min(axis=1)
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    count = np.diff(first, append=len(least))
    return least[first].view(np.int64), runs.of(first, first + count + window - 1).view(np.int64), first, count


def _stretch_rows(window: int):
    """The stretches of each text, or the single windows of those that a third column lists."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_slices(batches):
            texts = [word_hashes((t or b"").split()) for t in utf8(batch.column(1))]
            if batch.num_columns == 3:
                found = [single_windows(t, parts, window) for t, parts in zip(texts, batch.column(2).to_pylist(), strict=True)]
            else:
                found = [stretches(t, window) for t in texts]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, columns)], ["doc_id", "anchor", "content", "first", "windows"])

    return rows


def _cut_out(window: int):
    """The words of the wanted stretches (``parts``) of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_slices(batches):
            rows: list[tuple] = []
            for text, parts in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                words = (text or b"").split() if parts else []
                rows += [(p["anchor"], p["content"], b" ".join(words[p["first"] : p["first"] + p["windows"] + window - 1])) for p in parts or ()]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())], ["anchor", "content", "words"])

    return cut


def _search_shard(window: int):
    """For each stretch of a shard, the smallest document id that holds each of its windows."""

    def search(group: pa.Table) -> pa.Table:
        words = [word_hashes(t.split()) for t in group["words"].to_pylist()]
        owner = group["first_id"].to_numpy()
        lengths = np.array([len(w) for w in words])
        text, counts = np.concatenate(words), lengths - window + 1
        begin = np.cumsum(lengths) - lengths
        starts = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        symbols = (text >> np.uint64(64 - LEVELS)).astype(np.uint8)
        matched, at = FMIndex(symbols).matches(symbols, starts, window)
        docs = np.repeat(owner, counts)
        least = docs.copy()
        full = np.flatnonzero(matched == window)
        if len(full):
            exact = RunHashes(text).of(starts[full], starts[full] + window)
            order = np.lexsort((exact, at[full]))
            new = np.concatenate([[True], (np.diff(at[full][order]) != 0) | (exact[order][1:] != exact[order][:-1])])
            smallest = np.minimum.reduceat(docs[full][order], np.flatnonzero(new))
            least[full[order]] = smallest[np.cumsum(new) - 1]
        return pa.table({"anchor": group["anchor"], "content": group["content"], "holders": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(least))})

    return search


def _in_several_documents(found: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs in more than one document."""
    anchors = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    return join_splitting_hot_keys(found, anchors, ["anchor"])


def shared_stretches(docs: DataFrame, window: int = WINDOW_WORDS, per_anchor: int = STRETCHES_PER_SHARD) -> DataFrame:
    """Stretches of ``docs`` (doc_id, text) that may repeat, at most ``per_anchor`` different ones of an anchor."""
    columns = "doc_id long, anchor long, content long, first long, windows long"
    found = store(docs.mapInArrow(_stretch_rows(window), columns), "text-stretches")
    shared = store(_in_several_documents(found), "shared-stretches")
    crowded = shared.select("anchor", "content").distinct().groupBy("anchor").count().where(F.col("count") > per_anchor)
    crowded = store(crowded.select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        return shared
    parts = shared.join(crowded, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("parts"))
    parts = store(parts, "crowded-parts")  # its size tells Spark whether the texts need a shuffle
    windows = store(docs.join(parts, "doc_id").select("doc_id", "text", "parts").mapInArrow(_stretch_rows(window), columns), "crowded-windows")
    return shared.join(crowded, "anchor", "left_anti").unionByName(_in_several_documents(windows))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, per_anchor: int = STRETCHES_PER_SHARD) -> DataFrame:
    """Windows of ``window`` words in ``docs`` (doc_id, text) that a document with a smaller id holds too.

    Words are what ASCII white space separates. Returns ``doc_id`` and ``starts``, the word numbers at which
    such windows begin, for documents that have any. ``per_anchor`` bounds what one shard must hold; it does not
    change the result.
    """
    docs = docs.select("doc_id", "text")
    shared = shared_stretches(docs, window, per_anchor)
    distinct = store(shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_id")), "distinct-stretches")
    places = shared.join(distinct.withColumnRenamed("first_id", "doc_id"), ["anchor", "content", "doc_id"])
    places = places.groupBy("doc_id", "anchor", "content").agg(F.min("first").alias("first"), F.first("windows").alias("windows"))
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "first", "windows")).alias("parts"))
    cut = docs.join(wanted, "doc_id", "left").select("text", "parts").mapInArrow(_cut_out(window), "anchor long, content long, words binary")
    # a left join, so that the shuffled texts can serve a caller's left join with the result as well
    shards = max(1, math.ceil(distinct.count() / STRETCHES_PER_SHARD))
    sent = cut.join(distinct, ["anchor", "content"]).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    holders = sent.groupBy("shard").applyInArrow(_search_shard(window), "anchor long, content long, holders array<long>")
    marked = shared.join(holders, ["anchor", "content"])
    earlier = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), F.col("first") + i)), lambda i: i.isNotNull())
    hits = marked.select("doc_id", earlier.alias("starts")).where(F.size("starts") > 0)
    return hits.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def kept_words(n_words: int, starts: list[int] | None, window: int = WINDOW_WORDS) -> np.ndarray:
    """True for each word that no repeated window covers."""
    edges = np.zeros(n_words + 1, np.int64)
    if starts:
        at = np.unique(np.array(starts))
        edges[at] += 1
        edges[at + window] -= 1
    return np.cumsum(edges)[:-1] == 0


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; every other column passes through.

    The first document, by id, that holds a passage keeps it. White space around kept words stays as it is;
    a text without repeats is unchanged.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for text, starts in zip(texts, repeats, strict=True):  # one text at a time
            if starts.is_valid and text.is_valid:
                text = text.as_py().encode()
                words = list(WORD.finditer(text))
                kept = kept_words(len(words), starts.as_py(), window)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
                out.append(b"\n".join(text[words[a].start() : words[b - 1].end()] for a, b in edges.reshape(-1, 2).tolist()).decode())
            else:
                out.append(None)  # the caller keeps the text as it is
        return pa.array(out, pa.string())

    repeats = repeated_windows(docs, window).select(F.col("doc_id").alias("_holder"), F.col("starts").alias("_starts"))
    text = F.when(F.col("_starts").isNull(), F.col("text")).otherwise(cut("text", "_starts"))
    return docs.join(repeats, F.col("doc_id") == F.col("_holder"), "left").select(*(text.alias(c) if c == "text" else c for c in docs.columns))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds: doc_id, n_words, n_removed, kept_sha256."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_slices(batches):
            rows = []
            for text, starts in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                kept = [w for w, k in zip(words, kept_words(len(words), starts).tolist(), strict=True) if k] if starts else words
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.join(repeated_windows(docs), "doc_id", "left").mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
