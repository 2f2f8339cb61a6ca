"""Packing of tokenized documents into as few fixed-length sequences as possible, certified by lower bounds.

Each partition packs its pieces best fit first and compares the sequences it
used with a lower bound. A partition that meets its bound gives up only its
emptiest sequence. The others give up all partly filled ones. The next round
deals these pieces over as many partitions as they need and packs them again. Whole sequences
move together, so a round can always keep what it was given and never gets worse.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.binpack import best_fit_decreasing, bins_needed
from dealerlake.llm.bpe import tokenizer_file, vocabulary
from dealerlake.llm.common import read_table, rows_in_slices, store
from dealerlake.llm.token_ids import token_ids_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PIECES_PER_TASK = 100_000
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def piece_bounds(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document: only the first is shorter than ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)] if n_tokens else []
    return [(s, first if s == 0 else capacity) for s in starts]


def document_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut documents longer than a sequence.

    Returns doc_id, piece, start, length and ids_crc32 (of the piece's little-endian 32-bit ids).
    Every document ends in ``end_id``, so null and empty texts have one token.
    """
    spec = vocabulary(docs.sparkSession, vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids_of(spec.value)
        for batch in rows_in_slices(batches):
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                rows += [(doc, k, s, n, zlib.crc32(ids[s : s + n].tobytes())) for k, (s, n) in enumerate(piece_bounds(len(ids), capacity))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(PIECES)], schema=PIECES)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _pack_partition(capacity: int, round_number: int):
    """Pack what one task is given; ``open`` marks the pieces to be packed again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found) if (found := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        before = table["sequence_id"].to_numpy(zero_copy_only=False)
        used = int(bins.max()) + 1
        number = (np.int64(round_number) << 56) + (np.int64(TaskContext.get().partitionId()) << 28)
        sequence = number + bins
        if round_number and len(np.unique(before)) <= used:
            used, sequence, offsets = len(np.unique(before)), before, table["offset"].to_numpy()
        place, filled = _fill(sequence, lengths)
        certified = used == bins_needed(lengths, capacity)
        again = place == np.argmin(filled) if certified else filled[place] < capacity
        columns = {"sequence_id": pa.array(sequence), "offset": pa.array(offsets), "open": pa.array(again)}
        for name, values in columns.items():
            table = table.set_column(table.schema.get_field_index(name), name, values)
        yield from table.to_batches(max_chunksize=10_000)

    return pack


def _fill(sequence: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the index of its sequence, and the tokens in each sequence."""
    _, place = np.unique(sequence, return_inverse=True)
    return place, np.bincount(place, lengths).astype(np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, start, length, ids_crc32) of at most ``capacity`` tokens.

    A task packs about ``pieces_per_task`` pieces. Ends when one task has packed all that the partitions gave up,
    or when exchanging pieces between several partitions saves no more sequences.
    """
    waiting = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("open"))
    left, given, tasks, done, round_number = pieces.count(), 0, None, [], 0
    while left:
        needed = math.ceil(left / pieces_per_task)
        exchanged = tasks is not None and 2 * needed > tasks + 1
        tasks = needed
        key = F.xxhash64("doc_id", "piece") if round_number == 0 else F.xxhash64("sequence_id", F.lit(round_number))
        dealt = waiting.coalesce(1) if tasks == 1 else waiting.repartition(tasks, key)
        packed = store(dealt.mapInArrow(_pack_partition(capacity, round_number), waiting.schema), "packed-pieces")
        waiting = packed.where("open")
        ended = tasks == 1 or (exchanged and packed.select("sequence_id").distinct().count() == given)
        left, given = (0, 0) if ended else waiting.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        done.append(packed.where("not open") if left else packed)
        round_number += 1
    out = done[0] if done else waiting
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("open")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its sequence and the offset there.

    Needs columns doc_id and text; others are ignored. Repeated rows are packed as often as they occur.
    """
    return pack_pieces(store(document_pieces(docs, vocabulary_path, capacity), "document-pieces"), capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
