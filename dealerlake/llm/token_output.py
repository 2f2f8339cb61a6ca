"""Packed token-id matrices for training: fixed-length rows of ids with segment boundaries and position resets.

Documents are tokenized and packed where they are read, buffer by buffer, so
no text or id is shuffled. Within a buffer the longest pieces go first, each
into the fullest row that still holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealerlake.llm.binpack import best_fit_decreasing
from dealerlake.llm.bpe import tokenizer_file, vocabulary
from dealerlake.llm.common import read_table
from dealerlake.llm.packing import piece_bounds
from dealerlake.llm.token_ids import token_ids_of

ROW_TOKENS = 2048
BUFFER_TOKENS = 8_000_000
END_ID = 50_256


def _matrix_rows(buffer: list[tuple[int, int, np.ndarray]], capacity: int, pad_id: int) -> pa.RecordBatch:
    """The rows that hold the buffered pieces (doc_id, start in the document, ids)."""
    lengths = np.array([len(ids) for *_, ids in buffer], np.int64)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    order = np.lexsort((offsets, bins))
    n_rows = int(bins.max()) + 1
    first = np.searchsorted(bins[order], np.arange(n_rows + 1))
    used = np.bincount(bins, lengths, n_rows).astype(np.int32)
    ids = np.full((n_rows, capacity), pad_id, "<u4")
    ids[np.arange(capacity) < used[:, None]] = np.concatenate([buffer[i][2] for i in order.tolist()])
    bounds = np.insert((offsets + lengths)[order], first[:-1], 0).astype(np.int32)  # each row's segment ends after a 0
    at = pa.array(first.astype(np.int32))
    of = lambda k: pa.ListArray.from_arrays(at, pa.array([buffer[i][k] for i in order.tolist()], pa.int64()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([r.tobytes() for r in ids], pa.binary()),
            pa.ListArray.from_arrays(at, pa.array(offsets[order].astype(np.int32))),
            pa.ListArray.from_arrays(pa.array((first + np.arange(n_rows + 1)).astype(np.int32)), pa.array(bounds)),
            of(0),
            of(1),
            pa.array(used),
        ],
        ["input_ids", "position_resets", "cu_seqlens", "doc_ids", "starts", "n_tokens"],
    )


def packed_matrix(docs: DataFrame, vocabulary_path: str, capacity: int = ROW_TOKENS, end_id: int = END_ID, buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Rows of ``capacity`` token ids that together hold every token of every document once.

    Needs columns doc_id and text. Each document ends in ``end_id``; null and empty texts are that one
    token. Longer documents are cut into pieces without loss. Columns of a row:

    * ``input_ids``: ``capacity`` little-endian unsigned 32-bit integers; unused places at the end hold ``end_id``
    * ``position_resets``: the places where a segment starts and positions begin again at 0
    * ``cu_seqlens``: 0 and then the end of each segment
    * ``doc_ids``, ``starts``: each segment's document and the tokens of that document before it
    * ``n_tokens``: places used
    """
    spec = vocabulary(docs.sparkSession, vocabulary_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, buffer, held = token_ids_of(spec.value), [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id))
                buffer += [(doc, s, ids[s : s + n]) for s, n in piece_bounds(len(ids), capacity)]
                held += len(ids)
                if held >= buffer_tokens:
                    yield _matrix_rows(buffer, capacity, end_id)
                    buffer, held = [], 0
        if buffer:
            yield _matrix_rows(buffer, capacity, end_id)

    columns = "input_ids binary, position_resets array<int>, cu_seqlens array<int>, doc_ids array<long>, starts array<long>, n_tokens int"
    return docs.select("doc_id", "text").mapInArrow(pack, columns)


def packed_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id matrices of all documents, 2048 tokens a row."""
    return packed_matrix(read_table(spark, folder, "documents"), tokenizer_file())
