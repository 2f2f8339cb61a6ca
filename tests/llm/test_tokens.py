"""Encoding, packing and token matrices against the tokenizers library and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dealerlake.llm import packing, token_output
from dealerlake.llm.binpack import best_fit_decreasing, bins_needed
from dealerlake.llm.bpe import PrefixEncoder, round_trip_digests, tokenizer_file
from dealerlake.llm.token_ids import TokenIds

LETTERS = [*"ab cdeé\n\t  '!?1²½_-", "<|endoftext|>", " ", "\x1c", "\x85", "漢", "😀", "́", "'ll", "'s", "\U00012345", "\r\n", "ß", "aaaa", " the"]


@pytest.fixture(scope="module")
def specification():
    with open(tokenizer_file(), encoding="utf-8") as file:
        return file.read()


def odd_texts(n):
    rng = random.Random(5)
    return ["", " ", "x" * 5000, *("".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(n))]


def test_ids_equal_the_library_and_decode_to_the_text(specification):
    own, fast, library = PrefixEncoder(specification), TokenIds(specification), Tokenizer.from_str(specification)
    for text in odd_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert fast.encode(text).tolist() == ids
        assert own.decode(ids).decode() == text


def test_digests_of_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "ids"), (2, "", "x"), (3, "one two", "y"), (3, "one two", "y")], "doc_id long, text string, n_tokens string")
    rows = sorted(round_trip_digests(docs, tokenizer_file()).collect())
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in rows[:2]] == [(1, 0, empty, empty), (2, 0, empty, empty)]
    assert rows[2] == rows[3] and rows[2]["decoded_sha256"] == hashlib.sha256(b"one two").hexdigest()
    assert round_trip_digests(docs.limit(0), tokenizer_file()).count() == 0


def test_best_fit_keeps_to_the_capacity_and_the_lower_bound_holds():
    rng = np.random.default_rng(2)
    for n in (1, 7, 400):
        lengths = rng.integers(1, 101, n)
        bins, offsets = best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100
        assert bins_needed(lengths, 100) <= bins.max() + 1
        ends = sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist(), strict=True))
        assert all(o + w == o2 for (b, o, w), (b2, o2, _) in zip(ends, ends[1:]) if b == b2)
    assert bins_needed(np.array([51] * 9), 100) == 9  # no two fit together, which their sum alone doesn't tell


def test_packing_places_every_token_once_in_few_sequences(spark):
    rng = random.Random(3)
    docs = [(i, "word " * rng.randint(0, 150)) for i in range(300)] + [(300, None), (301, "w " * 700), (301, "w " * 700)]
    pieces = packing.document_pieces(spark.createDataFrame(docs, "doc_id long, text string"), tokenizer_file(), capacity=200)
    rows = packing.pack_pieces(pieces, capacity=200, pieces_per_task=40).collect()
    assert len(rows) == pieces.count()
    at = defaultdict(list)
    for r in rows:
        at[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in at.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 200
    assert len(at) <= 1.02 * bins_needed(np.array([r["length"] for r in rows]), 200) + 1
    null = next(r for r in rows if r["doc_id"] == 300)
    assert (null["length"], null["ids_crc32"]) == (1, zlib.crc32(bytes(4)))
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_no_task_packs_far_more_pieces_than_its_share(spark):
    lengths = np.random.default_rng(7).integers(400, 900, 4000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    rows = packing.pack_pieces(pieces, capacity=2048, pieces_per_task=500).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    by_task = Counter(r["sequence_id"] >> 28 for r in rows)
    assert max(by_task.values()) <= 1000
    assert len({r["sequence_id"] for r in rows}) <= 1.02 * len(set(best_fit_decreasing(np.array(lengths), 2048)[0]))


def test_matrices_hold_every_document_whole(spark, specification):
    docs = [(1, "a short text"), (2, None), (3, "long " * 300), (3, "long " * 300), (4, "")]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, n_tokens int")
    rows = token_output.packed_matrix(frame, tokenizer_file(), capacity=64, buffer_tokens=400).collect()
    found, encoder = [], TokenIds(specification)
    for r in rows:
        ids = np.frombuffer(r["input_ids"], "<u4")
        assert len(ids) == 64 and r["cu_seqlens"][0] == 0 and r["cu_seqlens"][-1] == r["n_tokens"]
        assert r["position_resets"] == r["cu_seqlens"][:-1]
        assert set(ids[r["n_tokens"] :].tolist()) <= {token_output.END_ID}
        found += [(d, s, ids[a:b].tolist()) for d, s, a, b in zip(r["doc_ids"], r["starts"], r["position_resets"], r["cu_seqlens"][1:], strict=True)]
    expected = []
    for doc, text in docs:
        ids = [*encoder.encode(text or "").tolist(), token_output.END_ID]
        expected += [(doc, s, ids[s : s + n]) for s, n in packing.piece_bounds(len(ids), 64)]
    assert sorted(found) == sorted(expected)
    assert token_output.packed_matrix(frame.limit(0), tokenizer_file()).count() == 0
