"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one valid last token: the encoding of the
prefix ends in it. An Aho-Corasick automaton over the vocabulary lists the
tokens that end at each position. The longest one that may follow the last
token of the remaining prefix is the right one, and two tokens may follow each
other if no merge would cross the border between them. Following the stored
tokens back from the end gives the ids, in time linear in the word's length
however long it is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from dealerlake.llm.common import read_table, utf8

#: How byte-level tokenizers cut a text into words before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that every Unicode version sorts into the same class; others are cut by the tokenizer library itself.
SETTLED = re.compile(
    r"[\x00-՗֐-ࢎ࢐-౛ -⁯₠-ꟍ가-퟿-￿\U0001f000-\U0001faff]*"
)
#: A space after another white space, where a cut at the space could split a run of white space.
SPACE_RUN = re.compile(r"\s ")
VOCABULARY_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 200_000


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Memo(dict):
    """Remembers what ``compute`` returned for the keys used last: at least ``limit`` and at most twice as many."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PrefixEncoder:
    """Encodes texts with a byte-level BPE vocabulary given as the content of a tokenizers JSON file."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        as_byte = byte_characters()
        self.ids = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if all(c in as_byte for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.special:
            self.ids.pop(content.encode(), None)
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *((c.encode(), i) for c, i in self.special.items())]:
            self.tokens[i] = token
        vocab = spec["model"]["vocab"]
        self.formed_at, self.halves, self.merge_at = [-1] * len(self.tokens), [(0, 0)] * len(self.tokens), {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merge_at[pair] = rank
            if self.formed_at[whole] < 0:
                self.formed_at[whole], self.halves[whole] = rank, pair
        self.matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matches.add_word(token.decode("latin-1"), (i, len(token)))
        self.matches.make_automaton()
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.library = Tokenizer.from_str(specification).pre_tokenizer
        self.may_follow = _Memo(self._may_follow, 1_000_000)
        self.words = _Memo(self._word, CACHED_WORDS)
        self.after_space = _Memo(self._after_space, CACHED_WORDS)

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether ``right`` stays a token of its own after ``left``: undo merges, latest first, and look for one across the border."""
        left, right = pair
        before = len(self.merge_at)
        while True:
            if self.merge_at.get((left, right), before) < before:
                return False
            a, b = self.formed_at[left], self.formed_at[right]
            if a > b:
                before, left = a, self.halves[left][1]
            elif b >= 0:  # of equal merges the leftmost comes first, so one across the border beats one to its right
                before, right = b + 1, self.halves[right][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        last = [-1] * (len(word) + 1)
        may_follow = self.may_follow
        for end, (token, size) in self.matches.iter(word.decode("latin-1")):  # longest first at each end
            if last[end + 1] < 0:
                start = end + 1 - size
                if not start or (last[start] >= 0 and may_follow[last[start], token]):
                    last[end + 1] = token
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        return np.array(self.encode_word(word.encode()), "<u4").tobytes()

    def _after_space(self, chunk: str) -> bytes:
        return self._word(" " + chunk) if chunk.isalpha() and SETTLED.fullmatch(chunk) else self._words(" " + chunk)

    def _words(self, text: str) -> bytes:
        if SETTLED.fullmatch(text):
            words = WORDS.findall(text)
        else:
            words = [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers.

        Special tokens written out in the text become their ids. A space after a visible
        character always starts a new word, so texts are cut there and each piece looked up.
        """
        out = []
        for part in self.cut_special.split(text) if self.cut_special else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif SPACE_RUN.search(part):
                out.append(self._words(part))
            elif part:
                first, *rest = part.split(" ")
                out.append(self._words(first))
                out.extend(map(self.after_space.__getitem__, rest))
        return b"".join(out)

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of a list of ids; bytes that are no valid text become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace").encode()


_encoders: dict[str, PrefixEncoder] = {}


def encoder_of(specification: str) -> PrefixEncoder:
    """The encoder of a vocabulary, built once in each process."""
    key = hashlib.sha1(specification.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = PrefixEncoder(specification)
    return _encoders[key]


def vocabulary(spark: SparkSession, path: str):
    """The vocabulary file sent to every executor once (about 2 MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, token ids (``ids``, binary, little-endian unsigned 32-bit) and their number; a null text is empty."""
    spec = vocabulary(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec.value)
        for batch in batches:
            ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())], ["id", "ids", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"id {kind}, ids binary, n_tokens long").withColumnRenamed("id", id_column)


def round_trip_digests(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return digests of both instead of the ids themselves.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text). A null text counts as empty.
    """
    spec = vocabulary(docs.sparkSession, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec.value)
        decimal = [str(i) for i in range(len(encoder.tokens))]
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in utf8(batch.column(1)):
                ids = np.frombuffer(encoder.encode((text or b"").decode()), "<u4").tolist()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    out = docs.select(id_column, text_column).mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_column)


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file())
