"""Phrases whose words occur together far more often than apart, per language.

1. Every word is counted once over the corpus.
2. Every position in a text starts a suffix of up to three words. Each task merges
   its equal suffixes and sends them on by their two leading words. Pairs of words
   that are both very frequent are spread by their third word as well.
3. What meets in one place is sorted by multikey quicksort: three-way partitions by
   the first word, the equal part by the next one, and so on. The size of an equal part is
   the number of times its phrase occurs. Parts below the least count are left at once.
4. A phrase's score compares its count with those of the two parts it can be cut into.

Words travel as 64-bit hashes and get their text back at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.common import mix, read_table, store, utf8, word_hashes
from dealerlake.operators.relational import join_splitting_hot_keys

#: Characters that end a piece of text: phrases do not reach across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_SPACES = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
_BREAK, _NOTHING = (np.uint64(xxhash.xxh3_64_intdigest(w)) for w in (b"\n", b""))
PHRASE_WORDS = 3
BLOCK_WORDS = 1_000_000  # words that a task merges at a time
HOT_WORDS = 1_000_000  # most words that can count as very frequent


@dataclass(frozen=True)
class CollocationSettings:
    """Which phrases are reported."""

    least_count: int = 10
    covered_percent: int = 50  # a phrase goes if a longer one around it has this share of its count
    phrases: int = 2000  # reported for each language
    words_per_shard: int = 500_000  # suffixes sorted in one place, about


def _words_of(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words with breaks and gaps between them, their hashes (0 for a break), and each text's number of entries."""
    words, lengths = [], []
    for text in texts:
        found = (text or b"").lower().translate(_TO_SPACES).replace(b"\n", b" \n ").split(b" ")
        found.append(b"\n")
        words += found
        lengths.append(len(found))
    hashes = word_hashes(words)
    hashes[hashes == _BREAK] = 0
    return words, hashes, np.array(lengths, np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, list[str]]]:
    """Words, keys (0 for a break), and each text's entries and language, for about ``BLOCK_WORDS`` words at a time.

    A key is the hash of a word and its language. Gaps have the hash of the empty word.
    """
    texts, languages, held = [], [], 0

    def block():
        words, hashes, lengths = _words_of(texts)
        salt = mix(word_hashes([lang.encode() for lang in languages]))
        keys = np.where(hashes == 0, hashes, np.where(hashes == _NOTHING, hashes, mix(hashes + np.repeat(salt, lengths))))
        return words, keys, lengths, list(languages)

    for batch in batches:
        for text, language in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            texts.append(text)
            languages.append(language)
            held += len(text or b"") // 6 + 1
            if held >= BLOCK_WORDS:
                yield block()
                texts, languages, held = [], [], 0
    if texts:
        yield block()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of a block with its language, key and count."""
    for words, keys, lengths, languages in _blocks(batches):
        real = np.flatnonzero((keys != 0) & (keys != _NOTHING))
        distinct, first, count = np.unique(keys[real], return_index=True, return_counts=True)
        at = real[first]
        text = np.searchsorted(np.cumsum(lengths), at, side="right")
        for start in range(0, len(at), 50_000):
            part = slice(start, start + 50_000)
            columns = [pa.array([languages[i] for i in text[part]], pa.string()), pa.array([words[i] for i in at[part]], pa.binary()).cast(pa.string()), pa.array(distinct[part].view(np.int64)), pa.array(count[part])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])


def _send_suffixes(shards: int, hot: np.ndarray):
    """Different suffixes of two or three words of a block with their counts, packed by the shard that sorts them.

    ``hot``: keys of very frequent words. Suffixes that begin with two of them are ``spread`` by all three words.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, _, _ in _blocks(batches):
            keys = np.append(keys[keys != _NOTHING], np.zeros(PHRASE_WORDS - 1, np.uint64))
            suffixes = np.stack([keys[i : len(keys) - PHRASE_WORDS + 1 + i] for i in range(PHRASE_WORDS)])
            suffixes = suffixes[:, (suffixes[0] != 0) & (suffixes[1] != 0)]
            if not suffixes.shape[1]:
                continue
            suffixes = suffixes[:, np.lexsort(suffixes[::-1])]
            new = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(0)))
            count, suffixes = np.diff(new, append=suffixes.shape[1]), suffixes[:, new]
            spread = np.isin(suffixes[0], hot) & np.isin(suffixes[1], hot) if len(hot) else np.zeros(len(new), bool)
            route = mix(suffixes[0] + mix(suffixes[1])) + np.where(spread, mix(suffixes[2] + np.uint64(1)), np.uint64(0))
            place = ((mix(route) % np.uint64(shards)).astype(np.int64) * 2 + spread).astype(np.uint16 if shards < 2**15 else np.int64)
            order = np.argsort(place, kind="stable")
            present, first = np.unique(place[order], return_index=True)
            for number, at in zip(present.tolist(), np.split(order, first[1:]), strict=True):
                columns = [pa.array([number // 2], pa.int64()), pa.array([number % 2 == 1]), pa.array([suffixes[:, at].tobytes()]), pa.array([count[at].astype("<i4").tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "spread", "suffixes", "counts"])

    return send


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: tuple[int, ...], small: int = 4096) -> list[tuple[np.ndarray, np.ndarray]]:
    """Prefixes of the suffixes (columns; 0 after their end) that occur ``least[i]`` times or more, for each length i + 1.

    Multikey three-way quicksort of pointers to the suffixes. Parts below the smallest of the remaining
    limits are abandoned; parts of at most ``small`` pointers are finished by sorting them at once.
    Returns for each length an example's pointer and the count.
    """
    depths, found = len(suffixes), [([], []) for _ in suffixes]
    todo = [(np.arange(suffixes.shape[1]), 0)]
    while todo:
        at, depth = todo.pop()
        if len(at) <= small:
            at = at[np.lexsort(suffixes[depth:, at][::-1])]
            new = np.zeros(len(at), bool)
            new[:1] = True
            for d in range(depth, depths):
                word = suffixes[d, at]
                new[1:] |= word[1:] != word[:-1]
                first = np.flatnonzero(new)
                total = np.add.reduceat(counts[at], first)
                keep = (total >= least[d]) & (word[first] != 0)
                found[d][0].append(at[first[keep]])
                found[d][1].append(total[keep])
            continue
        word = suffixes[depth, at]
        pivot = np.sort(word[[len(at) // 4, len(at) // 2, -len(at) // 4]])[1]
        equal = at[word == pivot]
        if pivot != 0:
            total = counts[equal].sum()
            if total >= least[depth]:
                found[depth][0].append(equal[:1])
                found[depth][1].append(np.array([total]))
            if depth + 1 < depths and total >= min(least[depth + 1 :]):
                todo.append((equal, depth + 1))
        for side in (at[word < pivot], at[word > pivot]):
            if len(side) and counts[side].sum() >= min(least[depth:]):
                todo.append((side, depth))
    return [(np.concatenate([*p, np.empty(0, np.int64)]).astype(np.int64), np.concatenate([*n, np.empty(0, np.int64)]).astype(np.int64)) for p, n in found]


def _sort_shard(least: int):
    """The frequent pairs and triples of a shard: a, b, c (null for a pair), n."""

    def sort(group: pa.Table) -> pa.Table:
        spread = group["spread"][0].as_py()
        suffixes = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64).reshape(PHRASE_WORDS, -1) for s in group["suffixes"]], axis=1)
        counts = np.concatenate([np.frombuffer(c.as_buffer(), "<i4") for c in group["counts"]]).astype(np.int64)
        never = np.iinfo(np.int64).max
        _, (pair, n_pair), (triple, n_triple) = frequent_prefixes(suffixes, counts, (never, 1 if spread else least, least))  # a spread pair's parts are added up later
        words = suffixes[:, np.concatenate([pair, triple])].view(np.int64)
        third = pa.array(words[2], mask=np.arange(words.shape[1]) < len(pair))
        return pa.table({"a": words[0], "b": words[1], "c": third, "n": np.concatenate([n_pair, n_triple])})

    return sort


def phrase_counts(docs: DataFrame, words: DataFrame, n_words: int, settings: CollocationSettings) -> DataFrame:
    """Pairs and triples of word keys that occur ``least_count`` times or more: a, b, c (null for a pair), n.

    ``docs`` has text and lang; ``words`` has the key and count (n) of every word.
    """
    limit = max(settings.words_per_shard, n_words // HOT_WORDS)  # so fewer than HOT_WORDS words pass it
    hot = words.where(F.col("n") > limit).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    shards = math.ceil(n_words / settings.words_per_shard) or 1
    sent = docs.mapInArrow(_send_suffixes(shards, hot), "shard long, spread boolean, suffixes binary, counts binary")
    found = store(sent.groupBy("shard", "spread").applyInArrow(_sort_shard(settings.least_count), "a long, b long, c long, n long"), "frequent-phrases")
    pairs = found.where("c is null").groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= settings.least_count)
    return pairs.select("a", "b", F.lit(None).cast("long").alias("c"), "n").unionByName(found.where("c is not null"))


def _score(a, left, right):
    """floor(1,000,000 * a * a / (left * right)), exact for counts below 10**15."""
    product = lambda x, y: f"CAST({x} AS DECIMAL(15,0)) * CAST({y} AS DECIMAL(15,0))"
    return F.expr(f"({product(a, a)} * 1000000BD) div ({product(left, right)})")


def collocations(docs: DataFrame, settings: CollocationSettings = CollocationSettings()) -> DataFrame:
    """The best phrases of two and three words of each language: lang, rank, phrase, a, l, r, n, score.

    Takes ``text`` and ``lang``; other columns are ignored. Null texts have no words, a null language is ``und``,
    and repeated rows count as often as they occur. ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is
    cut so that it scores lowest, and ``n`` all words of the language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = docs.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    words = store(words, "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = store(phrase_counts(docs, words, n_words, settings), "phrase-counts")

    frequent = words.where(F.col("n") >= settings.least_count)
    first = frequent.select(F.col("key").alias("a"), "lang", F.col("word").alias("first"), F.col("n").alias("l"))
    second = frequent.select(F.col("key").alias("b"), F.col("word").alias("second"), F.col("n").alias("r"))
    pairs = join_splitting_hot_keys(join_splitting_hot_keys(counts.where("c is null").drop("c"), first, ["a"]), second, ["b"])
    pairs = store(pairs.withColumn("score", _score("n", "l", "r")), "word-pairs")

    begin = pairs.select("a", "b", "lang", F.concat_ws(" ", "first", "second").alias("two"), F.col("l").alias("l1"), F.col("n").alias("l2"))
    end = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("second").alias("third"), F.col("n").alias("r1"), F.col("r").alias("r2"))
    triples = counts.where("c is not null").join(begin, ["a", "b"]).join(end, ["b", "c"])
    triples = triples.withColumn("s1", _score("n", "l1", "r1")).withColumn("s2", _score("n", "l2", "r2"))
    lower = lambda one, two: F.when(F.col("s2") < F.col("s1"), F.col(two)).otherwise(F.col(one))
    triples = store(triples.select("a", "b", "c", "lang", F.concat_ws(" ", "two", "third").alias("phrase"), "n", lower("l1", "l2").alias("l"), lower("r1", "r2").alias("r"), F.least("s1", "s2").alias("score")), "word-triples")

    around = triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= settings.covered_percent * F.col("n")
    alone = pairs.join(around, ["a", "b"], "left").where(~covered).withColumn("phrase", F.concat_ws(" ", "first", "second"))
    columns = ["lang", "phrase", F.col("n").alias("a"), "l", "r", "score"]
    ranked = alone.select(*columns).unionByName(triples.select(*columns))
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # in parts first, so that no task ranks all phrases of a language
        best = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= settings.phrases)
    return ranked.join(totals, "lang").select("lang", F.col("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
