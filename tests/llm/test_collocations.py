"""Phrase mining against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dealerlake.llm.collocations import CollocationSettings, collocations, frequent_prefixes


def test_quicksort_counts_every_frequent_prefix():
    rng = np.random.default_rng(2)
    suffixes = rng.zipf(1.4, (3, 5000)).clip(0, 60).astype(np.uint64)
    suffixes[2, rng.random(5000) < 0.2] = 0  # ends after two words
    counts = rng.integers(1, 4, 5000)
    expected = [Counter() for _ in range(3)]
    for suffix, n in zip(suffixes.T.tolist(), counts.tolist(), strict=True):
        for length in range(1, 4):
            if suffix[length - 1]:
                expected[length - 1][tuple(suffix[:length])] += n
    for small in (1, 16, 10_000):
        found = frequent_prefixes(suffixes, counts, (30, 12, 5), small)
        for length, least, (pointers, totals) in zip((1, 2, 3), (30, 12, 5), found, strict=True):
            got = dict(zip(map(tuple, suffixes[:length, pointers].T.tolist()), totals.tolist(), strict=True))
            assert got == {p: n for p, n in expected[length - 1].items() if n >= least}
            assert len(got) == len(pointers)


def plain(docs, least=10, covered=50, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for length in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + length]) for i in range(len(found) - length + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= covered * f[part]}
        rows = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("shard", [2_000_000, 300])
def test_phrases_equal_plain_counting(spark, shard):
    rng = random.Random(3)
    vocabulary = ["the", "of", "The", "né", "x#1", "\x01", "zürich", *(f"w{i}" for i in range(25))]
    docs = [(None, "en"), ("", "en"), (" \t ", None), ("New York City " * 30, None), ("a b", "xx"), ("Of the " * 500 + "end", "de")]
    for i in range(300):
        words = [rng.choice(vocabulary[: rng.choice([4, 32])]) for _ in range(rng.randrange(60))]
        if i % 3 == 0:
            words[:0] = ["machine", "learning", rng.choice(["works", "works", "fails"])]
        docs.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in words), rng.choice(["en", "en", "de", None])))
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, n long, a long").repartition(5)
    for top in (2000, 7):
        found = collocations(df, CollocationSettings(words_per_shard=shard, phrases=top)).collect()
        assert {tuple(r) for r in found} == plain(docs, top=top)
        assert len(found) == len(set(found))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
