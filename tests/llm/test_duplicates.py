"""Near-duplicate groups and repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from dealerlake.llm import near_duplicates
from dealerlake.llm.common import store, stored_tables
from dealerlake.llm.components import connected_components
from dealerlake.llm.fm_index import FMIndex
from dealerlake.llm.near_duplicates import NearDuplicateSettings, Signatures, confirmed_links, near_duplicate_groups
from dealerlake.llm.repeated_passages import kept_words, repeated_windows, without_repeats


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5), (1, 2)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    expected = components({n for pair in links for n in pair}, links)
    assert found == {n: c for n, c in expected.items() if n != c}


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("part", [{}, {"part_shingles": 3_000}, {"part_documents": 10}])
def test_groups_equal_brute_force(spark, part):
    rng = random.Random(6)
    base = [[f"w{rng.randrange(5000)}" for _ in range(120)] for _ in range(8)]
    docs = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE  two"), (905, "two one"), (906, "w1 " * 5000)]
    for i in range(240):
        words = list(base[i % 8])
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    rng.shuffle(docs)
    sets = {i: shingles(t or "") for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), c) for i, c in components(sets, links).items()}
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, component long")
    found = near_duplicate_groups(df, NearDuplicateSettings(percent=85, **part)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_links_that_the_smallest_document_has_no_part_in(spark):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**6)}"
    base = [word() for _ in range(300)]
    docs = [(0, " ".join(base))]
    for group in range(3):  # each group is about 0.7 alike to the base, and its members are 0.9 alike
        own = [word() if i % 30 == group else w for i, w in enumerate(base)]
        docs += [(10 * group + i, " ".join(own[:-2] + [word(), word()])) for i in range(1, 9)]
    sets = {i: shingles(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    assert len(set(expected.values())) == 4
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicate_groups(df, NearDuplicateSettings(percent=85)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_texts_are_not_shuffled_to_find_those_in_buckets(spark, monkeypatch):
    plans = {}

    def watched(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(near_duplicates, "store", watched)
    docs = [(i, " ".join(f"w{i // 2 if i < 6 else i}-{j}" for j in range(30))) for i in range(40)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with ids that are too many to broadcast
    try:
        found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r["doc_id"] for r in found if r["component_id"] != r["doc_id"]} == {1, 3, 5}
    assert "SortMergeJoin" not in plans["bucket-texts"]


def test_half_alike_documents_seldom_meet(spark):
    rng = random.Random(10)
    word = lambda: f"w{rng.randrange(10**6)}"
    template = " ".join(word() for _ in range(60))  # as on the pages of one site
    docs = [(i, template + " " + " ".join(word() for _ in range(30))) for i in range(600)]
    with stored_tables() as tables:
        found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found)
    members = spark.read.parquet(next(t for t in tables if "bucket-members" in t))
    pairs = sum(r["count"] * (r["count"] - 1) // 2 for r in members.groupBy("band").count().collect())
    assert 0 < pairs < 0.2 * 600 * 599 / 2


def test_memory_for_a_family_does_not_grow_with_its_pairs():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 2**63, 46, np.uint64)
    sets = [np.unique(np.append(common, rng.integers(0, 2**63, 4, np.uint64))) for _ in range(1500)]  # alike: 46 of 54
    signatures = Signatures(NearDuplicateSettings())
    rows = np.stack([signatures.of(s) for s in sets])
    tracemalloc.start()
    links = confirmed_links(sets, rows, 85)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 1499
    assert peak < 10_000_000  # there are 1.1 million pairs


def test_backward_search_finds_repeated_patterns():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 16, 3000).astype(np.uint8)
    text[2000:2100] = text[100:200]
    starts = np.arange(0, 2900)
    matched, at = FMIndex(text).matches(text, starts, 40)
    full = {int(s) for s in starts[matched == 40]}
    assert full == {*range(100, 161), *range(2000, 2061)}
    assert all(at[s] == at[s + 1900] for s in range(100, 161))


@pytest.mark.parametrize("per_anchor", [4000, 2])
def test_repeated_windows_equal_brute_force(spark, per_anchor):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**6)}"
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 120)]
    docs = [(900, None, 1), (901, "", 1), (902, "la " * 400, 1), (903, "la " * 60, 1)]
    for i in range(60):
        words = [word() for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        docs.append((i, rng.choice([" ", "\n", "  "]).join(words), 1))
    rng.shuffle(docs)
    first, expected = {}, {}
    for i, text, _ in sorted(docs):
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        hits = [k for k, w in enumerate(windows) if first.setdefault(w, i) < i]
        if hits:
            expected[i] = hits
    df = spark.createDataFrame(docs, "doc_id long, text string, first long")
    found = {r["doc_id"]: sorted(set(r["starts"])) for r in repeated_windows(df, per_anchor=per_anchor).collect()}
    assert found == expected
    texts = dict((i, t) for i, t, _ in docs)
    for r in without_repeats(df).collect():
        words = (texts[r["doc_id"]] or "").split()
        if r["doc_id"] in expected:
            keep = kept_words(len(words), expected[r["doc_id"]])
            assert r["text"].split() == [w for w, k in zip(words, keep, strict=True) if k]
        else:
            assert r["text"] == texts[r["doc_id"]]
    assert repeated_windows(df.limit(0)).count() == 0
