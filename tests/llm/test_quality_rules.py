"""Learned quality rules: counts against plain ones, and verdicts on labelled documents. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from dealerlake.llm.quality_rules import DecisionList, apply_quality_rules, learn_quality_rules, learn_rules, statistics_of


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_equal_plain_ones():
    rng = random.Random(1)
    pieces = ["a", "b", "né", "日本", "#", "<p>", "||", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x0b"]
    for _ in range(500):
        text = "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(40)))
        assert statistics_of(text.encode()) == plain(text)
    assert statistics_of(None) == (0,) * 5
    long = "word " * 200_000
    assert statistics_of(long.encode()) == (200_000, 800_000, 0, 0, 200_000)


def document(rng, good):
    words = [f"{rng.choice('abcdefgh')}{rng.randrange(10**4)}" for _ in range(rng.randrange(60, 200))]
    if not good:
        words = [w + " |" for w in words] if rng.random() < 0.5 else [w for w in words[:20] for _ in range(6)]
    return " ".join(words)


def test_rules_tell_held_out_documents_apart_and_keep_the_good_ones(spark):
    rng = random.Random(2)
    truth = {i: i % 4 > 0 for i in range(900)}
    rows = [(i, document(rng, good), 7, 7) for i, good in truth.items()] + [(1000, None, 7, 7), (1001, "", 7, 7), (1002, "few words", 7, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, label long")
    labels = spark.createDataFrame([(i, int(g)) for i, g in truth.items() if i % 3] + [(5, None), (7000, 1), (8, 0), (8, 0)], "doc_id long, quality int")
    rules = learn_quality_rules(docs, labels)
    assert rules.rules and all(len(r.conditions) <= 4 for r in rules.rules)
    found = {r["doc_id"]: r for r in apply_quality_rules(docs, rules).collect()}
    assert len(found) == len(rows)
    held_out = [i for i in truth if i % 3 == 0]
    assert sum(found[i]["kept"] == truth[i] for i in held_out) >= 0.97 * len(held_out)
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in (1000, 1001, 1002))
    assert apply_quality_rules(docs.limit(0), rules).count() == 0


def test_order_matters_and_one_class_gives_no_rules(spark):
    x = np.arange(600.0)
    good = (x < 100) | (x >= 300)
    values = {"words": x}
    rules = learn_rules(values, good)
    verdict = np.full(len(x), rules.default)
    for rule in reversed(rules.rules):
        verdict[rule.covers(values)] = rule.good
    assert (verdict == good).mean() > 0.98
    table = spark.range(600).selectExpr("id", "id AS n_words").withColumn("good", rules.column())
    assert [r["good"] for r in table.orderBy("id").collect()] == verdict.tolist()
    assert learn_rules(values, np.ones(600, bool)) == DecisionList(default=True)
    assert learn_rules({"words": np.zeros(0)}, np.zeros(0, bool)) == DecisionList(default=True)
