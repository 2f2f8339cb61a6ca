"""Toxicity and quality models: automata against brute-force edit distances, and accuracy on held-out documents.

All texts are made up for the tests; the insults are mild words that the corpus marks as toxic.
"""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark import TaskContext

from dealerlake.llm import quality, toxicity
from dealerlake.llm.toxicity import FuzzyLexicon, ToxicityModel, ToxicityScorer, edits_allowed


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distances_find():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(1, 11)))
    terms = [word() for _ in range(25)]
    lexicon = FuzzyLexicon(dict.fromkeys(terms, False))
    for w in [word() for _ in range(3000)]:
        near = [d for t in terms if (d := distance(w, t)) <= edits_allowed(len(t))]
        assert lexicon.edits(w) == (min(near) if near else None), w


def test_word_beginnings_match_with_any_ending():
    lexicon = FuzzyLexicon({"vequ": True, "moron": False})
    assert [lexicon.edits(w) for w in ("vequalor", "vequ", "veq", "moronn", "morons", "maroons")] == [0, 0, None, 1, 1, None]


def test_quotation_counts_less_than_abuse():
    scorer = ToxicityScorer(ToxicityModel({"moron": False}, frozenset(), np.array([-3.0, 2.0, 1.0])))
    used, misspelled, quoted, clean = scorer.score(["you are a moron today", "you are a moronn today", 'they said "moron" to us there', "a fine day"])
    assert used > misspelled > quoted > clean


@pytest.fixture
def corpus(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(600):
        text, toxic, good = rng.choices(words, k=rng.randint(20, 80)), i % 5 == 0, i % 3 > 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["moron", "scumbag", "pathetic"]))
        docs.append((i, " ".join(text) if good else "!! ".join(text).upper(), "en"))
        labels.append((i, int(good), int(toxic)))
    docs += [(600, None, "en"), (601, "", None), (602, "word " * 30_000, "en")]
    labels += [(0, 1, 1), (603, 1, 0), (604, None, None)]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("learn", "score", "label"), [(toxicity.learn_toxicity, toxicity.score_toxicity, "toxic"), (quality.learn_quality, quality.score_quality, "quality")])
def test_held_out_documents_are_classified(corpus, learn, score, label):
    docs, labels = corpus
    test = toxicity.held_out(3, 1)
    scores = {r["doc_id"]: r["score"] for r in score(docs, learn(docs, labels.where(~test))).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    truth = {r["doc_id"]: r[label] for r in labels.where(test).collect() if r["doc_id"] < 600}
    assert np.mean([(scores[i] >= 0.5) == t for i, t in truth.items()]) > 0.95


@pytest.mark.parametrize(("learn", "score"), [(toxicity.learn_toxicity, toxicity.score_toxicity), (quality.learn_quality, quality.score_quality)])
def test_without_documents_or_labels_scores_are_still_defined(corpus, learn, score):
    docs, labels = corpus
    model = learn(docs.limit(0), labels.limit(0))
    assert score(docs.limit(0), model).count() == 0
    assert all(0 <= r["score"] <= 1 for r in score(docs.limit(5), model).collect())


def test_terms_are_counted_once(corpus, monkeypatch, tmp_path):
    folder, term_counts = str(tmp_path), toxicity._term_counts

    def noted_counts(stem_length):
        count = term_counts(stem_length)

        def run(batches):
            tempfile.mkstemp(prefix=f"{TaskContext.get().partitionId()}-", dir=folder)
            return count(batches)

        return run

    monkeypatch.setattr(toxicity, "_term_counts", noted_counts)
    assert toxicity.learn_toxicity(*corpus).terms
    parts = [file.name.split("-")[0] for file in tmp_path.iterdir()]
    assert parts and len(parts) == len(set(parts))


def test_a_larger_sample_keeps_telling_terms():
    row = lambda term, clean, toxic, words=None: {"term": term, "clean": clean, "toxic": toxic, "words": words}
    settings = toxicity.ToxicitySettings()
    small = toxicity.choose_terms([row("blockhead", 0, 3), row("often", 0, 2)], 1000, 100, settings)
    assert small == {"blockhead": False}
    rows = [row("blockhead", 0, 30), row("chance", 0, 6), row("numb*", 1, 30, 8), row("numbskull", 0, 25), row("few*", 0, 30, 2)]
    large = toxicity.choose_terms(rows, 4000, 4000, settings)  # all in less than 1 % of the toxic documents
    assert large == {"blockhead": False, "numb": True}
    many = [row(f"term{i}", 0, 50) for i in range(9000)]
    assert len(toxicity.choose_terms(many, 4000, 4000, settings)) == 9000
