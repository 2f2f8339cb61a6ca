"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context.

1. Words, and word beginnings shared by many words, that are far more frequent in
   toxic than in clean labelled documents make up the lexicon.
2. The lexicon is a trie. Walking it together with a Levenshtein automaton finds
   terms within one or two edits of a word. The states of both are merged into
   one table as texts need them, so most words cost a few look-ups.
3. A term inside quotation marks, or near a verb of reporting, counts less than
   one that is used: the words in a window around each match decide.
4. A logistic model turns the weighed matches into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, rows_in_slices, sequence_hashes, store, utf8, word_hashes

WORD = re.compile(r"\w+")
OPENING, CLOSING = frozenset("\"“„«»‹'‘"), frozenset("\"”“»«›'’")
#: Verbs that introduce what somebody else said, in the corpus languages.
REPORTING = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())


@dataclass(frozen=True)
class ToxicitySettings:
    """Limits and weights of the operator."""

    labelled_per_class: int = 4000  # documents of each label that the lexicon and the model are learned from
    least_documents: int = 3  # toxic documents that a term must occur in
    least_share: float = 0.01  # and their share of all toxic documents, unless the term is
    least_evidence: float = 30.0  # this telling (likelihood-ratio statistic; 30 comes by chance once in 20 million words)
    least_ratio: float = 12.0  # how much likelier a term must be in toxic documents
    stem_length: int = 4
    stem_words: int = 6  # different words that make their common beginning a term of its own
    window: int = 6  # words on each side of a match that tell quotation from abuse
    quoted_weight: float = 0.15
    reported_weight: float = 0.5
    edit_weight: float = 0.5  # factor for each spelling error


def edits_allowed(length: int) -> int:
    """Spelling errors accepted in a term of this length."""
    return 0 if length < 5 else 1 if length < 9 else 2


class FuzzyLexicon:
    """Finds the lexicon term closest to a word: Levenshtein automata walked along a trie of the terms.

    ``terms`` maps each term to True if it is a word beginning that any ending may follow. A state of
    the joint automaton is the set of trie nodes reached, each with the edit distances to its whole
    path; states and transitions are made when first needed and then looked up.
    """

    def __init__(self, terms: dict[str, bool], most_states: int = 200_000):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[int, bool] | None] = [None]  # (edits allowed, is a beginning)
        self.budget: list[int] = [0]  # the most edits that any term below a node allows
        for term, stem in sorted(terms.items()):
            node, allowed = 0, 0 if stem else edits_allowed(len(term))
            self.budget[0] = max(self.budget[0], allowed)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], allowed)
            self.ends[node] = (allowed, stem)
        self.most_states = most_states
        self._restart()

    def _restart(self) -> None:
        self.number, self.states, self.moves, self.accepts = {}, [], [], []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state: trie nodes with the fewest edits spent to reach them, letters missing in the word included."""
        todo = sorted(reached.items())
        while todo:
            node, spent = todo.pop()
            for child in self.children[node].values():
                if spent + 1 <= self.budget[child] and spent + 1 < reached.get(child, 9):
                    reached[child] = spent + 1
                    todo.append((child, spent + 1))
        key = frozenset(reached.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(spent, self.ends[node]) for node, spent in key if self.ends[node]]
            whole = min((spent for spent, (allowed, _) in ends if spent <= allowed), default=None)
            begun = min((spent for spent, (_, stem) in ends if stem and not spent), default=None)
            self.accepts.append((whole, begun))
        return self.number[key]

    def _move(self, state: int, letter: str) -> int | None:
        reached: dict[int, int] = {}
        for node, spent in self.states[state]:
            steps = [(child, spent + (c != letter)) for c, child in self.children[node].items()]  # right or wrong letter
            for to, cost in [*steps, (node, spent + 1)]:  # or one too many
                if cost <= self.budget[to] and cost < reached.get(to, 9):
                    reached[to] = cost
        return self._state(reached) if reached else None

    def edits(self, word: str) -> int | None:
        """Edits between the word and the closest term, or None if no term is close enough."""
        if len(self.states) > self.most_states:
            self._restart()
        state = self.start
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._move(state, letter)
            state = moves[letter]
            if state is None:
                return None
            if self.accepts[state][1] is not None:
                return 0
        return self.accepts[state][0]


class _Edits(dict):
    """Remembers the result for each word."""

    def __init__(self, lexicon: FuzzyLexicon, known: frozenset[str], limit: int = 300_000):
        super().__init__()
        self.lexicon, self.known, self.limit = lexicon, known, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        edits = self.lexicon.edits(word)
        if edits and word in self.known:
            edits = None
        self[word] = value = -1 if edits is None else edits
        return value


@dataclass
class ToxicityModel:
    """What was learned from labelled documents; small whatever the corpus."""

    terms: dict[str, bool]
    known: frozenset[str]  # regular words that look like misspelled terms
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))
    settings: ToxicitySettings = ToxicitySettings()


class ToxicityScorer:
    """Scores texts with a model."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.edits = _Edits(FuzzyLexicon(model.terms), model.known)

    def context_weight(self, text: str, spans: list[tuple[int, int]], i: int) -> float:
        """How much a match counts, by the window around it: less if quoted, less again near a verb of reporting."""
        s = self.model.settings
        first, last = max(0, i - s.window), min(len(spans) - 1, i + s.window)
        before, after = text[spans[first][0] : spans[i][0]], text[spans[i][1] : spans[last][1] + 1]
        left = [k for k, c in enumerate(before) if c in OPENING and (k == 0 or not before[k - 1].isalnum())]
        right = [k for k, c in enumerate(after) if c in CLOSING and (k + 1 == len(after) or not after[k + 1].isalnum())]
        closed = left and any(c in CLOSING and k > left[-1] and not before[k + 1 : k + 2].isalnum() for k, c in enumerate(before))
        weight = s.quoted_weight if left and right and not closed else 1.0
        if any(text[a:b] in REPORTING for a, b in spans[first : last + 1]):
            weight *= s.reported_weight
        return weight

    def features(self, text: str) -> tuple[float, float, float]:
        """A constant, the weighed matches, and their share of the words (both on a log scale)."""
        text = text.lower()
        words = WORD.findall(text)
        found = [(i, e) for i, e in enumerate(map(self.edits.__getitem__, words)) if e >= 0]
        if not found:
            return 1.0, 0.0, 0.0
        spans = [m.span() for m in WORD.finditer(text)]
        total = sum(self.model.settings.edit_weight**e * self.context_weight(text, spans, i) for i, e in found)
        return 1.0, float(np.log1p(total)), float(np.log1p(100 * total / len(words)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic; null and empty texts get that of a text without matches."""
        x = np.array([self.features(t or "") for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(x @ self.model.weights, -30, 30)))


def _term_counts(stem_length: int):
    """Labelled documents that each word, and each word beginning (marked *), occurs in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in rows_in_slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall((text or "").lower()))
                counts[label].update(words)
                counts[label].update({w[:stem_length] + "*" for w in words if len(w) > stem_length})
        terms = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)], ["term", "clean", "toxic"])

    return count


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts and labels (``text, label``) of at most ``per_class`` documents of each class, chosen by a hash of the id.

    Labels other than 0 and 1 are ignored, and so are repeated rows.
    """
    wanted = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = [wanted.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # two numbers for each of at most 2 * per_class documents
    return docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("text", "label")


def one_of_each_family(sample: DataFrame) -> DataFrame:
    """One row of each label and group of near copies, told by the smallest hash of three consecutive words.

    Else every word of a much-copied toxic document would pass for a toxic term. Null texts are left out.
    """

    def add_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [sequence_hashes(word_hashes(t.lower().split()), 3) for t in utf8(batch.column(0))]
            family = [int(r.min() >> np.uint64(1)) if len(r) else i - len(runs) for i, r in enumerate(runs)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(family, pa.int64())], ["text", "label", "family"])

    marked = sample.where("text is not null").mapInArrow(add_family, "text string, label int, family long")
    return marked.dropDuplicates(["label", "family"]).drop("family")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression (Newton's method)."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Learn lexicon and weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Uses at most ``labelled_per_class`` documents of each class. Without toxic labels every score is low.
    """
    sample = store(one_of_each_family(labelled_sample(docs, labels, "toxic", settings.labelled_per_class)), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    ratio = (F.col("toxic") / max(n_toxic, 1)) / ((F.col("clean") + 0.5) / max(n_clean, 1))
    counts = sample.mapInArrow(_term_counts(settings.stem_length), "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Else tasks that look for similar words would count terms, too, in a second Python worker. Executors keep all workers they once started.
    counts = store(counts, "toxicity-terms")
    stem = F.concat(F.substring("term", 1, settings.stem_length), F.lit("*"))
    words = counts.where((F.col("toxic") >= 1) & (ratio >= settings.least_ratio / 4) & ~F.col("term").endswith("*")).groupBy(stem.alias("term")).agg(F.count("*").alias("words"))
    telling = counts.where((F.col("toxic") >= 2) & (ratio >= settings.least_ratio)).join(words, "term", "left").collect()
    model = ToxicityModel(choose_terms(telling, n_clean, n_toxic, settings), frozenset(), settings=settings)
    if model.terms:
        close = FuzzyLexicon({t: stem for t, stem in model.terms.items() if not stem})
        near = F.udf(lambda w: bool(close.edits(w)), "boolean")
        regular = counts.where((F.col("clean") >= 2) & (F.col("toxic") * n_clean < 4 * F.col("clean") * max(n_toxic, 1)) & ~F.col("term").endswith("*"))
        model.known = frozenset(r["term"] for r in regular.where(near("term")).collect())
    rows = sample.select("text", "label").mapInArrow(_features(model), "constant double, matches double, share double, label int").collect()
    x, y = np.array([r[:3] for r in rows], float).reshape(-1, 3), np.array([r[3] for r in rows], float)
    model.weights = fit_logistic(x, y) if n_clean and n_toxic else np.array([-3.0, 2.0, 1.0])
    return model


def evidence(clean: int, toxic: int, n_clean: int, n_toxic: int) -> float:
    """Likelihood-ratio statistic for a term that occurs in some of the clean and of the toxic documents."""
    found, n = clean + toxic, n_clean + n_toxic
    cells = [(clean, found * n_clean), (toxic, found * n_toxic), (n_clean - clean, (n - found) * n_clean), (n_toxic - toxic, (n - found) * n_toxic)]
    return 2 * sum(seen * math.log(seen * n / expected) for seen, expected in cells if seen)


def choose_terms(counts: list, n_clean: int, n_toxic: int, settings: ToxicitySettings) -> dict[str, bool]:
    """The lexicon from telling terms (term, clean, toxic, words): True marks a beginning shared by many toxic words.

    ``words`` counts the toxic words with that beginning. A term must occur in a share of the toxic documents, or
    in fewer of them if that can't be chance: so a large sample also teaches rare terms.
    """
    least = max(settings.least_documents, settings.least_share * n_toxic)

    def enough(row, documents: float) -> bool:
        return row["toxic"] >= documents or evidence(row["clean"], row["toxic"], n_clean, n_toxic) >= settings.least_evidence

    stems = {r["term"][:-1] for r in counts if r["term"].endswith("*") and (r["words"] or 0) >= settings.stem_words and enough(r, max(2, least / 2))}
    words = [r["term"] for r in counts if not r["term"].endswith("*") and len(r["term"]) > 2 and enough(r, least)]
    return dict.fromkeys((w for w in words if w[: settings.stem_length] not in stems), False) | dict.fromkeys(stems, True)


def _features(model: ToxicityModel):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch in rows_in_slices(batches):
            x = np.array([scorer.features(t or "") for t in batch.column(0).to_pylist()], float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T.copy()), batch.column(1)], ["constant", "matches", "share", "label"])

    return features


def scoring(scorer) -> Callable[..., Column]:
    """A function from a text column to a column of ``scorer().score(texts)``. A scorer is made once for each task."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        made = scorer()
        for texts in batches:
            found = [made.score(texts.slice(at, 250).to_pylist()) for at in range(0, len(texts), 250)]  # few texts in memory at a time
            yield pa.array(np.concatenate([*found, np.zeros(0)]))

    return score


def toxicity(model: ToxicityModel) -> Callable[..., Column]:
    """A function from a text column to the probability that each text is toxic."""
    return scoring(lambda: ToxicityScorer(model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic. A column of that name is replaced."""
    return docs.withColumn("score", toxicity(model)("text"))


def held_out(divisor: int, remainder: int):
    """True for documents whose labels are kept for testing: crc32 of the id's text leaves this remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted. A fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    test = held_out(5, 0)
    model = learn_toxicity(docs, read_table(spark, folder, "labels").where(~test))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
