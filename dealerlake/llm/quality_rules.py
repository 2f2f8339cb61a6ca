"""Readable quality rules, learned from labelled documents and applied as Spark expressions.

1. Each text is described by a few counts: words, symbols, repeated lines, repeated phrases.
2. A decision list is learned from the counts of labelled documents by sequential covering:
   a rule grows by the threshold that helps most until it covers one class only, and
   loses its last thresholds again where they do not hold on documents that it did not grow on.
   The documents it covers go, and the next rule is learned from the rest.
3. The list becomes one conditional expression, ``CASE WHEN rule 1 ... WHEN rule 2 ...``, in the order of learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, rows_in_slices, sequence_hashes, utf8, word_hashes
from dealerlake.llm.toxicity import labelled_sample

SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What a rule may compare with a threshold, as SQL over the counts.
MEASURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "CAST(n_dup_lines AS DOUBLE)",
    "words_per_repeated_line": "n_words / greatest(n_dup_lines, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class RuleSettings:
    """Limits of learning."""

    labelled_per_class: int = 6000  # documents of each label that rules are learned from
    conditions: int = 4  # most thresholds of a rule
    least_covered: int = 5  # labelled documents that a rule must cover, on either side of the split
    least_precision: float = 0.85  # share of its class among what it covers, on documents it did not grow on
    seed: int = 5


@dataclass(frozen=True)
class Condition:
    """A measure compared with a threshold."""

    measure: str
    above: bool  # at least the threshold, or else below it
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] >= self.threshold) == self.above

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.above else '<'} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold, and what follows."""

    conditions: tuple[Condition, ...]
    good: bool

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return reduce(and_, (c.holds(values) for c in self.conditions))


@dataclass
class DecisionList:
    """The first rule that covers a document decides; ``default`` if none does."""

    rules: list[Rule] = field(default_factory=list)
    default: bool = True

    def column(self) -> Column:
        """The verdict as a Spark expression over the counts of ``text_statistics``: true for good documents."""
        if not self.rules:
            return F.lit(self.default)
        whens = " ".join(f"WHEN {' AND '.join(c.sql() for c in r.conditions)} THEN {str(r.good).lower()}" for r in self.rules)
        return F.expr(f"CASE {whens} ELSE {str(self.default).lower()} END")


def statistics_of(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The counts ``STATISTICS`` of a text; all 0 for null and empty ones.

    Words are what ASCII white space separates. Repeated words lie in a run of three words that occurs more than once.
    """
    text = text or b""
    words = text.split()
    letters = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        _, which, count = np.unique(sequence_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
        again = np.concatenate([[False, False], count[which] > 1, [False, False]])
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    return len(words), int((letters & 0xC0 != 0x80).sum()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def text_statistics(docs: DataFrame) -> DataFrame:
    """``STATISTICS`` of each text beside the table's first column; needs a column ``text``."""
    first = docs.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_slices(batches):
            found = np.array([statistics_of(t) for t in utf8(batch.column(1))], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in found.T.copy())], [first, *STATISTICS])

    kind = docs.schema[first].dataType.simpleString()
    return docs.select(first, "text").mapInArrow(count, f"`{first}` {kind}, " + ", ".join(f"{name} long" for name in STATISTICS))


def _best_condition(values: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for the wanted class."""
    bits = lambda p, n: np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1e-9))
    positive, negative = wanted.sum(), (~wanted).sum()
    best: tuple[float, Condition | None] = (0.0, None)
    for name, x in values.items():
        order = np.argsort(x, kind="stable")
        cut = np.flatnonzero(np.diff(x[order])) + 1
        if not len(cut):
            continue
        p, n = np.cumsum(wanted[order])[cut - 1], np.cumsum(~wanted[order])[cut - 1]
        for above, p_in, n_in in ((False, p, n), (True, positive - p, negative - n)):
            gain = p_in * (bits(p_in, n_in) - bits(positive, negative))
            at = int(gain.argmax())
            if gain[at] > best[0] + 1e-9:
                best = float(gain[at]), Condition(name, above, float((x[order[cut[at] - 1]] + x[order[cut[at]]]) / 2))
    return best


def _grow_and_prune(grow: tuple[dict, np.ndarray], prune: tuple[dict, np.ndarray], good: bool, settings: RuleSettings) -> tuple[float, Rule | None]:
    """A rule for one class and its precision on the pruning documents."""
    values, wanted = grow[0], grow[1] == good
    conditions: list[Condition] = []
    while wanted.any() and not wanted.all() and len(conditions) < settings.conditions:
        _, condition = _best_condition(values, wanted)
        if condition is None:
            break
        conditions.append(condition)
        inside = condition.holds(values)
        values, wanted = {k: v[inside] for k, v in values.items()}, wanted[inside]
    best: tuple[float, float, Rule | None] = (0.0, 0.0, None)
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]), good)
        inside = rule.covers(prune[0])
        right = int((prune[1][inside] == good).sum())
        worth, precision = (2 * right - inside.sum()) / max(inside.sum(), 1), (right + 1) / (inside.sum() + 2)
        if inside.sum() >= settings.least_covered and rule.covers(grow[0]).sum() >= settings.least_covered and worth > best[0]:
            best = worth, precision, rule
    return best[1], best[2]


def learn_rules(values: dict[str, np.ndarray], good: np.ndarray, settings: RuleSettings = RuleSettings()) -> DecisionList:
    """A decision list from measures of labelled documents. Without labels of both classes it has no rules."""
    if not len(good) or good.all() or not good.any():
        return DecisionList(default=bool(good.all()))
    left = np.random.default_rng(settings.seed).permutation(len(good))
    growing = np.zeros(len(good), bool)
    growing[left[len(left) // 3 :]] = True
    rules: list[Rule] = []
    while len(left):
        pick = lambda rows: ({k: v[rows] for k, v in values.items()}, good[rows])
        grow, prune = pick(left[growing[left]]), pick(left[~growing[left]])
        usual = good[left].mean()
        for wanted in sorted((False, True), key=lambda c: usual if c else 1 - usual):  # the rarer class first
            precision, rule = _grow_and_prune(grow, prune, wanted, settings)
            if rule and precision >= settings.least_precision and precision > (usual if wanted else 1 - usual):
                break
        else:
            break
        rules.append(rule)
        left = left[~rule.covers({k: v[left] for k, v in values.items()})]
    rest = good[left] if len(left) >= 2 * settings.least_covered else good  # too few tell nothing
    return DecisionList(rules, bool(rest.mean() >= 0.5))


def learn_quality_rules(docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()) -> DecisionList:
    """Learn from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, quality); other columns are ignored.

    Uses at most ``labelled_per_class`` documents of each class, of which only numbers reach Spark's driver.
    """
    sample = labelled_sample(docs, labels, "quality", settings.labelled_per_class)
    counted = text_statistics(sample.select("label", "text")).selectExpr("label", *(f"{sql} AS {name}" for name, sql in MEASURES.items()))
    rows = counted.orderBy(*counted.columns).toArrow()  # the same list whatever the order of the rows
    return learn_rules({name: rows[name].to_numpy().astype(float) for name in MEASURES}, rows["label"].to_numpy() == 1, settings)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for each row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated phrases. Such documents are not kept,
    null and empty texts among them; the rules decide on the others.
    """
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    counted = text_statistics(docs.select("doc_id", "text")).withColumn("base_failed", failed)
    return counted.withColumn("kept", ~F.col("base_failed") & rules.column())


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with rules learned from the folder's labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, learn_quality_rules(docs, read_table(spark, folder, "labels")))
