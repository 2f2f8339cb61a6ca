"""Document quality from random-indexing word vectors and a small neural network.

Each word has a fixed sparse random vector. A word's context vector is the sum
of those of its neighbours over the whole corpus, so words used alike get
alike vectors, without any matrix to factorise. Words are hashed into a fixed
number of rows, which bounds the table whatever the vocabulary. A document is
described by the mean and the spread of its words' vectors. A network with one
hidden layer turns that into a probability, whose temperature is set on
labelled documents that the network was not trained on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, rows_in_slices, utf8
from dealerlake.llm.toxicity import held_out, labelled_sample, scoring

#: Words, and runs of other visible characters, of UTF-8 text.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")


@dataclass(frozen=True)
class QualitySettings:
    """Sizes of the model; none depends on the corpus."""

    rows: int = 1 << 15  # words are hashed into this many vectors
    dimensions: int = 24
    nonzero: int = 2  # entries of a random vector that are not 0
    reach: int = 2  # neighbours on each side
    labelled_per_class: int = 6000  # documents of each label that the network is trained and calibrated on
    hidden: int = 24
    epochs: int = 60
    seed: int = 7


def random_vectors(settings: QualitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each word's random vector."""
    rng = np.random.default_rng(settings.seed)
    shape = (settings.nonzero, settings.rows)
    return rng.integers(0, settings.dimensions, shape), rng.choice([-1.0, 1.0], shape)


def word_rows(text: bytes | None, rows: int) -> np.ndarray:
    """The vector row of each word of a text."""
    words = TOKEN.findall(text or b"")
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(rows)).astype(np.int64)


def _context_sums(settings: QualitySettings):
    """Sums of the neighbours' random vectors for each word row, over one task's texts."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors(settings)
        size = settings.rows * settings.dimensions
        total, waiting, held = np.zeros(size), [], 0
        gap = np.full(settings.reach, -1)

        def add(parts: list[np.ndarray]) -> None:
            rows = np.concatenate(parts)
            for distance in range(1, settings.reach + 1):
                a, b = rows[:-distance], rows[distance:]
                both = (a >= 0) & (b >= 0)
                a, b = a[both], b[both]
                for place, sign in zip(places, signs, strict=True):
                    for word, neighbour in ((a, b), (b, a)):
                        total[:] += np.bincount(word * settings.dimensions + place[neighbour], sign[neighbour], size)

        for batch in rows_in_slices(batches):
            for text in utf8(batch.column(0)):
                rows = word_rows(text, settings.rows)
                waiting += [rows, gap]
                held += len(rows)
                if held > 500_000:
                    add(waiting)
                    waiting, held = [], 0
        if held:
            add(waiting)
        table = total.reshape(settings.rows, settings.dimensions)
        seen = np.flatnonzero(np.abs(table).sum(1))
        if len(seen):
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in table[seen].T.copy())], ["row", *(f"d{i}" for i in range(settings.dimensions))])

    return sums


def learn_word_vectors(docs: DataFrame, settings: QualitySettings = QualitySettings()) -> np.ndarray:
    """Unit-length context vectors (rows x dimensions) from every text of ``docs``."""
    names = [f"d{i}" for i in range(settings.dimensions)]
    sums = docs.select("text").mapInArrow(_context_sums(settings), "row long, " + ", ".join(f"{n} double" for n in names))
    summed = sums.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()  # at most settings.rows rows
    vectors = np.zeros((settings.rows, settings.dimensions))
    vectors[summed["row"].to_numpy()] = np.column_stack([summed[n].to_numpy() for n in names])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def document_features(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and its length on a log scale; zeros for texts without words."""
    out = np.zeros((len(texts), 2 * vectors.shape[1] + 1))
    for i, text in enumerate(texts):
        rows = word_rows(text, len(vectors))
        if len(rows):
            counts = np.bincount(rows) if len(rows) > len(vectors) else None  # very long texts: by distinct word
            found = vectors[rows] if counts is None else vectors[: len(counts)]
            mean = np.average(found, axis=0, weights=counts)
            square = np.average(found * found, axis=0, weights=counts)
            out[i] = [*mean, *np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(len(rows)) / 10]
    return out


@dataclass
class QualityNetwork:
    """Input scaling, two layers of weights, and a temperature for the probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((x - self.centre) / self.scale) @ self.first)
        return _with_one(hidden) @ self.second

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def train_network(x: np.ndarray, y: np.ndarray, settings: QualitySettings = QualitySettings()) -> QualityNetwork:
    """Train with Adam on four fifths of the rows and set the temperature on the others."""
    rng = np.random.default_rng(settings.seed)
    order = rng.permutation(len(x))
    train, check = order[len(x) // 5 :], order[: len(x) // 5]
    net = QualityNetwork(
        x[train].mean(0), x[train].std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, settings.hidden)), rng.normal(0, settings.hidden**-0.5, settings.hidden + 1)
    )
    weights = [net.first, net.second]
    moments, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(settings.epochs):
        for at in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            inputs = _with_one((x[at] - net.centre) / net.scale)
            hidden = np.tanh(inputs @ net.first)
            error = (1 / (1 + np.exp(-np.clip(_with_one(hidden) @ net.second, -30, 30))) - y[at]) / len(at)
            back = np.outer(error, net.second[:-1]) * (1 - hidden**2)
            step += 1
            for w, m, v, gradient in zip(weights, moments, squares, (inputs.T @ back, _with_one(hidden).T @ error), strict=True):
                gradient = gradient + 1e-4 * w
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(check):
        logits, truth = net.logits(x[check]), y[check]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


@dataclass
class QualityModel:
    """Word vectors and the network over them; of a fixed size."""

    vectors: np.ndarray
    network: QualityNetwork | None  # None if one class had no labels
    share: float  # of good documents among the labelled ones

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good; null and empty texts count as documents without words."""
        if self.network is None:
            return np.full(len(texts), self.share)
        return self.network.probabilities(document_features([None if t is None else t.encode() for t in texts], self.vectors)) if texts else np.zeros(0)


def learn_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Word vectors from every text of ``docs`` (doc_id, text); the network from a bounded sample of ``labels`` (doc_id, quality)."""
    vectors = learn_word_vectors(docs, settings)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # rows * dimensions * 4 bytes: 3 MB

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in_slices(batches):
            x = document_features(utf8(batch.column(0)), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(x)), batch.column(1)], ["x", "label"])

    rows = labelled_sample(docs, labels, "quality", settings.labelled_per_class).mapInArrow(features, "x array<double>, label int").toArrow()
    y = rows["label"].to_numpy().astype(float)
    share = float(y.mean()) if len(y) else 0.5
    if not len(y) or share in (0, 1):
        return QualityModel(vectors, None, share)
    x = np.array(rows["x"].to_pylist())
    order = np.lexsort(x.T)  # the same network whatever the order of the rows
    return QualityModel(vectors, train_network(x[order], y[order], settings), share)


def quality(spark: SparkSession, model: QualityModel) -> Callable[..., Column]:
    """A function from a text column to the probability that each text is of good quality."""
    shared = spark.sparkContext.broadcast(model)
    return scoring(lambda: shared.value)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is of good quality. A column of that name is replaced."""
    return docs.withColumn("score", quality(docs.sparkSession, model)("text"))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted. A third of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    test = held_out(3, 1)
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~test))
    return score_quality(docs, model).select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
