"""A text quality classifier: random-indexing word vectors and a small neural network.

Word vectors come from all texts. Every word owns a sparse random index vector;
a word's vector is the sum of its neighbours' index vectors over the whole
corpus, neighbours counting both as themselves and by their shape (case, digits,
punctuation). Words share a fixed number of rows by hash, so the table has one
size whatever the vocabulary, and tasks' partial tables add up exactly.

A text is described by the mean and the spread of its words' vectors. A network
with one hidden layer maps that to a score; a temperature fitted on labelled
texts that it was not trained on makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from emporium.llm.words import Words, read_words
from emporium.session import configure

ROWS = 1 << 13
SIZE = 32
SHAPES = 64
WINDOW = 2
#: About how many labelled texts the network is fitted on, chosen by a hash of their key.
MOST_LABELLED = 20_000
THRESHOLD = 0.3
HIDDEN = 24
EPOCHS = 60


def _index_vectors() -> np.ndarray:
    """For every row and every shape, a vector with a few +1 and -1."""
    rng = np.random.default_rng(11)
    return rng.choice(np.array([-1, 0, 0, 0, 0, 0, 0, 1], np.int8), (ROWS + SHAPES, SIZE))


INDEX = _index_vectors()
_UPPER, _DIGIT, _MARK = (np.zeros(256, np.int32) for _ in range(3))
_UPPER[65:91], _DIGIT[48:58] = 1, 1
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = 1


def _shapes(words: Words) -> np.ndarray:
    """0 to 63: how many capitals, digits and marks a word has, each as none, one, some or all."""
    length, out = words.end - words.start, 0
    for members in (_UPPER, _DIGIT, _MARK):
        sums = np.concatenate([[0], np.cumsum(members[words.data])])
        n = sums[words.end] - sums[words.start]
        out = out * 4 + np.where(n == length, 3, np.minimum(n, 2))
    return out


def _rows(words: Words) -> np.ndarray:
    return (words.hash & np.uint64(ROWS - 1)).astype(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros((ROWS, SIZE), np.int64)
    for batch in batches:
        for _, _, words in read_words(batch.column(0)):
            if not len(words.doc):
                continue
            rows = _rows(words)
            own = (INDEX[rows] + INDEX[ROWS + _shapes(words)]).astype(np.int32)
            near = np.zeros_like(own)
            for gap in range(1, WINDOW + 1):
                same = (words.doc[gap:] == words.doc[:-gap])[:, None]
                near[gap:] += own[:-gap] * same
                near[:-gap] += own[gap:] * same
            order = np.argsort(rows, kind="stable")
            found, starts = np.unique(rows[order], return_index=True)
            table[found] += np.add.reduceat(near[order], starts, axis=0)
    yield pa.record_batch([pa.array(np.arange(ROWS)), *map(pa.array, table.T)],
                          ["row", *[f"v{i}" for i in range(SIZE)]])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One unit vector per row of the word table, from all texts of ``docs``.

    The result has ROWS times SIZE numbers whatever the input.
    """
    names = [f"v{i}" for i in range(SIZE)]
    parts = docs.select(text).mapInArrow(_contexts, "row long, " + ", ".join(f"{n} long" for n in names))
    sums = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    table = np.zeros((ROWS, SIZE))
    table[sums["row"]] = sums[names]
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    out = np.zeros((words.docs, 2 * SIZE), np.float32)
    if len(words.doc):
        found, starts, counts = np.unique(words.doc, return_index=True, return_counts=True)
        own = vectors[_rows(words)]
        mean = np.add.reduceat(own, starts, axis=0) / counts[:, None]
        square = np.add.reduceat(own * own, starts, axis=0) / counts[:, None]
        out[found] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


def describe(docs: DataFrame, vectors: Broadcast, keep: Sequence[str], text: str, result: Callable[[np.ndarray], pa.Array],
             column: StructField) -> DataFrame:
    """The columns ``keep`` of every text, and what ``result`` makes of the texts' descriptions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in read_words(batch.column(len(keep))):
                own = [batch.column(i)[start:stop] for i in range(len(keep))]
                yield pa.record_batch([*own, result(pooled(words, vectors.value))], [*keep, column.name])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, StructType([*[docs.schema[c] for c in keep], column]))


class Network:
    """Inputs, one hidden layer, one logit; trained on the spot with Adam."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        rng = np.random.default_rng(5)
        self.shift, self.scale = x.mean(0), x.std(0) + 1e-6
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        x, step = (x - self.shift) / self.scale, 0
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                step += 1
                for w, (m, v), g in zip(self.weights, moments, self._gradients(x[rows], y[rows])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.maximum(x @ a + b, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y) / len(y)
        back = np.outer(error, c) * (hidden > 0)
        return [x.T @ back + 1e-4 * a, back.sum(0), hidden.T @ error + 1e-4 * c, np.array([error.sum()])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.shift) / self.scale @ a + b, 0) @ c + d

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature that makes the labels of texts not trained on likeliest."""
        logits = self.logits(x)
        loss = lambda t: np.logaddexp(0, np.where(y == 1, -logits, logits) / t).mean()
        self.temperature = min(np.geomspace(0.25, 20, 120), key=loss)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def remainder(key: Column) -> Column:
    """0 to 4 by the CRC-32 of the key as text; 0 marks texts that no label is learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, 2 * SIZE, dtype=np.int32), pa.array(x.ravel()))


def fit(docs: DataFrame, vectors: Broadcast, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> Network | float:
    """The network fitted on about MOST_LABELLED texts; the share of label 1 (0.5 without labels) if only one label occurs.

    A key that repeats is learned once, so that many copies of a text don't crowd out the others.
    """
    known = labels.select(key, F.col(label).cast("double").alias("_label")).where(
        F.col("_label").isin(0.0, 1.0) & (remainder(F.col(key)) != 0)).distinct()
    share = min(1.0, MOST_LABELLED / max(known.count(), 1))
    some = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = docs.select(key, text).join(some, key)
    described = describe(labelled, vectors, [key, "_label"], text, _lists, StructField("pooled", ArrayType(FloatType())))
    rows = described.groupBy(key, "_label").agg(F.min("pooled").alias("pooled")).orderBy(F.xxhash64(key), key, "_label").select(
        "pooled", "_label", (remainder(F.col(key)) == 1).alias("aside")).toPandas()
    y, aside = rows["_label"].to_numpy(), rows["aside"].to_numpy(bool)
    if len(set(y[~aside])) < 2:
        return float(y.mean()) if len(y) else 0.5
    x = np.stack(rows["pooled"]).astype(float)
    network = Network(x[~aside], y[~aside])
    if aside.any():
        network.calibrate(x[aside], y[aside])
    return network


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          keep: Sequence[str] | None = None, into: str = "score") -> DataFrame:
    """``key``, or the columns ``keep``, and score, from 0 to 1, of every text of ``docs``; higher: label 1 is likelier.

    ``key`` finds a text's label; it may be null or repeat.
    Null and wordless texts are scored like any other, from an all-zero description.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text))
    model = fit(docs, vectors, labels, key, text)
    keep = [key] if keep is None else list(keep)
    if isinstance(model, float):
        return docs.select(*keep, F.lit(model).alias(into))
    return describe(docs, vectors, keep, text, lambda x: pa.array(model.scores(x).astype(float)), StructField(into, DoubleType()))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out from learning."""
    configure(spark)
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score(docs.select("doc_id", "text"), labels).select(
        "doc_id", (remainder(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
