"""A quality classifier on document statistics: kernel ridge by random Fourier features, calibrated.

Statistics of a text (shares of character classes, word lengths, repetition)
are standardised and mapped to ``features`` cosines that approximate a
Gaussian kernel. Partitions sum their normal equations; the sums solve a ridge
regression on the labels. Isotonic regression on rows kept out of that fit
turns its output into the chance of label 1.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.session import materialize

CHARACTER_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".", b",", b"!?", b"|", b"#*$%&<>", b"()[]{}'\"/\\:;@=_-", bytes(range(128, 256)))
PARTITIONS = 64  # partial sums that reach Spark's driver, of 8 * features**2 bytes each


def statistics(text: str) -> list[float]:
    content, words, lines = text.encode(), text.split(), text.split("\n")
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    size, n = max(len(content), 1), max(len(words), 1)
    repeats = sum(map(eq, words, words[1:])) / n
    return [np.log1p(len(words)), len(content) / n, len(set(words)) / n ** 0.8, repeats, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            *(counts[list(group)].sum() / size for group in CHARACTER_CLASSES)]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of the whole text. A null text counts as empty."""
    import pyarrow as pa

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([statistics(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(rows, f"doc_id {kind}, statistics array<double>")


class Model(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw outputs, ascending, and the calibrated score at each
    scores: np.ndarray

    def map(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        return np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.map(rows) @ self.weights, -1, 2)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.scores)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares: falling neighbours are pooled."""
    pools: list[list[float]] = []
    for value, count in zip(values, counts):
        pools.append([value, count, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.concatenate([np.full(int(length), value) for value, _, length in pools])


def stacked(batch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-4, seed: int = 0) -> Model:
    """Fit on rows of ``statistics``, ``label`` (0 or 1) and ``calibrate`` (true: only for calibration).

    Without rows to learn from, every score is 0.5.
    """
    import pyarrow as pa

    size = len(statistics(""))
    moments = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x")).sort("i").collect()  # a row per statistic
    mean, spread = np.array([row[1:] for row in moments] or [(0.0, 1.0)] * size).T
    random = np.random.default_rng(seed)
    model = Model(mean, np.maximum(spread, 1e-6), random.normal(size=(size, features)) / width, random.uniform(0, 2 * np.pi, features),
                  np.zeros(features), np.zeros(1), np.full(1, 0.5))

    def add_up(batches):
        products, targets, rows = np.zeros((features, features)), np.zeros(features), 0
        for batch in batches:
            mapped = model.map(stacked(batch))
            products += mapped.T @ mapped
            targets += mapped.T @ batch.column("label").to_numpy()
            rows += len(mapped)
        yield pa.RecordBatch.from_arrays([pa.array([products.tobytes()]), pa.array([targets.tobytes()]), pa.array([rows], pa.int64())], ["products", "targets", "n"])

    sums = labelled.where("not calibrate").coalesce(PARTITIONS).mapInArrow(add_up, "products binary, targets binary, n long")
    products, targets, rows = np.zeros((features, features)), np.zeros(features), 0
    for part in sums.toLocalIterator():
        products += np.frombuffer(part.products).reshape(features, features)
        targets += np.frombuffer(part.targets)
        rows += part.n
    if not rows:
        return model
    model = model._replace(weights=np.linalg.solve(products + ridge * rows * np.eye(features), targets))

    def outputs(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.round(model.raw(stacked(batch)), 3)), batch.column("label")], ["raw", "label"])

    held = labelled.where("calibrate").mapInArrow(outputs, "raw double, label double").groupBy("raw").agg(F.avg("label"), F.count("label")).sort("raw").collect()  # at most 3001 rows
    if not held:
        return model._replace(steps=np.array([0.0, 1.0]), scores=np.array([0.0, 1.0]))
    steps, means, counts = np.array(held, float).T
    return model._replace(steps=steps, scores=isotonic(means, counts))


def held_out() -> Column:
    return F.coalesce(fold() == 0, F.lit(False))


def fold() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def train(described: DataFrame, labels: DataFrame) -> Model:
    """Learn from the statistics of ``describe`` and ``labels`` (``doc_id``, ``quality``; null labels are left out).

    A fifth of all ids, chosen by checksum, is held out: no label of theirs is read.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = described.where(fold() != 0).join(known, "doc_id").select("statistics", "label", (fold() == 1).alias("calibrate"))
    return fit(materialize(labelled, "labelled"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (the chance that the quality label is 1), a row per document.

    A score depends on the text alone; a null text counts as empty. Repeated
    rows and null ids stay.
    """
    import pyarrow as pa

    described = materialize(describe(docs), "statistics")
    model = train(described, labels)

    def give_scores(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(stacked(batch)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(give_scores, f"doc_id {kind}, score double").select("doc_id", held_out().alias("held_out"), "score")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``least``."""
    import pyarrow as pa

    model = train(materialize(describe(docs), "statistics"), labels)

    def choose(batches):
        for batch in batches:
            if batch.num_rows:
                rows = np.array([statistics(text.as_py() or "") for text in batch.column("text")])
                yield batch.filter(pa.array(model.score(rows) >= least))

    return docs.mapInArrow(choose, docs.schema)
