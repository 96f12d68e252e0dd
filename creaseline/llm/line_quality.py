"""Judge documents by their lines with a linear-chain conditional random field.

Every line is good or bad. Features of the line and of its neighbours speak for either, and
weights between neighbouring labels tie lines together. The mean probability of a document's
lines to be good, weighted by their lengths and calibrated on labelled documents, is its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from creaseline.llm.common import documents, in_slices, ships_with_tasks
from creaseline.sources.tables import read_table

ACCEPTED = 0.3
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>@^~_=+/\\{}[]", b"'\"()-"]
OWN = len(CLASSES) + 8  # features of a line

ships_with_tasks(__name__)


def line_features(text: str | None) -> np.ndarray:
    """Length of each line with words, then its features; a text without words has one line of zeros."""
    rows, seen, total, vocabulary = [], set(), 0, set()
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if words:
            n, unique = len(line), set(words)
            vocabulary |= unique
            total += len(words)
            repeats = sum(map(bytes.__eq__, words, words[1:]))
            rows.append([n, *((n - len(line.translate(None, c))) / n for c in CLASSES), np.log(n), n / len(words), len(unique) / len(words),
                         repeats / len(words), line in seen, len(words) < 4, len(words) == 1])
            seen.add(line)
    if not rows:
        return np.zeros((1, OWN + 1))
    return np.column_stack([np.array(rows, float), np.full(len(rows), len(vocabulary) / total)])


def with_neighbours(lines: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its document (zeros at the ends), and 1."""
    last = np.append(first[1:], len(lines)) - 1
    before, after = np.roll(lines, 1, axis=0), np.roll(lines, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.column_stack([lines, before, after, np.ones(len(lines))])


@dataclass
class LineField:
    """Weights of the features for label good, and of each pair of neighbouring labels (0 bad, 1 good)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line to be good, and the expected number of each pair of labels, by the forward-backward algorithm.

        Steps go through all documents at once; ``first`` holds each document's first line.
        """
        counts = np.diff(np.append(first, len(inputs)))
        order = np.argsort(-counts, kind="stable")
        first, counts = first[order], counts[order]
        alive = [int(np.searchsorted(-counts, -t, "left")) for t in range(int(counts.max()))]
        good = np.clip(inputs @ self.weights, -30, 30)
        emitted = np.column_stack([np.ones(len(good)), np.exp(good)])
        emitted /= emitted.sum(axis=1, keepdims=True)
        step, forward, backward, pairs = np.exp(self.pairs), np.empty_like(emitted), np.ones_like(emitted), np.zeros((2, 2))
        forward[first] = emitted[first]
        for t in range(1, len(alive)):
            at = first[:alive[t]] + t
            now = (forward[at - 1] @ step) * emitted[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(alive) - 1, 0, -1):
            at = first[:alive[t]] + t
            ahead = emitted[at] * backward[at]
            joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = ahead @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def odds(self, lines: list[np.ndarray]) -> np.ndarray:
        """Log odds of each document's length-weighted mean over its lines of the probability to be good."""
        first = np.cumsum([0, *map(len, lines)])[:-1]
        lines = np.concatenate(lines)
        good, _ = self.marginals((with_neighbours(lines[:, 1:], first) - self.mean) / self.scale, first)
        length = np.maximum(lines[:, 0], 1)
        mean = np.clip(np.add.reduceat(good * length, first) / np.add.reduceat(length, first), 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text to be good."""
        return 1 / (1 + np.exp(-self.slope * self.odds([line_features(t) for t in texts]) - self.shift))

    def calibrate(self, lines: list[np.ndarray], labels: np.ndarray, decay: float = 1e-2) -> None:
        """Turn means into probabilities by a logistic curve through labelled documents."""
        inputs, curve = np.column_stack([self.odds(lines), np.ones(len(lines))]), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
            bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + decay * np.eye(2)
            curve = curve + np.clip(np.linalg.solve(bend, inputs.T @ (labels - p) - decay * curve), -1, 1)
        self.slope, self.shift = max(float(curve[0]), 1e-3), float(curve[1])


def fit(documents_lines: list[np.ndarray], labels: np.ndarray, steps: int = 300, decay: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the likelihood; every line takes its document's label."""
    first = np.cumsum([0, *map(len, documents_lines)])[:-1]
    inputs = with_neighbours(np.concatenate(documents_lines)[:, 1:], first)
    mean, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    inputs = (inputs - mean) / scale
    field = LineField(mean, scale, np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    counts = np.diff(np.append(first, len(inputs)))
    y = np.repeat(labels, counts).astype(float)
    observed = np.diag([np.sum((counts - 1)[labels == k]) for k in (0, 1)])
    size = inputs.shape[1]
    slope, square = np.zeros(size + 4), np.zeros(size + 4)
    for k in range(1, steps + 1):
        good, pairs = field.marginals(inputs, first)
        gradient = np.append((y - good) @ inputs, observed - pairs) / len(inputs)
        gradient -= decay * np.append(field.weights, field.pairs)
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (slope / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        field.weights, field.pairs = field.weights + move[:size], field.pairs + move[size:].reshape(2, 2)
    field.calibrate(documents_lines, labels)
    return field


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> LineField:
    """Fit on at most ``sample`` labelled documents that aren't held out, an arbitrary but fixed choice.

    Labels come with the column ``quality`` (1 good, 0 bad). Without labelled documents every
    text scores one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @pandas_udf("binary")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: line_features(t).astype("f4").tobytes())

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", measured("text").alias("lines")).collect()
    if not rows:
        size = 3 * OWN + 1
        return LineField(np.zeros(size), np.ones(size), np.zeros(size), np.zeros((2, 2)))
    rows = sorted(rows, key=lambda r: (r.doc_id, r.lines))
    return fit([np.frombuffer(r.lines, "f4").reshape(-1, OWN + 1).astype(float) for r in rows], np.array([r.quality for r in rows]))


def quality_score(field: LineField, text: Column) -> Column:
    """Score of a text from 0 to 1, for null and empty ones too."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([field.scores(texts[a:b]) for a, b in in_slices(texts)]) if texts else [], dtype=float)

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; whether it was kept from training; and the verdict."""
    docs = documents(spark, tables_dir)
    field = train(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(field, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ACCEPTED, with all their columns."""
    return docs.where(quality_score(train(docs, labels), docs["text"]) >= ACCEPTED)
