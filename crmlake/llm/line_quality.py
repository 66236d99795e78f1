"""Document quality from line labels of a linear-chain conditional random field.

Every line is good or bad, given its own features, its neighbours' features and the labels
beside it.  The field is trained on labelled documents, whose lines take the document's
label.  A document's score is the mean probability of its lines being good, weighted by length.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
ORDINARY = LETTERS + DIGITS + b" .,;:'\"-()\t\r"
FEATURES = 9


def line_features(line: str) -> list[float]:
    """A constant 1 and shares between 0 and 1 that describe one line; an empty line has only the 1."""
    raw = line.encode()
    words = line.split()
    if not words:
        return [1.0] + [0.0] * (FEATURES - 1)
    size, n = len(raw), len(words)
    letters = size - len(raw.translate(None, LETTERS))
    odd = len(raw.translate(None, ORDINARY))
    pairs = len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1.0
    return [
        1.0,
        min(1.0, np.log1p(n) / 6),
        (size - len(raw.translate(None, UPPER))) / max(1, letters),
        min(1.0, 4 * odd / size),
        min(1.0, odd / n),
        min(1.0, 4 * (size - len(raw.translate(None, DIGITS))) / size),
        1.0 - pairs,
        min(1.0, 4 * sum(map(operator.eq, words, words[1:])) / n),
        min(1.0, size / n / 20),
    ]


def document_lines(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with those of both neighbours, weights (length plus one), and each document's first line."""
    rows, sizes, starts = [], [], [0]
    for text in texts:
        lines = (text or "").split("\n")
        rows += map(line_features, lines)
        sizes += [len(line) + 1 for line in lines]
        starts.append(len(rows))
    own, starts = np.array(rows), np.array(starts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[starts[:-1]], after[starts[1:] - 1] = 0, 0
    return np.concatenate([own, before, after], axis=1), np.array(sizes, float), starts


def marginals(unary: np.ndarray, links: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's label probabilities and the expected label pairs, by the forward-backward algorithm.

    ``unary`` and ``links`` are log scores.  All documents move along together, line by line.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = starts[:-1][order], sizes[order]
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]))]  # documents of over t lines
    score, link = np.exp(unary - unary.max(axis=1, keepdims=True)), np.exp(links)
    forward, backward = score / score.sum(axis=1, keepdims=True), np.ones_like(score)
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        step = (forward[at - 1] @ link) * score[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        step = (score[at] * backward[at]) @ link.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    second = np.ones(len(unary), bool)
    second[starts[:-1]] = False
    second = np.flatnonzero(second)
    pairs = forward[second - 1][:, :, None] * link * (score[second] * backward[second])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both / both.sum(axis=1, keepdims=True), pairs.sum(axis=0)


def train(features: np.ndarray, labels: np.ndarray, starts: np.ndarray, steps: int = 250, rate: float = 0.1,
          decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of neighbouring labels that make the line labels most likely."""
    weights, links = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    true = np.eye(2)[labels]
    inside = np.ones(len(labels), bool)
    inside[starts[:-1]] = False
    inside = np.flatnonzero(inside)
    true_pairs = true[inside - 1].T @ true[inside]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, links)]
    for step in range(1, steps + 1):
        found, pairs = marginals(features @ weights, links, starts)
        slopes = features.T @ (true - found) / len(labels) - decay * weights, (true_pairs - pairs) / len(labels) - decay * links
        for value, slope, moment in zip((weights, links), slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope ** 2
            value += rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)
    return weights, links


def fit_line_field(docs: DataFrame, labels: DataFrame, most_docs: int = 3_000) -> tuple[np.ndarray, np.ndarray]:
    """Train on ``labels(doc_id, quality)`` of ``docs(doc_id, text)``, at most ``most_docs`` of them.

    The documents are drawn by a hash of their id.  Labels other than 0 and 1 are left out.  Without
    labelled documents every line is as likely good as bad.
    """
    drawn = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "quality").limit(most_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").mapInArrow(
        lambda batches: (lines_of(b) for b in batches if b.num_rows), "doc_id long, quality int, n int, features array<double>").toArrow()
    if not rows.num_rows:
        return np.zeros((3 * FEATURES, 2)), np.zeros((2, 2))
    sizes = rows["n"].to_numpy()
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, 3 * FEATURES)
    return train(features, np.repeat(rows["quality"].to_numpy(), sizes), np.concatenate([[0], np.cumsum(sizes)]))


def lines_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The line features of each labelled document, one after another."""
    features, _, starts = document_lines(batch.column("text").to_pylist())
    each = pa.ListArray.from_arrays((starts * features.shape[1]).astype(np.int32), features.ravel())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), pa.array(np.diff(starts).astype(np.int32)), each],
        ["doc_id", "quality", "n", "features"])


def score_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, the length-weighted probability that its lines are good.

    Only ``text`` is looked at; all columns are kept, but for an earlier ``score``.  A null or
    empty text is one empty line.
    """
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches):
        weights, links = sent.value
        for whole in batches:
            for at in range(0, whole.num_rows, 2_000):
                batch = whole.slice(at, 2_000)
                features, sizes, starts = document_lines(batch.column("text").to_pylist())
                good = marginals(features @ weights, links, starts)[0][:, 1]
                mean = np.add.reduceat(good * sizes, starts[:-1]) / np.add.reduceat(sizes, starts[:-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mean)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
