"""Document quality from supervised subword embeddings.

Hashed words, neighbouring word pairs and four-byte windows each have a learned vector. A
document is the average of its vectors, and a softmax layer turns that into the probability
of good quality. Training is plain stochastic gradient descent over a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text_arrays import padded, prefix_hashes, span_hashes, text_chunks, window_buckets, words

WIDTH = 4
BITS = 16
TABLE = 3 << BITS


@dataclass(frozen=True)
class QualityModel:
    """The embeddings projected on the output layer: averaging commutes with it."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and where each text's begin."""
    data, offsets = padded(data, offsets, WIDTH)
    starts, ends, ranges = words(data, offsets)
    buckets = window_buckets(data, WIDTH, BITS).astype(np.int64)
    hashes = span_hashes(prefix_hashes(data), starts, ends) >> np.uint64(64 - BITS)
    # Symmetric, so every word repeated at once shares one pair number.
    pairs = hashes ^ np.roll(hashes, -1)
    own, at = [], [0]
    for k in range(len(offsets) - 1):
        a, b = ranges[k], ranges[k + 1]
        if b > a:
            own += [buckets[starts[a] - 1 : ends[b - 1]], hashes[a:b].astype(np.int64) + (1 << BITS)]
            own.append(pairs[a : b - 1].astype(np.int64) + (2 << BITS))
        at.append(at[-1] + (ends[b - 1] - starts[a] + 2 * (b - a) if b > a else 0))
    return np.concatenate(own) if own else np.zeros(0, np.int64), np.array(at)


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, size: int, epochs: int, rate: float) -> QualityModel:
    """Trains on (feature numbers, their shares) of each text."""
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / size, 1 / size, (TABLE, size)).astype(np.float32)
    output = np.zeros((size, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps = epochs * len(texts)
    for step, k in enumerate(np.concatenate([random.permutation(len(texts)) for _ in range(epochs)]).tolist()):
        numbers, shares = texts[k]
        pace = rate * (1 - step / steps)
        average = shares @ vectors[numbers]
        logits = average @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[int(good[k])] -= 1
        back = output @ error
        output -= pace * np.outer(average, error)
        bias -= pace * 0.1 * error
        vectors[numbers] -= pace * np.outer(shares, back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, size: int = 16, epochs: int = 8, rate: float = 2.0
) -> QualityModel:
    """Learns from the whole texts of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); the ids with the smallest
    hash are used. Null labels and texts teach nothing. Without examples every score is 0.5.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, good = [], []
        for batch in batches:
            good += batch.column("quality").to_pylist()
            for first, end, data, offsets in text_chunks(batch.column("text")):
                features, at = _features(data, offsets)
                for k in range(end - first):
                    numbers, counts = np.unique(features[at[k] : at[k + 1]], return_counts=True)
                    texts.append((numbers.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
        if texts:
            model = _descend(texts, np.array(good), size, epochs, rate)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    # max_rows ids: small enough to send to every task. Their texts go to one.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "text")
    row = ordered.mapInArrow(train, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(row.weights, np.float32), row.bias) if row else QualityModel(np.zeros(TABLE, np.float32), 0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts get the score of the model's bias.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            logits = np.zeros(len(batch))
            for first, end, data, offsets in text_chunks(batch.column("text")):
                features, at = _features(data, offsets)
                sums = np.append(0, np.cumsum(known.weights[features], dtype=np.float64))
                logits[first:end] = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)
            scores = 1 / (1 + np.exp(-np.clip(logits + known.bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
