"""A quality score for documents: logistic regression on hashed word n-grams.

Words are taken in two ways, as written and as a shape (which kinds of characters they hold), and
each way gives unigrams and bigrams; a word that repeats the one before it counts as such. A
document's value of a feature is its share of the words. Weights are learnt with the
follow-the-regularised-leader rule, one document at a time, and a score is the sparse dot product
of weights and values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstats.llm.exchange import small_batches
from curbstats.llm.words import mix, sequence_prints, split_words

FEATURES = 1 << 18
#: The model learns from so many labelled documents at most, chosen by a hash of their id.
SAMPLE = 6000
PASSES = 3
#: Step size, its smoothing, and the two regularisation strengths.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-5

_SHAPE = np.array([1 if 0x61 <= b <= 0x7A else 2 if 0x41 <= b <= 0x5A else 4 if 0x30 <= b <= 0x39 else 8 if b >= 0x80
                   else 0 if b == 0x20 or 0x09 <= b <= 0x0D else 16 << b % 24 for b in range(256)], np.uint64)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, four for each word, and where each text's words begin and end."""
    words = split_words(texts)
    prints = words.prints
    shapes = mix(np.bitwise_or.reduceat(_SHAPE[words.data], words.starts) + np.uint64(1)) if len(prints) else prints
    pairs = [sequence_prints(x, 2) for x in (prints, shapes)]
    pairs[0][np.flatnonzero(prints[1:] == prints[:-1])] = 2
    last = words.offsets[1:][words.counts > 0] - 1
    for kind, pair in enumerate(pairs):
        pair[last] = kind  # nothing follows a text's last word, whatever text stands next
    numbers = np.stack([prints, shapes, *pairs], 1)
    numbers += np.arange(4, dtype=np.uint64)
    return (mix(numbers) >> np.uint64(46)).astype(np.int32), words.offsets


def train(labelled: DataFrame) -> np.ndarray:
    """Weights of all features and, last, the intercept, learnt from text and label (0 or 1).

    The rows are expected to be a bounded sample. Each row's features are counted where it is
    read; only feature numbers and counts reach the one task that learns.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            numbers, cuts = _features(batch["text"])
            rows = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["order"], batch["label"], pa.array(np.diff(cuts), pa.int64()),
                 pa.array([n.astype(np.int32).tobytes() for n, _ in rows], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in rows], pa.binary())],
                ["order", "label", "words", "numbers", "counts"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.append(np.frombuffer(n.as_buffer(), np.int32), FEATURES),
                 np.append(np.frombuffer(c.as_buffer(), np.int32) / max(1, w.as_py()), 1.0), y.as_py())
                for batch in batches for w, n, c, y in zip(batch["words"], batch["numbers"], batch["counts"], batch["label"])]
        yield pa.RecordBatch.from_arrays([pa.array([_follow_the_leader(rows).tobytes()], pa.binary())], ["weights"])

    counted = labelled.select(F.xxhash64("text").alias("order"), "text", F.col("label").cast("int")).mapInArrow(
        count, "order long, label int, words long, numbers binary, counts binary")
    found = counted.repartition(1).sortWithinPartitions("order", "label").mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(FEATURES + 1, np.float32)


def _follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at):
        step = (BETA + np.sqrt(n[at])) / ALPHA + L2
        return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / step)

    for _ in range(PASSES):
        for at, values, label in rows:
            w = weights(at)
            slope = (_sigmoid(w @ values) - label) * values
            squares = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] += squares
    return weights(slice(None)).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def learnt(docs: DataFrame, labels: DataFrame) -> Broadcast:
    """The weights learnt from documents (doc_id, text) and their labels (doc_id, label), for all tasks.

    Null labels and ids are left out. Only the chosen sample's ids, at most SAMPLE, are broadcast.
    """
    chosen = (labels.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return docs.sparkSession.sparkContext.broadcast(train(sample))


def score(docs: DataFrame, weights: Broadcast) -> DataFrame:
    """The input's rows with a score column from 0 to 1, higher for what the label 1 marked.

    Needs a text column; a null text is scored as an empty one. A score column of the input is replaced.
    """
    docs = docs.drop("score")

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        for batch in small_batches(batches, "text"):
            numbers, cuts = _features(batch["text"])
            counts, sums = np.diff(cuts), np.zeros(len(batch))
            if len(numbers):  # each text is added up by itself, so its score doesn't depend on its neighbours
                sums[counts > 0] = np.add.reduceat(w[numbers].sum(1, dtype=np.float64), cuts[:-1][counts > 0])
            scores = _sigmoid(w[-1] + sums / np.maximum(1, counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(rate, docs.withColumn("score", F.lit(0.0)).schema)
