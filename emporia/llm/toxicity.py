"""Toxicity of documents by sparse logistic regression over hashed word groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import LOWER, PUNCTUATION, labelled_texts, texts

PAIR, SKIP, MIX = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0x9E3779B97F4A7C15)


def word_groups(text: bytes, bits: int) -> np.ndarray:
    """Hashes of all words, neighbouring pairs and pairs with one word left out between.

    ASCII letters count as lower case and ASCII punctuation is left out.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.translate(LOWER, PUNCTUATION).split()), np.uint64)
    groups = np.concatenate([words, words[:-1] * PAIR + words[1:], words[:-2] * SKIP + words[2:]])
    return ((groups * MIX) >> np.uint64(64 - bits)).astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def fit(examples: list[np.ndarray], labels: np.ndarray, bits: int, alpha: float, beta: float, l1: float, l2: float, epochs: int) -> np.ndarray:
    """FTRL-proximal logistic regression; the last weight is the bias.

    Every coordinate has its own learning rate, and ``l1`` keeps the weight of
    a group at exactly zero until it has gathered enough evidence.
    """
    bias = 1 << bits
    pull, squares = np.zeros(bias + 1), np.zeros(bias + 1)
    threshold = np.full(bias + 1, l1)
    threshold[bias] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.maximum(np.abs(pull[at]) - threshold[at], 0.0)
        return -np.sign(pull[at]) * beyond / ((beta + np.sqrt(squares[at])) / alpha + l2)

    examples = [np.append(x, bias) for x in examples]
    for _ in range(epochs):
        for x, label in zip(examples, labels):
            now = weights(x)
            error = 1.0 / (1.0 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            before = squares[x]
            after = before + error * error
            pull[x] += error - (np.sqrt(after) - np.sqrt(before)) / alpha * now
            squares[x] = after
    return weights(slice(None))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 8_000,
    bits: int = 20,
    alpha: float = 3.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 0.1,
    epochs: int = 5,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

    ``labels`` holds the ``doc_id`` and ``label`` (1: toxic) to learn from; the
    model is fitted in one task on at most ``per_class`` documents of each
    class, taken in the order of a hash of their ids.  Only groups with a
    weight travel to the other tasks, which read every text whole.  A group
    counts once however often it occurs.  Scores hold for classes of equal size,
    whatever their shares among the labels.  Null and empty texts get the score
    of a text in which nothing speaks for or against.  Without labels of both
    classes every score is 0.5.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [distinct(word_groups(x, bits)).astype(np.int32) for x in texts(batch.column("text"))]
            columns = [batch.column("doc_id"), batch.column("label"), pa.array(groups, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "groups"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, marks = [], []
        for batch in batches:
            examples += [x.values.to_numpy() for x in batch.column("groups")]
            marks += batch.column("label").to_pylist()
        found = np.zeros((1 << bits) + 1)
        if 0 < sum(marks) < len(marks):
            found = fit(examples, np.array(marks, dtype=float), bits, alpha, beta, l1, l2, epochs)
            found[-1] += np.log((len(marks) - sum(marks)) / sum(marks))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["at", "weight"])

    sample = labelled_texts(docs, labels, per_class).mapInArrow(hashed, "doc_id long, label int, groups array<int>")
    # Not the hash that chose the sample: the larger class holds only small values of it, so the classes would not mix.
    mixed = sample.repartition(1).sortWithinPartitions(F.hash("doc_id"), "doc_id")
    model = mixed.mapInArrow(train, "at long, weight double").toPandas()
    at, weight = model["at"].to_numpy(), model["weight"].to_numpy().astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << bits) + 1, dtype=np.float32)
        table[at] = weight
        for batch in batches:
            scores = []
            for text in texts(batch.column("text")):
                groups = word_groups(text, bits)
                known = distinct(groups[table[groups] != 0])
                total = float(table[known].sum(dtype=float) + table[-1])
                scores.append(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
