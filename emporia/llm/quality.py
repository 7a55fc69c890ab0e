"""Quality of documents by the votes of similar labelled documents."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import LOWER, PUNCTUATION, labelled_texts, texts

SHAPE_TERMS, WORD_TERMS = 2048, 4096
TERMS = SHAPE_TERMS + WORD_TERMS
WORD_SHARE = 0.5
PART = 1 << 20


def _shapes() -> bytes:
    """Letters become ``a`` or ``A``, digits ``0``, blanks a space; other ASCII stays."""
    kinds = [ord("a")] * 256
    for code in range(128):
        c = chr(code)
        kinds[code] = ord("A") if c.isupper() else ord("a") if c.islower() else ord("0") if c.isdigit() else ord(" ") if c in " \t\r" else code
    return bytes(kinds)


SHAPES = _shapes()


def terms(text: bytes) -> np.ndarray:
    """Weights of hashed shape terms, of repetition and of hashed words in one text.

    A shape term is three characters of the text's shape, in which a run of the
    same kind is one character.  The first two places hold the share of words
    that repeat the word before and of words that occur earlier in the text.
    ASCII letters of the words count as lower case, and ASCII punctuation is left out.
    """
    counts, total = np.zeros(SHAPE_TERMS), 0
    for at in range(0, len(text), PART):
        shape = np.frombuffer(text[at : at + PART].translate(SHAPES), np.uint8)
        shape = shape[np.append(True, shape[1:] != shape[:-1])].astype(np.uint32)
        codes = (shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:]) * np.uint32(0x9E3779B1) >> np.uint32(21)
        counts += np.bincount(codes, minlength=SHAPE_TERMS)
        total += len(codes)
    weights = np.sqrt(counts / max(total, 1))
    words = text.split()
    weights[:2] = 0
    if words:
        weights[0] = sum(map(operator.eq, words[1:], words)) / len(words)
        weights[1] = 1 - len(set(words)) / len(words)
    words = Counter(text.translate(LOWER, PUNCTUATION).split())
    places = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64) % np.uint64(WORD_TERMS)
    counts = np.bincount(places.astype(np.int64), np.fromiter(words.values(), float), WORD_TERMS)
    return np.concatenate([weights, np.sqrt(counts / max(words.total(), 1))])


def latent_space(examples: np.ndarray, dimensions: int) -> np.ndarray:
    """Matrix that takes term weights to latent-semantic vectors: inverse document frequency, then a truncated SVD.

    Words are rarer than shapes, so they are scaled down to weigh ``WORD_SHARE`` as much on average.
    """
    rarity = np.log((1 + len(examples)) / (1 + np.count_nonzero(examples, axis=0))) + 1
    shapes, words = (np.sqrt(x.sum()) for x in np.split(np.einsum("ij,ij->j", examples, examples) * rarity**2, [SHAPE_TERMS]))
    rarity[SHAPE_TERMS:] *= WORD_SHARE * shapes / max(words, 1e-12)
    rarity = rarity.astype(np.float32)
    weighted = examples * rarity
    # The examples are fewer than the terms, so their products give the same directions at less cost.
    squares, mixtures = np.linalg.eigh((weighted @ weighted.T).astype(float))
    lengths = np.sqrt(np.maximum(squares[::-1][:dimensions], 0))
    directions = weighted.T @ mixtures[:, ::-1][:, :dimensions].astype(np.float32)
    return rarity[:, None] * np.where(lengths > 1e-3 * lengths[0], directions / np.maximum(lengths, 1e-12), 0).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = 1_000, dimensions: int = 48, neighbours: int = 15) -> DataFrame:
    """``docs`` with a ``score`` (0 to 1, higher: likelier good), which replaces a column of that name.

    ``labels`` holds the ``doc_id`` and ``label`` (1: good) to learn from.  At
    most ``per_class`` documents of each class, taken in the order of a hash of
    their ids, span the latent space and vote; their vectors are broadcast.
    Every document, read whole, is compared with all of them in blocks, and
    the labels of its nearest ``neighbours`` count by their cosine.  Texts that
    resemble no labelled one, null and empty ones among them, get 0.5, and so
    do all if there are no labels.
    """
    sample = labelled_texts(docs, labels, per_class)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [terms(x).astype(np.float32).tobytes() for x in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "terms"])

    found = sample.mapInArrow(describe, "label int, terms binary").toPandas().sort_values(["terms", "label"])
    examples = np.frombuffer(b"".join(found.pop("terms")), np.float32).reshape(-1, TERMS)
    space = latent_space(examples, dimensions) if len(found) else np.zeros((TERMS, 1), np.float32)
    voters, votes = unit(examples @ space).T, found["label"].to_numpy(dtype=float)
    k = min(neighbours, len(found))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, scores = texts(batch.column("text")), []
            for at in range(0, len(contents), 256):
                weights = np.array([terms(x) for x in contents[at : at + 256]], dtype=np.float32)
                cosine = np.maximum(unit(weights @ space) @ voters, 0)
                if k:
                    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                    weight = np.take_along_axis(cosine, near, 1).astype(float)
                    total = weight.sum(axis=1)
                    scores.append(np.where(total > 0, (weight * votes[near]).sum(axis=1) / np.where(total > 0, total, 1), 0.5))
                else:
                    scores.append(np.full(len(cosine), 0.5))
            values = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, "score"])

    kept = [c for c in docs.columns if c != "score"]
    typed = docs.select(*kept).withColumn("text", F.col("text").cast("string"))
    return typed.mapInArrow(score, typed.withColumn("score", F.lit(0.0)).schema)
