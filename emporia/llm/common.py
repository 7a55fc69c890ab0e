"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.sources.lake import settled

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` sorted over all its partitions, and settled.

    ``part`` numbers the partitions in order and replaces a column of that name.
    Each task of a following ``mapInArrow`` reads one of them from its start.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return settled(ranged.withColumn("part", F.spark_partition_id()))


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; a null is an empty text."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``keys`` so that none cuts a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= not held or held[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(change)
        if not len(cuts):
            held.append(batch)
            continue
        if held or cuts[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])])
        held = [batch.slice(cuts[-1])]
    if held:
        yield pa.Table.from_batches(held)


def merge(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the classes of ``left[i]`` and ``right[i]``; ``root`` leads each item to its smallest."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, above := root[root]):
            root[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the undirected ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller ones.  The
    number of rounds grows with the logarithm of the longest chain.  Both
    steps are joins against one row per node, so a node with very many links
    can be split over tasks.  Returns ``node`` and ``component``.
    """

    def known(x: DataFrame) -> DataFrame:
        return x.groupBy("a").agg(F.min("b").alias("low"))

    def ordered(x: DataFrame) -> DataFrame:
        pairs = x.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return pairs.distinct()

    links, before = settled(ordered(links)), None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = known(both).select("a", F.least("a", "low").alias("low"))
        larger = ordered(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        nearest = known(larger)
        smaller = larger.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = settled(ordered(smaller.union(nearest)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_class`` labelled documents of each class (0 and 1).

    The smallest hashes of ``doc_id`` are taken, so the same rows give the same
    sample.  Labels that are null or of no document are left out; a document
    with both labels keeps the larger.  Of rows that share a ``doc_id`` one text counts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    marks = marks.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = [marks.where(F.col("label") == x).orderBy(F.xxhash64("doc_id")).limit(per_class) for x in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # 2 * per_class rows at most
    return docs.join(chosen, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
