"""Near-duplicate documents by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import connected_components, merge, settled, texts, whole_groups

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Fingerprints that one trie may hold.  Cutting deeper always gets below it
#: (see ``_linked``), so it bounds a task's memory and leaves nothing out.
TRIE_SIZE = 20_000


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """64 majority votes of the XXH64 values of all word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    spaced = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):  # a bounded part of a very long text at a time
        spans = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(spaced[s:e], seed) for s, e in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``bits`` of every document's fingerprint."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, bits long")


def trie_pairs(bits: np.ndarray, starts: np.ndarray, depth: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at most ``distance`` bits apart within each run of sorted ``bits``.

    The runs begin at ``starts``; the values of one share their first ``depth``
    bits.  A trie node is a range of its run.  Node pairs go down together;
    a pair that has used up its differing bits ends there, and two single
    values are compared at once.
    """
    edges = np.append(starts, len(bits))
    big = np.diff(edges) > 1
    lo, hi = edges[:-1][big], edges[1:][big]
    waiting = [(depth, lo, hi, lo, hi, np.zeros(len(lo), dtype=np.int8))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        level, alo, ahi, blo, bhi, spent = waiting.pop()
        if len(alo) > 1 << 20:  # bounds the memory of a wide level
            half = len(alo) // 2
            waiting += [(level, *(x[part] for x in (alo, ahi, blo, bhi, spent))) for part in (slice(half), slice(half, None))]
            continue
        single = (ahi - alo == 1) & (bhi - blo == 1)
        a, b = alo[single], blo[single]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= distance
        if near.any():
            yield a[near], b[near]
        alo, ahi, blo, bhi, spent = (x[~single] for x in (alo, ahi, blo, bhi, spent))
        if level == BITS or not len(alo):
            continue
        if level not in ones:
            ones[level] = np.concatenate(([0], np.cumsum((bits >> np.uint64(BITS - 1 - level)) & np.uint64(1), dtype=np.int64)))
        amid, bmid = ahi - (ones[level][ahi] - ones[level][alo]), bhi - (ones[level][bhi] - ones[level][blo])
        same = alo == blo
        sides = [
            (alo, amid, blo, bmid, spent),
            (amid, ahi, bmid, bhi, spent),
            (alo, amid, bmid, bhi, spent + 1),
            tuple(x[~same] for x in (amid, ahi, blo, bmid, spent + 1)),
        ]
        alo, ahi, blo, bhi, spent = (np.concatenate(x) for x in zip(*sides))
        open_ = (alo < ahi) & (blo < bhi) & (spent <= distance) & ((alo != blo) | (ahi - alo > 1))
        waiting.append((level + 1, *(x[open_] for x in (alo, ahi, blo, bhi, spent))))


def _turned(bits: F.Column, fixed: int, by: F.Column) -> F.Column:
    """``bits`` with all but the first ``fixed`` turned to the left ``by`` places."""
    free = BITS - fixed
    low = F.lit((1 << free) - 1 if free < BITS else -1).cast("long")
    left = F.call_function("shiftleft", bits.bitwiseAND(low), by)
    right = F.call_function("shiftrightunsigned", bits.bitwiseAND(low), F.lit(free) - by)
    turned = F.when(by == 0, bits.bitwiseAND(low)).otherwise(left.bitwiseOR(right).bitwiseAND(low))
    return bits.bitwiseAND(F.bitwise_not(low)).bitwiseOR(turned) if fixed else turned


def _linked(values: DataFrame, distance: int) -> DataFrame:
    """Links that join all ``values`` (``bits``, ``node``) at most ``distance`` bits apart.

    The fingerprints form ``distance + 1`` tries, each turned so that another
    block of bits leads.  Two near fingerprints agree in one block at least,
    so in one trie they meet below the same node at that depth; these nodes
    are spread over the cluster and joined with themselves there.  A node that
    holds too many fingerprints is cut again by the same rule on its remaining
    bits, until so few bits remain that no node can hold many.  Each task
    returns links that span its classes, not all pairs.
    """

    def join(fixed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, ["trie", "top"]):
                trie, top, node = (table.column(x).to_numpy() for x in ("trie", "top", "node"))
                bits = table.column("bits").to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.append(True, (trie[1:] != trie[:-1]) | (top[1:] != top[:-1])))
                root = np.arange(len(bits))
                for a, b in trie_pairs(bits, starts, fixed, distance):
                    merge(root, a, b)
                tied = np.flatnonzero(root != np.arange(len(bits)))
                yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

        return run

    fixed, found = 0, None
    values = values.withColumn("trie", F.lit(0).cast("long"))
    while True:
        block = (BITS - fixed) // (distance + 1)
        turns = F.explode(F.sequence(F.lit(0), F.lit(distance)))
        spread = values.select("node", "trie", "bits", turns.alias("turn")).select(
            "node",
            (F.col("trie") * (distance + 1) + F.col("turn")).alias("trie"),
            _turned(F.col("bits"), fixed, F.col("turn") * block).alias("bits"),
        )
        fixed += block
        spread = spread.withColumn("top", F.shiftrightunsigned("bits", BITS - fixed))
        crowded = settled(spread.groupBy("trie", "top").count().where(F.col("count") > TRIE_SIZE).drop("count"))
        last = (1 << (BITS - fixed)) <= TRIE_SIZE or crowded.isEmpty()
        here = spread if last else spread.join(crowded, ["trie", "top"], "left_anti")
        links = here.repartition("trie", "top").sortWithinPartitions("trie", "top", "bits").mapInArrow(join(fixed), "a long, b long")
        found = links if found is None else found.union(links)
        if last:
            return found
        values = spread.join(crowded, ["trie", "top"], "left_semi").select("node", "trie", "bits")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable through
    fingerprints at most ``distance`` bits apart.  ASCII letters are lower-cased
    and words split at ASCII white space.  A text with fewer words than a
    shingle is one shingle; a null or empty text has fingerprint zero and links
    like any other.  A row without ``doc_id`` gets a fingerprint, no component,
    and links with nothing.  Repeated rows come back as often as they came.
    """
    marks = settled(fingerprints(docs, shingle_words))
    first = marks.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    first = settled(first)
    groups = connected_components(_linked(first, distance))
    classes = first.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marks.join(classes, "bits", "left").select("doc_id", digits, component)


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without their near-duplicates: the smallest ``doc_id`` of each group stays.

    All columns stay.  Rows without ``doc_id`` stay, as they belong to no group;
    of rows that repeat a kept ``doc_id`` all stay.
    """
    groups = simhash_groups(docs, shingle_words, distance)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")
