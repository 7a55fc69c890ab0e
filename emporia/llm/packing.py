"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from emporia.llm.common import settled, texts

BLANKS = bytes.maketrans(b"\t\n\r", b"   ")


#: How the vocabulary splits a text before it merges letters.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words that normalization leaves as they are but for their case.
PLAIN = regex.compile(r"[!-~\u00c0-\u024f]+")


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of space-separated words.

    The vocabulary never joins text across white space, so a text's ids are
    those of its words in order, and each word is encoded once while it stays
    here.  Plain words are split here and only their units are encoded; all
    others go through the whole tokenizer.
    """

    LIMIT = 400_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.signs = _byte_signs()
        self.units: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        text = word.decode("utf-8", "replace")
        if PLAIN.fullmatch(text) and "<|" not in text:
            out = b"".join([self.units.get(x) or self.unit(x) for x in UNITS.findall(text.lower())])
        else:
            out = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = out
        return out

    def unit(self, text: str) -> bytes:
        if len(self.units) >= self.LIMIT:
            self.units.clear()
        tokens = self.merge("".join([self.signs[b] for b in text.encode()]))
        self.units[text] = out = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        return out

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.translate(BLANKS).split(b" ")))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                ids = words.of(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names) if rows else empty

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Place(NamedTuple):
    """Pieces ``first``, ``first + 1``, ... of one length go to ``sequence``, ``sequence + 1``, ..., ``each`` into one, from ``offset``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Place]:
    """Places for all pieces, given how many there are of each length.

    Pieces above a third of the capacity fit at most twice into a sequence: the
    longest left is matched with the longest other one that fits.  Then smaller
    pieces, longest first, go where they leave the least room.  Sequences that
    look alike are planned together, so the work depends on the number of
    lengths and not on the number of pieces.
    """
    used: dict[int, int] = defaultdict(int)
    places: list[Place] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    free: list[int] = []  # the rooms there are, sorted
    total = 0

    def put(length: int, sequence: int, many: int, each: int, offset: int) -> None:
        places.append(Place(length, used[length], sequence, each, offset))
        used[length] += many * each

    def leave(room: int, sequence: int, many: int) -> None:
        if room and many:
            if not rooms[room]:
                bisect.insort(free, room)
            rooms[room].append((sequence, many))

    left = {k: v for k, v in counts.items() if v}
    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        longest = large[-1]
        at = bisect.bisect_right(large, capacity - longest) - 1
        mate = large[at] if at >= 0 else 0
        if mate == longest and left[longest] == 1:
            mate = large[at - 1] if at else 0
        many = left[longest] if not mate else left[longest] // 2 if mate == longest else min(left[longest], left[mate])
        put(longest, total, many, 1, 0)
        if mate:
            put(mate, total, many, 1, longest)
            left[mate] -= many
        left[longest] -= many
        leave(capacity - longest - mate, total, many)
        total += many
        large = [k for k in large if left[k]]
    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                many = -(-left[length] // (capacity // length))
                leave(capacity, total, many)
                total += many
                continue
            room = free[at]
            sequence, many = rooms[room].pop()
            if not rooms[room]:
                free.pop(at)
            each = room // length
            full = min(many, left[length] // each)
            put(length, sequence, full, each, capacity - room)
            left[length] -= full * each
            leave(room - each * length, sequence, full)
            if full < many:  # too few pieces are left to fill the next of these sequences
                rest = left[length]
                if rest:
                    put(length, sequence + full, 1, rest, capacity - room)
                    leave(room - rest * length, sequence + full, 1)
                    left[length] = 0
                leave(room, sequence + full + bool(rest), many - full - bool(rest))
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of their place in sequences of ``capacity`` tokens.

    Takes ``length`` (1 to ``capacity``) beside any other columns.  Only the
    number of pieces of each length reaches the driver.  Pieces of a length are
    numbered within buckets, so no length gathers in one task.
    """
    spark = pieces.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = settled(pieces.select(*names).withColumn("_bucket", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")))
    sizes = dealt.groupBy("length", "_bucket").count()
    before = F.sum("count").over(W.partitionBy("length").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1))
    starts = sizes.select("length", "_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = sorted(plan(counts, capacity))
    table = np.array(places, dtype=np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_rank"))
            place = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - place[:, 1]
            sequence, offset = place[:, 2] + nth // np.maximum(place[:, 3], 1), place[:, 4] + nth % np.maximum(place[:, 3], 1) * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    nth = F.row_number().over(W.partitionBy("length", "_bucket").orderBy(F.lit(0))) - 1
    ranked = dealt.withColumn("_nth", nth).join(starts, ["length", "_bucket"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    schema = pieces.select(*names).withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.select(*names, "_rank").mapInArrow(assign, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token pieces of all documents and their places in training sequences.

    Takes ``doc_id`` and ``text``; each document is its token ids and then
    ``end_id``.  Only a document longer than ``capacity`` is cut.  Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  A null or
    empty text is the end token alone; repeated rows are packed each by itself.
    ``tokenizer_path`` is the vocabulary file, by default ``word_bpe_49k.json``
    in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity, end_id), capacity)
