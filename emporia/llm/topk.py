"""Exact nearest vectors by integer inner product, over a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Bits of an attribute's value that the index adds; lower ones only count for boundary rows.
SLICES = 4


class BitSlices:
    """Vectors of integers, held as one bitmap over all rows for each high bit of each attribute."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = values.min(axis=0)
        shifted = values - self.low
        self.dropped = max(int(shifted.max()).bit_length() - SLICES, 0)
        high = shifted >> self.dropped
        rows = -len(values) % 64
        bits = np.stack([np.packbits(np.pad(high >> b & 1, ((0, rows), (0, 0))).astype(np.uint8), axis=0, bitorder="little") for b in range(SLICES)])
        self.maps = np.ascontiguousarray(bits.transpose(2, 0, 1)).view(np.uint64)  # attribute, slice, 64 rows
        self.real = np.packbits(np.arange(len(values) + rows) < len(values), bitorder="little").view(np.uint64)

    def totals(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of ``sum(|q| * x)`` over the high bits, least first; a negative ``q`` counts the inverted bits."""
        waiting: list[list[np.ndarray]] = []
        for weight, maps in zip(query.tolist(), self.maps):
            size = abs(weight)
            for place in range(size.bit_length()):
                if size >> place & 1:
                    for b in range(SLICES):
                        while len(waiting) <= place + b:
                            waiting.append([])
                        waiting[place + b].append(maps[b] if weight > 0 else ~maps[b])
        done, place = [], 0
        while place < len(waiting):
            column = waiting[place]
            while len(column) > 1:  # a full adder turns three bitmaps into a sum and a carry
                a, b = column.pop(), column.pop()
                c = column.pop() if column else None
                both = a ^ b
                carry = a & b
                if c is not None:
                    carry |= both & c
                    both ^= c
                if place + 1 == len(waiting):
                    waiting.append([])
                waiting[place + 1].append(carry)
                column.insert(0, both)
            done.append(column[0] if column else np.zeros_like(self.real))
            place += 1
        return done

    def best(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows among which the ``k`` largest inner products with ``query`` are, ties included."""
        slices = self.totals(query)
        sure, open_, bound = np.zeros_like(self.real), self.real, 0
        for place in range(len(slices) - 1, -1, -1):
            ones = open_ & slices[place]
            if int(np.bitwise_count(sure | ones).sum()) >= k:
                open_, bound = ones, bound + (1 << place)
            else:
                sure, open_ = sure | ones, open_ & ~slices[place]
        # The k-th largest total is ``bound``.  Dropped bits can raise or lower a
        # total by less than ``slack``, so only rows above ``bound - slack`` count.
        slack = -(-int(np.abs(query).sum()) * ((1 << self.dropped) - 1) // (1 << self.dropped))
        least = max(bound - slack, 0)
        above, equal = np.zeros_like(self.real), self.real
        for place in range(len(slices) - 1, -1, -1):
            if least >> place & 1:
                equal = equal & slices[place]
            else:
                above = above | (equal & slices[place])
                equal = equal & ~slices[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def quantised(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors with a null or non-finite one."""
    values = embedding.cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(values, lambda x: F.floor(x * scale)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 32_768, block_queries: int = 4_096) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every query row.

    Takes ``vec_id`` and ``embedding``; the rows where ``is_query`` holds are
    compared with every row but those of their own id.  Components become
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``, and a query with fewer
    than ``k`` others gets them all.

    Blocks of queries meet blocks of rows in tasks of a fixed size.  In each,
    bitmap arithmetic adds the high bits of all rows at once, the best rows are
    taken from the highest slice of the totals down, and rows that the missing
    low bits could still bring in are scored exactly.  Vectors that are null,
    empty or hold null or non-finite components take no part, nor do rows
    without ``vec_id``.  Repeated rows count each for itself.  Vectors of
    different lengths are never compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), quantised(F.col("embedding"), scale).alias("v"), is_query.alias("is_query"))
    rows = rows.where("v is not null and size(v) > 0 and vec_id is not null").withColumn("width", F.size("v"))
    n, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = n // block_rows + 1, queries // block_queries + 1

    def block(blocks: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int")

    others = rows.select("width", block(across, 1).alias("a"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("d"), "vec_id", "v")
    asking = rows.where("is_query").select("width", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("a"), block(down, 2).alias("d"), "vec_id", "v")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            index, ids = BitSlices(np.array(left["v"].tolist(), dtype=np.int64)), left["vec_id"].to_numpy()
            copies = int(left["vec_id"].value_counts().iloc[0])  # own rows that may take the first places
            for query, vector in zip(right["vec_id"].tolist(), right["v"]):
                vector = np.asarray(vector, dtype=np.int64)
                near = index.best(vector, min(k + copies, len(ids)))
                near = near[ids[near] != query]
                scores = index.values[near] @ vector
                for i in np.lexsort((ids[near], -scores))[:k].tolist():
                    found.append((query, int(ids[near[i]]), int(scores[i])))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    cell = ["width", "a", "d"]
    near = others.groupBy(cell).cogroup(asking.groupBy(cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
