"""Near-duplicate vectors by the order of their nearest reference points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import connected_components, merge, settled

#: Vectors of one pivot list that a task compares with another such block at a time.
BLOCK = 4_000


def identified(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``v`` and a 128-bit key (``k1``, ``k2``) of ``v``, equal for equal vectors.

    ``v`` and ``k2`` are null for vectors without a direction (null, zero, or
    with null or non-finite components) and for rows without ``vec_id``.
    """
    v = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0)  # a negative zero becomes zero
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("v"))
    rows = rows.withColumn("v", F.when(finite & F.col("vec_id").isNotNull(), F.col("v")))
    key = F.when(F.col("v").isNotNull(), F.xxhash64(F.lit(1), "v"))
    return rows.select("vec_id", "v", F.coalesce(key, F.xxhash64("vec_id")).alias("k1"), F.when(key.isNotNull(), F.xxhash64(F.lit(2), "v")).alias("k2"))


def unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def apart(points: np.ndarray, most_cosine: float = 0.8) -> np.ndarray:
    """The points without those close to an earlier one, which would only tell copies of one vector apart."""
    close = np.tril(points @ points.T > most_cosine, -1)
    kept = np.ones(len(points), dtype=bool)
    for i in np.flatnonzero(close.any(axis=1)).tolist():
        kept[i] = not (close[i] & kept).any()
    return points[kept]


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, nearest: int = 6, shared: int = 1, most_pivots: int = 2_048) -> DataFrame:
    """Links and group of every vector whose cosine with others is at least ``least_cosine``.

    Takes ``vec_id`` and ``embedding``.  A vector is described by its
    ``nearest`` closest pivots in order; the pivots are vectors of the table,
    one per 64 rows and at most ``most_pivots``, chosen by a hash, no two of them
    alike, and broadcast.
    Every vector enters the inverted lists of its pivots.  Two vectors that
    share at least ``shared`` pivots are candidates, and those whose cosine in
    double precision is high enough are linked; none below it is.  A long list
    is split into blocks that meet pairwise, so nothing is left out.  Equal
    vectors are compared once and count as often as they occur.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id``
    reachable) and ``kept`` (whether that is the vector's own).  Vectors that are
    null, zero or hold null or non-finite components link with nothing, nor do
    rows without ``vec_id``; vectors of different lengths don't link.  Rows that
    repeat a ``vec_id`` count as separate vectors.
    """
    rows = identified(vectors)
    apiece = rows.where("v is not null").groupBy("k1", "k2", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    apiece = settled(apiece.withColumn("row", F.monotonically_increasing_id()))
    wanted = min(most_pivots, max(nearest, apiece.count() // 64))
    chosen = apiece.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toPandas()
    pivots: dict[int, np.ndarray] = {}
    for width, same in chosen.groupby(chosen["v"].map(len)):
        pivots[width] = apart(unit(np.array(same["v"].tolist()))).astype(np.float32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("v").to_pylist()
            orders: list[list[int]] = [[0]] * len(rows)
            for width in {len(x) for x in rows}:
                at = [i for i, x in enumerate(rows) if len(x) == width]
                points = pivots.get(width)
                if points is None:
                    continue
                for start in range(0, len(at), 1024):
                    part = at[start : start + 1024]
                    cosine = unit(np.array([rows[i] for i in part])).astype(np.float32) @ points.T
                    k = min(nearest, len(points))
                    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, 1), axis=1), 1)
                    for i, order in zip(part, near.tolist()):
                        orders[i] = order
            order = pa.array(orders, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "copies", "v")), order], ["row", "copies", "v", "pivots"])

    described = apiece.select("row", "copies", "v").mapInArrow(describe, "row long, copies long, v array<double>, pivots array<int>")
    listed = described.withColumn("width", F.size("v")).withColumn("pivot", F.explode("pivots"))
    listed = settled(listed)
    # One row per list that needs more than one block: few, as a list is one of ``nearest * pivots``.
    sizes = listed.groupBy("width", "pivot").count().select("width", "pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = listed.join(sizes, ["width", "pivot"]).withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("width", "pivot", "row", "copies", "v", "pivots", "own", other)
    placed = placed.withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        """Per vector: links found here and a vector of its class; a pair counts in its first shared list only."""
        first, second, pivot = int(rows["a"].iloc[0]), int(rows["b"].iloc[0]), int(rows["pivot"].iloc[0])
        values = unit(np.array(rows["v"].tolist()))
        order = np.sort(np.array(rows["pivots"].tolist()), axis=1)
        own, copies, row = (rows[c].to_numpy() for c in ("own", "copies", "row"))
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        need = min(shared, order.shape[1])
        for start in range(0, len(left), 512):
            part = left[start : start + 512]
            i, j = np.nonzero(values[part] @ values[right].T >= least_cosine)
            i, j = part[i], right[j]
            keep = i < j if first == second else np.ones(len(i), dtype=bool)
            i, j = i[keep], j[keep]
            for at in range(0, len(i), 1 << 18):
                x, y = i[at : at + (1 << 18)], j[at : at + (1 << 18)]
                common = (order[x][:, :, None] == order[y][:, None, :]).any(axis=2)
                lowest = np.take_along_axis(order[x], common.argmax(axis=1)[:, None], 1)[:, 0]
                linked = (common.sum(axis=1) >= need) & (lowest == pivot)
                x, y = x[linked], y[linked]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                merge(root, x, y)
        found = np.flatnonzero(links)
        return pd.DataFrame({"row": row[found], "links": links[found], "a": row[found], "b": row[root[found]]})

    found = settled(placed.groupBy("width", "pivot", "a", "b").applyInPandas(verify, "row long, links long, a long, b long"))
    groups = connected_components(found.select("a", "b"))
    told = apiece.join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left").join(groups, F.col("row") == F.col("node"), "left")
    told = settled(told.select("k1", "k2", "copies", "links", "vec_id", F.coalesce("component", "row").alias("component")))
    told = told.join(told.groupBy("component").agg(F.min("vec_id").alias("component_id")), "component")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    told = told.select("k1", "k2", links.alias("links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    every = rows.select("vec_id", "k1", "k2").join(told, ["k1", "k2"], "left")
    return every.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
