"""Merkle manifest of a dataset: digests that prove each record by itself.

The records of a source are the leaves of a tree, and the roots of all sources
are the leaves of one more tree, whose root stands for the dataset.  Every node
is the SHA-256 of up to ``FAN`` consecutive nodes below it.

The trees are never held whole.  Nodes are labelled by tree, level and number,
and handled in the order of their labels, lowest level first: a node sends its
digest to its parent, and the queue of digests on their way is sorted by the
parent's label.  Within a block of ``FAN ** HEIGHT`` leaves that queue is a heap
in one task; between blocks it is a table that Spark shuffles and sorts.  The
same order backwards carries the other digests on the way to the root down to
the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.common import in_order, settled

FAN = 3
#: Levels of a tree that one task handles at once: 3 ** 9 = 19,683 leaves.
HEIGHT = 9

Label = tuple[int, int]


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record's values, each as ``bytes:value``, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def levels_above(leaves: int, block: int, height: int) -> int:
    """Levels of the subtree over a block: all but a tree's only block reach up to the next block."""
    if block:
        return height
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> tuple[str, dict[Label, list[str]]]:
    """The digest over a block, and for each inner node (in label order) the digests below it."""
    if not levels:
        return leaves[0], {}
    queue = [(1, i // FAN, i, x) for i, x in enumerate(leaves)]  # sorted, so a heap already
    below: dict[Label, list[str]] = {}
    while True:
        level, number = label = queue[0][:2]
        run = below[label] = []
        while queue and queue[0][:2] == label:
            run.append(heapq.heappop(queue)[3])
        if level == levels:
            return digest(run), below
        heapq.heappush(queue, (level + 1, number // FAN, number, digest(run)))


def sweep_down(
    count: int, below: dict[Label, list[str]], before: list[str], after: list[str]
) -> tuple[list[list[str]], list[list[str]]]:
    """For each of ``count`` leaves, the digests before and after it at every level up to the root.

    ``before`` and ``after`` are those of the block itself.
    """
    ways = {next(reversed(below), (0, 0)): (before, after)}
    for (level, number), run in reversed(below.items()):
        left, right = ways.pop((level, number))
        for place in range(len(run)):
            way = ["".join(run[:place]), *left], ["".join(run[place + 1 :]), *right]
            ways[level - 1, number * FAN + place] = way
    found = [ways[0, i] for i in range(count)]
    return [x for x, _ in found], [x for _, x in found]


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place (from 0) in the order of ``order`` among those of equal ``tree``.

    The rows are sorted over all partitions, so a large tree is spread over
    many.  Only one row for each partition reaches the driver: how many rows of
    its last tree it holds.
    """
    rows = in_order(rows, F.col("tree"), *[F.col(c) for c in order])
    sizes = rows.groupBy("part", "tree").agg(F.count("*").alias("n")).groupBy("part")
    ends = sizes.agg(F.min("tree").alias("first"), F.max("tree").alias("last"), F.max_by("n", "tree").alias("n"))
    begun: dict[int, tuple[str | None, int]] = {}  # the tree that a partition may go on with, and its rows so far
    tree, n = None, 0
    for end in sorted(ends.collect()):
        begun[end["part"]] = tree, n
        n = end["n"] + (n if end["first"] == end["last"] == tree else 0)
        tree = end["last"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, n = None, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            if n < 0:
                tree, n = begun[batch.column("part")[0].as_py()]
            trees = batch.column("tree").to_numpy(zero_copy_only=False)
            place = np.arange(batch.num_rows)
            starts = np.maximum.accumulate(np.where(np.append(True, trees[1:] != trees[:-1]), place, 0))
            at = place - starts + np.where((starts == 0) & (trees[0] == tree), n, 0)
            tree, n = trees[-1], int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "at"])

    return rows.mapInArrow(count, T.StructType([*rows.schema.fields, T.StructField("at", T.LongType())])).drop("part")


def _ordered(block: pa.Table) -> pa.Table:
    return block.take(pa.array(np.argsort(block.column("at").to_numpy())))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of all trees block by block: those given, one for each of their blocks, and so on up to the roots."""
    block = F.floor(F.col("at") / FAN**height).cast("long").alias("block")

    def up(key: tuple, table: pa.Table) -> pa.Table:
        tree, number = (x.as_py() for x in key)
        leaves = _ordered(table).column("digest").to_pylist()
        top, _ = sweep_up(leaves, levels_above(len(leaves), number, height))
        return pa.table({"tree": [tree], "at": pa.array([number], pa.int64()), "digest": [top]})

    rounds = [nodes]
    while True:
        slim = rounds[-1].select("tree", block, "at", "digest")
        rounds.append(settled(slim.groupBy("tree", "block").applyInArrow(up, "tree string, at long, digest string")))
        if not rounds[-1].agg(F.max("at")).first()[0]:
            return rounds


def _descend(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the way up from each: ``above`` holds that of their blocks."""
    block = F.floor(F.col("at") / FAN**height).cast("long").alias("block")
    ways = [("before", "array<string>"), ("after", "array<string>")]
    schema = T.StructType([*nodes.schema.fields, *[T.StructField(n, T.ArrayType(T.StringType())) for n, _ in ways], T.StructField("subroot", T.StringType())])

    def down(key: tuple, table: pa.Table, top: pa.Table) -> pa.Table:
        table = _ordered(table).drop_columns("block")
        leaves = table.column("digest").to_pylist()
        _, below = sweep_up(leaves, levels_above(len(leaves), key[1].as_py(), height))
        before, after = sweep_down(len(leaves), below, top.column("before")[0].as_py(), top.column("after")[0].as_py())
        for name, way in (("before", before), ("after", after)):
            table = table.append_column(name, pa.array(way, pa.list_(pa.string())))
        return table.append_column("subroot", pa.array([top.column("subroot")[0].as_py()] * len(leaves), pa.string()))

    tops = above.select("tree", F.col("at").alias("block"), "before", "after", "subroot")
    return nodes.select("*", block).groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInArrow(down, schema)


def merkle_proofs(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Every leaf with its source's root, the dataset's root and the way between.

    Takes ``source``, ``doc_id`` and ``leaf`` (a hex digest) beside any other
    columns, which stay.  Leaves stand in the order of ``doc_id``, those without
    it first and equal ones by ``leaf``; sources in the order of their bytes,
    null first.  While a tree has several nodes at a level, every ``FAN`` of
    them become one, and so does what is left at the end, even a single node.

    Adds ``subroot``, ``root``, ``before`` and ``after``, which replace columns
    of these names.  The last two hold, for each level from the leaf up, the
    digests left and right of the way to the root: :func:`folded` takes them.
    Without rows there is no root and no result.
    """
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "before", "after")]
    # A null source sorts before an empty one, and both are keys that group.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = leaves.select(F.struct(*columns).alias("row"), tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"))
    rounds = _climb(numbered(rows, "doc_id", "digest").drop("doc_id"), height)
    tops = rounds.pop()

    sources = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    joint = _climb(numbered(sources, "name"), height)
    top = joint.pop()
    root = top.select("digest").first()
    none = F.array().cast("array<string>")
    ways = top.select("tree", "at", none.alias("before"), none.alias("after"), F.col("digest").alias("subroot"))
    for nodes in reversed(joint):
        ways = _descend(nodes, ways, height)
    ways = ways.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", F.col("digest").alias("subroot"))
    for nodes in reversed(rounds):
        ways = _descend(nodes, ways, height)
    return ways.select("row.*", "subroot", F.lit(root and root["digest"]).alias("root"), "before", "after")


def folded(leaf: str | Column) -> Column:
    """The root that follows from ``leaf`` and the digests ``before`` and ``after`` on its way up."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    levels = F.arrays_zip("before", "after")
    return F.aggregate(levels, start, lambda x, level: F.sha2(F.concat(level["before"], x, level["after"]), 256))


def proof_digest() -> Column:
    """SHA-256 of all digests beside the way up, level by level."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda left, right: F.concat(left, right)), ""), 256)
