"""First arrival per key, and null-safe key joins.

"First" always means first in arrival order ``(load_batch, arrival_no)``.
Both helpers are aggregations or joins rather than windows: a window puts
every row of a key into one task, while an aggregation combines map-side, so
a key that holds a large share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = ("load_batch", "arrival_no")


def arrival_order(order: Sequence[str] = ARRIVAL) -> Column:
    return F.struct(*[F.col(c) for c in order])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL
) -> DataFrame:
    """One row per key: the row that comes first in ``order``.

    NULL keys form one group of their own.  Implemented as ``min_by`` over a
    struct of the remaining columns, which is combined map-side before the
    shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), arrival_order(order)).alias("_first")
    )
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in others])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; for semi and anti joins."""
    right_renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = [left[k].eqNullSafe(right_renamed[f"_r_{k}"]) for k in keys]
    return left.join(right_renamed, on=cond, how=how)
