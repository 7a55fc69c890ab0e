"""Mixing of document sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import settled

#: Mean of one Poisson draw at most; larger means are sums of several draws.
HIGHEST_MEAN = 16


def poisson_count(rate: Column, uniform: Column, most: int) -> Column:
    """The inverse of the Poisson distribution of mean ``rate`` at ``uniform``; at most ``most``."""
    terms = F.transform(F.sequence(F.lit(1), F.lit(most)), lambda k: rate / k)
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("below"), F.lit(0).alias("n"))

    def step(state: Column, ratio: Column) -> Column:
        p = state["p"] * ratio
        more = (uniform >= state["below"]).cast("int")
        return F.struct(p.alias("p"), (state["below"] + p).alias("below"), (state["n"] + more).alias("n"))

    return F.aggregate(terms, start, step, lambda state: state["n"])


def poisson_sum(rate: Column, hashed: Column) -> Column:
    """A Poisson count of any mean ``rate``, drawn from the number ``hashed``.

    It adds up as many equal draws as keep the mean of each at ``HIGHEST_MEAN``
    or less, which is again Poisson, with the full mean.
    """
    # Beyond this count lies less than one in 10^15 of a draw's distribution.
    most = math.ceil(HIGHEST_MEAN + 9 * math.sqrt(HIGHEST_MEAN) + 12)
    draws = F.greatest(F.ceil(rate / HIGHEST_MEAN), F.lit(1)).cast("int")

    def add(total: Column, draw: Column) -> Column:
        number = F.when(draw == 1, hashed).otherwise(F.xxhash64(hashed, draw))
        uniform = F.pmod(number, F.lit(1 << 52)) / F.lit(float(1 << 52))
        return total + poisson_count(rate / draws, uniform, most)

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), add)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temper: float = 0.5,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Documents repeated so that each source has its target share of the text, in random order.

    A source's size is the characters of its texts.  Its target share follows
    ``weights`` or, without them, its size to the power ``temper``, which lifts
    small sources.  The mean repetition rate of its documents is target over
    size, times ``epochs``, however high.  Each document's count is drawn from
    the Poisson distribution of that mean by numbers hashed from ``seed`` and the
    document, so the same rows always give the same mix.  Counts may be 0.

    All columns stay; ``copy`` (from 0) is added and replaces a column of that
    name.  Null is a source of its own.  Sources without a weight are left out;
    null texts are empty, and a source of empty texts alone keeps rate
    ``epochs``.  Repeated rows get the same count.
    """
    kept = [c for c in docs.columns if c not in ("copy", "_source", "_rate", "_hash", "_count", "_order")]
    docs = docs.select(*kept)
    sized = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        wanted = sized.withColumn("weight", F.pow("size", F.lit(temper)))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        wanted = sized.join(F.broadcast(table), "source")  # as many rows as the caller named
    wanted = settled(wanted)  # one row per source
    all_size, all_weight = wanted.agg(F.sum("size"), F.sum("weight")).first()
    target = F.try_divide(F.col("weight") * (all_size or 0.0), F.col("size") * (all_weight or 0.0))
    rate = F.coalesce(target, F.lit(1.0)) * epochs
    rates = wanted.select(F.col("source").alias("_source"), rate.alias("_rate"))

    rated = docs.join(rates, docs["source"].eqNullSafe(rates["_source"]))
    copies = F.explode(F.sequence(F.lit(1), "_count"))
    hashed = rated.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", "text"))
    counted = hashed.withColumn("_count", poisson_sum(F.col("_rate"), F.col("_hash"))).where("_count > 0")
    mixed = counted.select(*kept, copies.alias("_copy")).select(*kept, (F.col("_copy") - 1).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text")
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return mixed.withColumn("_order", order).repartition(parts, "_order").sortWithinPartitions("_order").drop("_order")
