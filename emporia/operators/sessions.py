"""Web shopping sessions: fingerprints, the stage and the session dimension.

Sessions carry no id, so a session is identified by its fingerprint: the
MD5 of 18 ``Name=value`` pairs with values stripped (case kept) and the two
flags reduced to 0/1.  White space around values therefore never makes two
sessions differ, while case does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.cleaning import parse_flag, strip, typed_column
from emporia.functions.fingerprints import md5_labelled
from emporia.operators.dedup import first_per_key
from emporia.specs import FLAG, SESSIONS

SESSION_COLUMNS = SESSIONS.business_columns


def session_fingerprint() -> Column:
    pairs = []
    for name, kind in SESSIONS.columns:
        value = parse_flag(name).cast("string") if kind == FLAG else strip(name)
        pairs.append((name, value))
    return md5_labelled(pairs)


def fingerprinted(raw: DataFrame) -> DataFrame:
    """Typed session columns with fingerprint and landing columns."""
    return raw.select(
        session_fingerprint().alias("md5_hash"),
        *[typed_column(c, t) for c, t in SESSIONS.columns],
        "load_batch",
        "arrival_no",
    )


def stage_sessions(raw: DataFrame) -> DataFrame:
    """One typed row per fingerprint, from its first arrival."""
    return first_per_key(fingerprinted(raw), ("md5_hash",))


def number_rows(df: DataFrame, order_col: str, start: int, prefix_len: int = 3) -> DataFrame:
    """Add ``dim_id``: start + 1, start + 2, ... by ``load_batch`` and then ascending ``order_col``.

    ``order_col`` must be hex text (a fingerprint).  Rows are numbered within
    buckets of equal run and prefix, and each bucket's offset is the count of
    rows in lower buckets.  There are at most 16 ** ``prefix_len`` buckets a
    run, so the offsets table is small and broadcast, and numbering never runs
    on a single partition.
    """
    bucket = ["load_batch", "_prefix"]
    bucketed = df.withColumn("_prefix", F.substring(F.col(order_col), 1, prefix_len))
    sizes = bucketed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(*bucket, (F.sum("_size").over(Window.orderBy(*bucket)) - F.col("_size")).alias("_offset"))
    within = Window.partitionBy(*bucket).orderBy(order_col)
    return (
        bucketed.join(F.broadcast(offsets), bucket)
        .withColumn("dim_id", (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_prefix", "_offset")
    )


def conversion(stage: DataFrame, *group_cols: str) -> DataFrame:
    """Sessions, purchases and conversion rate per group."""
    return (
        stage.groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(F.when(F.col("Revenue") == 1, 1).otherwise(0)).cast("long").alias("purchases"),
        )
        .withColumn("conversion", (F.col("purchases") / F.col("sessions")).cast("double"))
    )
