"""Streaming loads: orders into stage and archive, sessions into the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.cleaning import ntz_literal, parse_timestamp, strip
from emporia.operators.routing import load_with_archive, table_names
from emporia.plans.sessions import STAGE_TABLE, dimension_rows, extend_dimension
from emporia.operators.sessions import stage_sessions
from emporia.sources.lake import Lake
from emporia.specs import ORDERS, SESSIONS, DatasetSpec


def landed_stream(spark: SparkSession, path: str, spec: DatasetSpec, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(spec.raw_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, until_done: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def orders_stream_load(
    spark: SparkSession, lake: Lake, landed: str, files_per_batch: int | None = None, until_done: bool = True
):
    """Stream landed order files into the orders stage and duplicate archive.

    Each micro-batch is applied by :func:`load_with_archive`, which leaves rows
    alone that are already loaded, redoes unfinished runs, and loads what a
    later file adds to a run; the stream's checkpoint tracks which files were
    seen.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_with_archive(lake, ORDERS, batch)

    stream = landed_stream(spark, landed, ORDERS, files_per_batch)
    return _run(stream.writeStream.foreachBatch(apply), f"{lake.root}/_checkpoints/orders_load", until_done)


def orders_routes(lake: Lake) -> DataFrame:
    return lake.table(table_names(ORDERS)["routes"]).select(
        "load_batch", "arrival_no", "order_id", "md5_hash", "route"
    )


def sessions_stream_dimension(
    spark: SparkSession, lake: Lake, landed: str, files_per_batch: int | None = None, until_done: bool = True
):
    """Stream landed session files into the stage and the session dimension.

    The stage keeps the first arrival of each fingerprint and the dimension
    appends only unseen fingerprints, so a replayed micro-batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = stage_sessions(batch).persist()  # for the stage and for the dimension
        try:
            if lake.exists(STAGE_TABLE):
                known = lake.table(STAGE_TABLE).select("md5_hash")
                lake.append(staged.join(known, "md5_hash", "left_anti"), STAGE_TABLE)
            else:
                lake.replace(staged, STAGE_TABLE)
            extend_dimension(lake, staged)
        finally:
            staged.unpersist()

    stream = landed_stream(spark, landed, SESSIONS, files_per_batch)
    return _run(stream.writeStream.foreachBatch(apply), f"{lake.root}/_checkpoints/sessions_dim", until_done)


def session_dimension_ids(lake: Lake) -> DataFrame:
    return dimension_rows(lake).select("md5_hash", "dim_id", "load_batch")


DAILY_KEYS = "daily_order_keys"
DAILY_COUNTS = "daily_order_counts"
DAILY_PROGRESS = "daily_order_progress"


def daily_orders_stream(
    spark: SparkSession,
    lake: Lake,
    landed: str,
    files_per_batch: int | None = None,
    until_done: bool = True,
    delay_days: int = 7,
):
    """Distinct orders per order day, dropping rows behind the watermark.

    After each micro-batch the watermark is the latest event time seen so
    far minus ``delay_days``; a row earlier than the watermark left by the
    previous micro-batches is dropped as late.  Spark's built-in late-row
    filter lags one micro-batch further (it uses the watermark from two
    batches back, so that chained stateful operators agree), so the rule is
    applied here explicitly: every micro-batch records its latest event time
    in a progress table and filters against what earlier batches recorded.

    Each micro-batch writes its distinct (day, order) pairs under their day and
    its batch id and rewrites the counts of the days it touched; replaying a batch
    after a restart rewrites the same partitions with the same rows.
    """
    from pyspark.sql import types as T

    events = landed_stream(spark, landed, ORDERS, files_per_batch).select(
        strip("order_id").alias("order_id"), parse_timestamp("order_date").alias("event_time")
    )
    lake.ensure(
        DAILY_KEYS,
        T.StructType(
            [
                T.StructField("order_id", T.StringType()),
                T.StructField("order_day", T.DateType()),
                T.StructField("batch_id", T.LongType()),
            ]
        ),
        ("order_day", "batch_id"),
    )
    lake.ensure(
        DAILY_COUNTS,
        T.StructType([T.StructField("orders", T.LongType()), T.StructField("order_day", T.DateType())]),
        ("order_day",),
    )
    lake.ensure(
        DAILY_PROGRESS,
        T.StructType(
            [T.StructField("latest_event", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())]
        ),
        ("batch_id",),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("event_time").isNotNull())
        seen = lake.table(DAILY_PROGRESS).where(F.col("batch_id") < batch_id)
        latest = seen.agg(F.max("latest_event").alias("m")).first()["m"]
        if latest is not None:
            timed = timed.where(F.col("event_time") >= ntz_literal(latest) - F.expr(f"INTERVAL {delay_days} DAYS"))
        pairs = timed.select(F.to_date("event_time").alias("order_day"), "order_id").distinct()
        lake.overwrite_runs(pairs.withColumn("batch_id", F.lit(batch_id).cast("long")), DAILY_KEYS)
        keys = lake.table(DAILY_KEYS)
        touched = keys.where(F.col("batch_id") == batch_id).select("order_day").distinct().collect()  # calendar days
        counts = (
            keys.where(F.col("order_day").isin([r[0] for r in touched]))  # reads the partitions of these days only
            .groupBy("order_day")
            .agg(F.count_distinct("order_id").alias("orders"))
        )
        lake.overwrite_runs(counts, DAILY_COUNTS)
        newest = batch.agg(F.max("event_time").alias("latest_event"))
        lake.overwrite_runs(newest.withColumn("batch_id", F.lit(batch_id).cast("long")), DAILY_PROGRESS)

    return _run(events.writeStream.foreachBatch(apply), f"{lake.root}/_checkpoints/daily_orders", until_done)


def daily_counts(lake: Lake) -> DataFrame:
    return lake.table(DAILY_COUNTS).select("order_day", "orders")
