"""Session jobs: the stage, the stable-id dimension, conversion and a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import sessions as ss
from emporia.sources.files import read_csv_extract
from emporia.sources.lake import Lake
from emporia.sources.raw import read_raw
from emporia.specs import SESSIONS

STAGE_TABLE = "sessions_stage"
DIMENSION_TABLE = "session_dimension"
DIMENSION_LOG = "session_dimension_log"
DIMENSION_LOG_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()), T.StructField("last_id", T.LongType())])


def _dimension_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("dim_id", T.LongType()), T.StructField("md5_hash", T.StringType())]
        + SESSIONS.typed_schema().fields
        + [T.StructField("arrival_no", T.LongType()), T.StructField("load_batch", T.IntegerType())]
        + [T.StructField("step", T.IntegerType())]
    )


def write_stage(lake: Lake, raw: DataFrame) -> DataFrame:
    """Write the typed session stage, unique on md5_hash, and return it."""
    lake.replace(ss.stage_sessions(raw), STAGE_TABLE)
    return lake.table(STAGE_TABLE)


def stage_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per session fingerprint from its first arrival."""
    stage = write_stage(Lake.fresh(spark, "sessions"), read_raw(spark, base_dir, SESSIONS))
    return stage.select("md5_hash", "load_batch", "arrival_no", "Month", "Weekend", "Revenue")


def extend_dimension(lake: Lake, stage: DataFrame) -> None:
    """Append the fingerprints of staged sessions that the dimension lacks, for any number of landing runs.

    New fingerprints are numbered after the last id by run and then in
    ascending fingerprint order, as if the runs came one at a time.  Each call
    writes one step and logs it last, with its highest id; rows of a step that
    was never logged do not count and are replaced.  So a job that stopped
    part-way leaves no gap, and known fingerprints change nothing.
    """
    lake.ensure(DIMENSION_TABLE, _dimension_schema(), ("step",))
    lake.ensure(DIMENSION_LOG, DIMENSION_LOG_SCHEMA)
    last = lake.table(DIMENSION_LOG).agg(F.max("step").alias("step"), F.max("last_id").alias("last_id")).first()
    step, last_id = last["step"] or 0, last["last_id"] or 0
    fresh = stage.join(dimension_rows(lake).select("md5_hash"), "md5_hash", "left_anti")
    lake.replace(fresh, "session_dimension_new")  # computed once, then counted and numbered
    new = lake.table("session_dimension_new")
    added = new.count()
    if added:
        numbered = ss.number_rows(new, "md5_hash", last_id).withColumn("step", F.lit(step + 1))
        lake.overwrite_runs(numbered, DIMENSION_TABLE)
        lake.append(lake.spark.createDataFrame([(step + 1, last_id + added)], DIMENSION_LOG_SCHEMA), DIMENSION_LOG)


def dimension_rows(lake: Lake) -> DataFrame:
    """The session dimension: all rows of logged steps."""
    steps = lake.table(DIMENSION_LOG).agg(F.max("step").alias("step")).first()["step"] or 0
    return lake.table(DIMENSION_TABLE).where(F.col("step") <= steps).drop("step")


def session_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session dimension with stable ids that grow with the landing run."""
    lake = Lake.fresh(spark, "sessions")
    extend_dimension(lake, ss.stage_sessions(read_raw(spark, base_dir, SESSIONS)))
    return dimension_rows(lake).select("md5_hash", "dim_id", "load_batch")


def sessions_from_csv(lake: Lake, folder: str) -> DataFrame:
    """Landed session CSV files to the typed stage and on into the dimension, which is returned.

    The stage holds the files of this call, unique on md5_hash; a session that
    an earlier call brought keeps its id.
    """
    stage = write_stage(lake, read_csv_extract(lake.spark, folder, SESSIONS))
    extend_dimension(lake, stage)
    return dimension_rows(lake).select("md5_hash", "dim_id", "load_batch", *SESSIONS.business_columns)


def session_conversion_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, purchases and conversion rate per month name."""
    stage = ss.stage_sessions(read_raw(spark, base_dir, SESSIONS))
    return ss.conversion(stage, "Month").select("Month", "sessions", "purchases", "conversion")


def conversion_by_visitor_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, purchases and conversion rate per visitor type and weekend."""
    stage = ss.stage_sessions(read_raw(spark, base_dir, SESSIONS))
    return ss.conversion(stage, "VisitorType", "Weekend").select(
        "VisitorType", "Weekend", "sessions", "purchases", "conversion"
    )


def purchase_intent_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on staged sessions, save the model, score every session."""
    from emporia.operators import model as pm

    lake = Lake.fresh(spark, "sessions")
    stage = write_stage(lake, read_raw(spark, base_dir, SESSIONS))
    fitted = pm.fit(stage)
    fitted.write().overwrite().save(f"{lake.root}/purchase_intent_model")
    return pm.score(fitted, stage)


def traffic_type_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, mean bounce rate, purchases and conversion per traffic source.

    Shows which acquisition channels bring sessions that buy.  TrafficType
    is the integer channel code; an unreadable code is its own group.
    """
    stage = ss.stage_sessions(read_raw(spark, base_dir, SESSIONS))
    return (
        stage.groupBy("TrafficType")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("BounceRates").alias("avg_bounce_rate"),
            F.sum(F.when(F.col("Revenue") == 1, 1).otherwise(0)).cast("long").alias("purchases"),
        )
        .withColumn("conversion", (F.col("purchases") / F.col("sessions")).cast("double"))
    )
