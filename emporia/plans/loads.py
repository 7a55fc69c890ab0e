"""Landed-file load jobs: stage plus duplicate archive, and their variants."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.cleaning import key_column, ntz_literal, typed_column
from emporia.functions.fingerprints import md5_normalized, packed, unpacked
from emporia.operators.dedup import first_per_key
from emporia.operators.routing import load_with_archive, loaded, logged_loads, table_names, utc_now
from emporia.sources.files import read_csv_extract
from emporia.sources.lake import Lake
from emporia.sources.raw import read_raw
from emporia.specs import (
    COMMERCE_SPECS,
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TEXT,
    USERS,
    DatasetSpec,
)

log = logging.getLogger(__name__)

AUDIT_COLUMNS = T.StructType(
    [T.StructField("md5_hash", T.StringType()), T.StructField("dv_load_timestamp", T.TimestampNTZType())]
)


def _load(spark: SparkSession, base_dir: str, spec: DatasetSpec) -> DataFrame:
    lake = Lake.fresh(spark, f"load_{spec.name}")
    routes = load_with_archive(lake, spec, read_raw(spark, base_dir, spec))
    return routes.select("load_batch", "arrival_no", *spec.keys, "md5_hash", "route")


def load_orders_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed orders into stage, re-sent orders into the archive."""
    return _load(spark, base_dir, ORDERS)


def load_order_items_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed order lines into stage, re-sent lines into the archive."""
    return _load(spark, base_dir, ORDER_ITEMS)


def load_payments_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed payments into stage, re-sent payments into the archive."""
    return _load(spark, base_dir, PAYMENTS)


def load_products_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed product catalogue, archiving re-sent products."""
    return _load(spark, base_dir, PRODUCTS)


def load_sellers_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed sellers, archiving re-sent sellers."""
    return _load(spark, base_dir, SELLERS)


def load_users_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed customers, archiving re-sent customer records."""
    return _load(spark, base_dir, USERS)


def load_feedback_with_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed ratings, archiving ratings whose id was already staged."""
    return _load(spark, base_dir, FEEDBACK)


def check_catalog(spark: SparkSession, lake: Lake) -> None:
    """Fail early when the lake's catalog database cannot be reached."""
    if not spark.catalog.databaseExists(lake.database):
        raise RuntimeError(f"catalog database {lake.database} is not reachable")


def load_all(
    spark: SparkSession,
    base_dir: str,
    lake: Lake,
    specs: tuple[DatasetSpec, ...] = COMMERCE_SPECS,
    read: Callable[[SparkSession, str, DatasetSpec], DataFrame] = read_raw,
) -> dict[str, Exception]:
    """Load every dataset into the lake; the loads run concurrently.

    ``read`` gives the landed rows of a dataset.  Each load is independent: one
    failing leaves the others committed.  Returns the failures by dataset name.
    """
    check_catalog(spark, lake)
    load_ts = utc_now()

    def run(spec: DatasetSpec):
        try:
            load_with_archive(lake, spec, read(spark, base_dir, spec), load_ts)
            return spec.name, None
        except Exception as exc:  # one dataset's failure must not stop the rest
            log.exception("load of %s failed", spec.name)
            return spec.name, exc

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        results = list(pool.map(run, specs))
    return {name: exc for name, exc in results if exc is not None}


def routing_summary(lake: Lake, specs: tuple[DatasetSpec, ...] = COMMERCE_SPECS) -> DataFrame:
    """Rows read, staged, archived and skipped per dataset, from the load logs."""
    parts = [
        lake.table(table_names(s)["log"]).where(F.col("load_run").isin(logged_loads(lake, s).standing)).agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("staged").alias("staged"),
            F.sum("archived").alias("archived"),
            F.sum("skipped").alias("skipped"),
        ).select(F.lit(s.name).alias("table_name"), "rows_read", "staged", "archived", "skipped")
        for s in specs
        if lake.exists(table_names(s)["log"])
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_read", "staged", "archived", "skipped")],
    )


def load_all_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all seven landed extracts and report the routing per table."""
    lake = Lake.fresh(spark, "load_all")
    failures = load_all(spark, base_dir, lake)
    summary = routing_summary(lake)
    for name, row in ((r.table_name, r) for r in summary.collect()):
        log.info("%s: read %d, staged %d, archived %d", name, row.rows_read, row.staged, row.archived)
    if failures:
        raise RuntimeError(f"loads failed: {sorted(failures)}") from next(iter(failures.values()))
    return summary


def load_csv_files(lake: Lake, folder: str) -> DataFrame:
    """Load the landed CSV files of all seven extracts into stage and duplicate archive.

    The files of a dataset lie under ``folder`` in a folder named after it.
    They are parsed once, into a table of landed text.  Returns the route of
    every record; fails after all loads have ended if one of them failed.
    """

    def landed(spark: SparkSession, base: str, spec: DatasetSpec) -> DataFrame:
        table = f"{spec.name}_landed"
        lake.replace(read_csv_extract(spark, f"{base}/{spec.name}", spec, empty=""), table)
        return lake.table(table)

    failures = load_all(lake.spark, folder, lake, read=landed)
    if failures:
        raise RuntimeError(f"loads failed: {sorted(failures)}") from next(iter(failures.values()))
    routes = [
        lake.table(table_names(s)["routes"]).select(
            F.lit(s.name).alias("table_name"), "load_batch", "arrival_no", "md5_hash", "route"
        )
        for s in COMMERCE_SPECS
    ]
    return reduce(DataFrame.unionByName, routes)


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each stage table after loading every landing run."""
    lake = Lake.fresh(spark, "load_all")
    failures = load_all(spark, base_dir, lake)
    if failures:
        raise RuntimeError(f"loads failed: {sorted(failures)}") from next(iter(failures.values()))
    parts = [
        loaded(lake, s).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(s.name).alias("table_name"), "n"
        )
        for s in COMMERCE_SPECS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each duplicate archive after loading every landing run."""
    lake = Lake.fresh(spark, "load_all")
    failures = load_all(spark, base_dir, lake)
    if failures:
        raise RuntimeError(f"loads failed: {sorted(failures)}") from next(iter(failures.values()))
    parts = [
        loaded(lake, s, "archive").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(s.name).alias("table_name"), "n"
        )
        for s in COMMERCE_SPECS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_orders_replay(spark: SparkSession, base_dir: str, replays: int = 3) -> DataFrame:
    """Load the whole orders extract as one landed file several times.

    Each replay routes every row against what the earlier replays left, so
    the first replay stages, the second archives only, and later ones skip.
    """
    lake = Lake.fresh(spark, "replay_orders")
    raw = read_raw(spark, base_dir, ORDERS)
    for r in range(1, replays + 1):
        load_with_archive(lake, ORDERS, raw, run=F.lit(r))
    all_routes = lake.table(table_names(ORDERS)["routes"])
    return all_routes.select(F.col("load_run").alias("run"), "arrival_no", "route")


def audit_schema_upgrade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add audit columns to a live orders stage, then keep loading.

    The stage first exists without ``md5_hash`` and ``dv_load_timestamp``
    and holds landing run 1.  The columns are added in place (old rows read
    NULL, no file is rewritten) and runs 2 onward load with fingerprints.
    """
    lake = Lake.fresh(spark, "orders_upgrade")
    raw = read_raw(spark, base_dir, ORDERS)
    names = table_names(ORDERS)
    legacy = T.StructType(
        ORDERS.typed_schema().fields
        + [
            T.StructField("load_batch", T.IntegerType()),
            T.StructField("arrival_no", T.LongType()),
            T.StructField("load_run", T.IntegerType()),
        ]
    )
    lake.ensure(names["stage"], legacy, ("load_run",))
    run1 = raw.where(F.col("load_batch") == 1)
    keyed = run1.select(
        key_column("order_id", TEXT),
        *[c for c in ORDERS.business_columns if c != "order_id"],
        "load_batch",
        "arrival_no",
    )
    firsts = first_per_key(keyed, ("order_id",)).select(
        *[typed_column(c, t) if c != "order_id" else F.col(c) for c, t in ORDERS.columns],
        "load_batch",
        "arrival_no",
        F.col("load_batch").alias("load_run"),
    )
    lake.overwrite_runs(firsts, names["stage"])
    lake.add_columns(names["stage"], AUDIT_COLUMNS)
    load_with_archive(lake, ORDERS, raw.where(F.col("load_batch") != 1))
    return lake.table(names["stage"]).select(
        "order_id", F.col("load_batch").alias("first_batch"), "md5_hash"
    )


UPSERT_LOG = T.StructType([T.StructField("snapshot", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


def _upsert_schema(spec: DatasetSpec) -> T.StructType:
    landing = [
        T.StructField("arrival_no", T.LongType()),  # the arrival that gave the business values
        T.StructField("md5_hash", T.StringType()),
        T.StructField("hash_batch", T.IntegerType()),  # run and arrival that gave the fingerprint
        T.StructField("hash_arrival_no", T.LongType()),
        T.StructField("dv_load_timestamp", T.TimestampNTZType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("snapshot", T.IntegerType()),
    ]
    return T.StructType(spec.typed_schema().fields + landing)


def bucket_snapshots(lake: Lake, spec: DatasetSpec) -> dict[int, int]:
    """For each bucket of keys, the snapshot that holds its rows."""
    lake.ensure(f"{spec.name}_snapshots", _upsert_schema(spec), ("bucket", "snapshot"))
    lake.ensure(f"{spec.name}_snapshot_log", UPSERT_LOG)
    return dict(lake.table(f"{spec.name}_snapshot_log").groupBy("bucket").agg(F.max("snapshot")).collect())


def upserted_stage(lake: Lake, spec: DatasetSpec) -> DataFrame:
    """The stage that :func:`upsert_stage` keeps: the last logged snapshot of every bucket."""
    snapshots = bucket_snapshots(lake, spec)
    last = F.create_map(*[F.lit(x) for pair in snapshots.items() for x in pair]).cast("map<int,int>")
    return lake.table(f"{spec.name}_snapshots").where(last[F.col("bucket")] == F.col("snapshot")).drop("bucket", "snapshot")


def upsert_stage(lake: Lake, spec: DatasetSpec, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery of landed rows into the stage of ``spec`` and return the stage.

    A new key is inserted with its first arrival's values; a known key keeps
    its values.  Both take fingerprint and load time from the key's latest
    arrival in the delivery.

    Keys are dealt to the lake's buckets by their hash.  Only buckets that hold a
    delivered key are read and written again, beside their old rows.  One log
    entry then names the new rows of all of them, so readers see the stage
    before or after and never between.  Rows are shuffled once to meet the held
    ones and written from there; each task adds a file to the buckets it has rows of.
    """
    snapshots = bucket_snapshots(lake, spec)
    stage = lake.table(f"{spec.name}_snapshots")
    number = (stage.agg(F.max("snapshot")).first()[0] or 0) + 1  # above those that a stopped upsert left
    keys = list(spec.keys)
    rest = [c for c in spec.business_columns if c not in keys] + ["arrival_no"]
    marks = ["md5_hash", "hash_batch", "hash_arrival_no", "dv_load_timestamp"]
    order = F.struct("load_batch", "arrival_no")
    bucket = F.pmod(F.hash(*keys), F.lit(lake.buckets)).alias("bucket")
    held = []
    if snapshots:  # an empty stage holds nothing to look up, so the delivery is read once
        keyed = delivery.select(*[key_column(k, spec.types[k]) for k in keys])
        delivered = [r[0] for r in keyed.select(bucket).distinct().collect()]
        held = [(F.col("bucket") == b) & (F.col("snapshot") == snapshots[b]) for b in delivered if b in snapshots]
    rows = delivery.select(
        *[key_column(c, t) if c in keys else typed_column(c, t) for c, t in spec.columns],
        F.unhex(md5_normalized(spec.fingerprint_fields)).alias("md5_hash"),  # shuffled as bytes
        "load_batch",
        "arrival_no",
        F.col("load_batch").alias("hash_batch"),
        F.col("arrival_no").alias("hash_arrival_no"),
        ntz_literal(utc_now()).alias("dv_load_timestamp"),
    )
    new = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), order).alias("_values"), F.max_by(F.struct(*marks), order).alias("_marks")
    )
    kept = stage.where(reduce(lambda a, b: a | b, held, F.lit(False)))
    old = kept.withColumn("md5_hash", packed("md5_hash")).select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.struct(*rest).alias("_old_values"),
        F.struct(*marks).alias("_old_marks"),
    )
    joined = old.join(new, [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in keys], "full_outer").select(
        *[F.coalesce(k, f"_{k}").alias(k) for k in keys],
        F.coalesce("_old_values", "_values").alias("_values"),
        F.coalesce("_marks", "_old_marks").alias("_marks"),
    )
    written = joined.select(*keys, "_values.*", "_marks.*", bucket, F.lit(number).alias("snapshot"))
    lake.overwrite_runs(written.withColumn("md5_hash", unpacked("md5_hash")), f"{spec.name}_snapshots")
    touched = lake.table(f"{spec.name}_snapshots").where(F.col("snapshot") == number).select("bucket").distinct().collect()
    if touched:
        lake.append_values([(number, r[0]) for r in touched], f"{spec.name}_snapshot_log")
    return upserted_stage(lake, spec)


def upsert_stage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert customers run by run, refreshing only hash and load time."""
    lake = Lake.fresh(spark, "users_upsert")
    raw = read_raw(spark, base_dir, USERS)
    for run in sorted(r[0] for r in raw.select("load_batch").distinct().collect()):
        upsert_stage(lake, USERS, raw.where(F.col("load_batch") == run))
    return upserted_stage(lake, USERS).select(*USERS.business_columns, "md5_hash", F.col("hash_batch").alias("last_batch"))
