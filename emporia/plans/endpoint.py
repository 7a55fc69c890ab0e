"""Record-endpoint jobs: loads into stage and promotion to final and archive.

Loads take the landed runs as one DataFrame with a ``run`` column (see
:func:`emporia.sources.files.read_json_runs`) and apply them in run order.
Promotions that work straight from the raw tables take ``(spark, base_dir)``.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.cleaning import ntz_literal
from emporia.functions.fingerprints import packed, unpacked
from emporia.operators import endpoint as ep
from emporia.operators.dedup import first_per_key
from emporia.operators.routing import utc_now
from emporia.sources.files import RUN
from emporia.sources.lake import Lake
from emporia.sources.raw import read_raw
from emporia.specs import FEEDBACK, FEEDBACK_CONTENT_FIELDS, ORDER_ITEMS, ORDERS, PAYMENTS, DatasetSpec

log = logging.getLogger(__name__)

AUDIT = [
    T.StructField("md5_hash", T.StringType()),
    T.StructField("dv_load_timestamp", T.TimestampNTZType()),
]


def _text_schema(spec: DatasetSpec, extra: list[T.StructField] = ()) -> T.StructType:
    raw = spec.raw_schema().fields
    return T.StructType(raw[:-2] + list(extra) + raw[-2:] + [T.StructField("load_run", T.IntegerType())])


def endpoint_schema(spec: DatasetSpec) -> T.StructType:
    """Rows of the stage, final and archive tables: text as sent, audit columns and ``load_run``."""
    return _text_schema(spec, AUDIT)


def _route_schema(spec: DatasetSpec) -> T.StructType:
    return _text_schema(spec, AUDIT + [T.StructField("route", T.StringType())])


def _runs(records: DataFrame) -> list[int]:
    """The landed runs, those whose payload is empty included."""
    folders = {int(m[1]) for f in records.inputFiles() if (m := re.search(rf"/{RUN}=(\d+)/", f))}
    return sorted(folders or {r[0] for r in records.select(RUN).distinct().collect()})


def _stamp(df: DataFrame, load_ts: dt.datetime, run: int) -> DataFrame:
    return df.withColumn("dv_load_timestamp", ntz_literal(load_ts)).withColumn(
        "load_run", F.lit(run)
    )


def load_new_records(
    lake: Lake,
    spec: DatasetSpec,
    records: DataFrame,
    run: int,
    keys: tuple[str, ...],
    hash_fields: tuple[str, ...],
    drop_headers: bool = False,
    load_ts: dt.datetime | None = None,
) -> None:
    """Append one run's records whose exact key is new to the stage.

    Appending is idempotent: records of a run that was already applied all
    have known keys, so a repeated or resumed run appends nothing.
    """
    stage = f"{spec.name}_stage"
    lake.ensure(stage, endpoint_schema(spec), ("load_run",))
    rows = records.where(F.col(RUN) == run).drop(RUN)
    if drop_headers:
        rows = ep.drop_header_rows(rows)
    fresh = ep.with_raw_hash(ep.new_keys(rows, lake.table(stage), keys), hash_fields)
    lake.append(_stamp(fresh, load_ts or utc_now(), run), stage)


def api_load(
    lake: Lake,
    spec: DatasetSpec,
    records: DataFrame,
    keys: tuple[str, ...] | None = None,
    hash_fields: tuple[str, ...] | None = None,
    drop_headers: bool = False,
) -> DataFrame:
    """Apply every landed run in order; returns the stage."""
    keys = keys or spec.keys
    hash_fields = hash_fields or tuple(spec.business_columns)
    for run in _runs(records):
        load_new_records(lake, spec, records, run, keys, hash_fields, drop_headers)
    lake.ensure(f"{spec.name}_stage", endpoint_schema(spec), ("load_run",))
    return lake.table(f"{spec.name}_stage")


class ConflictingKeysError(KeyError):
    """A run repeats keys, within itself or against earlier runs."""

    def __init__(self, message: str, conflicts: int):
        super().__init__(message)
        self.conflicts = conflicts


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("load_batch", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("conflicting_keys", T.LongType()),
    ]
)


def append_run_or_reject(lake: Lake, spec: DatasetSpec, records: DataFrame, run: int) -> tuple[str, int, int]:
    """Append a whole run as sent, or reject it whole on a repeated key.

    Raises :class:`ConflictingKeysError` on conflicting keys, naming the table
    that lists them all; nothing of a rejected run is appended.
    """
    key = spec.keys[0]
    stage = f"{spec.name}_stage"
    lake.ensure(stage, _text_schema(spec), ("load_run",))
    rows = records.where(F.col(RUN) == run).drop(RUN)
    lake.ensure(f"{spec.name}_rejected_keys", T.StructType([T.StructField(key, T.StringType()), T.StructField("load_run", T.IntegerType())]), ("load_run",))
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    earlier = lake.table(stage).where(F.col("load_run") != run)  # this run's own rows are those of a broken attempt
    known = rows.select(key).join(earlier.select(key).distinct(), key, "left_semi")
    conflicts = repeated.unionByName(known).distinct()
    rejected = f"{spec.name}_rejected_keys"
    lake.empty_runs(rejected, [run])  # the conflicts of an earlier delivery of the run
    lake.overwrite_runs(conflicts.withColumn("load_run", F.lit(run)), rejected)
    n_conflicts = lake.table(rejected).where(F.col("load_run") == run).count()
    if n_conflicts:
        raise ConflictingKeysError(f"run {run}: {n_conflicts} conflicting {key} values, listed in {lake.name(rejected)}", n_conflicts)
    lake.overwrite_run(rows.withColumn("load_run", F.lit(run)), stage, run)
    return "loaded", rows.count(), 0


def api_append_runs(lake: Lake, spec: DatasetSpec, records: DataFrame) -> DataFrame:
    """Apply each landed run whole or not at all; returns one status per run.

    A run's status is written as soon as it is known, and runs that were loaded
    are left alone, so a job that was stopped goes on where it was.  A rejected
    run is tried again: it may have come again without its fault.
    """
    table = f"{spec.name}_load_status"
    lake.ensure(table, STATUS_SCHEMA, ("load_batch",))
    done = {r[0] for r in lake.table(table).where("status = 'loaded'").select("load_batch").collect()}
    for run in _runs(records):
        if run in done:
            continue
        try:
            status = append_run_or_reject(lake, spec, records, run)
        except ConflictingKeysError as exc:
            log.error("rejected %s %s", spec.name, exc)
            status = ("rejected", 0, exc.conflicts)
        lake.overwrite_runs(lake.spark.createDataFrame([(run, *status)], STATUS_SCHEMA), table)
    return lake.table(table).select(*STATUS_SCHEMA.fieldNames())


def _promote(
    lake: Lake,
    spec: DatasetSpec,
    prefix: str,
    run: int,
    candidates: DataFrame,
    router,
) -> None:
    """Route candidates against earlier final/archive rows and write run ``run``.

    What an earlier call wrote of the run is replaced, also by nothing.
    """
    names = {t: f"{prefix}_{t}" for t in ("routes", "final", "archive")}
    lake.ensure(names["final"], endpoint_schema(spec), ("load_run",))
    lake.clone_schema(names["final"], names["archive"])
    lake.ensure(names["routes"], _route_schema(spec), ("load_run",))
    earlier = F.col("load_run") != run
    final = lake.table(names["final"]).where(earlier)
    archive = lake.table(names["archive"]).where(earlier)
    routed = router(candidates.drop("load_run"), final, archive).withColumn("load_run", F.lit(run))
    lake.empty_runs(names["routes"], [run])
    lake.overwrite_runs(routed, names["routes"])
    routes = lake.table(names["routes"]).where(F.col("load_run") == run)
    for t in ("final", "archive"):
        lake.overwrite_run(routes.where(F.col("route") == t).drop("route"), names[t], run)


def promote_stage(lake: Lake, run: int, names: tuple[str, ...] = ("orders", "order_items", "payments", "feedback")) -> DataFrame:
    """Promote whole stage tables of ``lake`` into its final and archive tables, as run ``run``.

    Works on tables that exist: ``<name>_stage`` holds a delivery with its
    ``md5_hash``, ``<name>_final`` and ``<name>_archive`` what earlier runs
    left, which stays as it is.  Repeating a run replaces its own rows only.
    Returns ``table_name``, ``arrival_no`` and ``route`` of every stage row.
    """
    routers = {
        "orders": (ORDERS, lambda c, f, a: ep.route_by_key(c, f, a, ORDERS.keys)),
        "order_items": (ORDER_ITEMS, lambda c, f, a: ep.route_by_content(c, f, a, ORDER_ITEMS.keys)),
        "payments": (PAYMENTS, lambda c, f, a: ep.route_by_content(c, f, a, PAYMENTS.keys)),
        "feedback": (FEEDBACK, ep.route_unique_hash),
    }

    def promote(name: str) -> DataFrame:
        spec, router = routers[name]
        _promote(lake, spec, name, run, lake.table(f"{name}_stage"), router)
        routes = lake.table(f"{name}_routes").where(F.col("load_run") == run)
        return routes.select(F.lit(name).alias("table_name"), "arrival_no", "route")

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return reduce(DataFrame.unionByName, pool.map(promote, names))


def promote_new_content(lake: Lake, run: int) -> DataFrame:
    """Promote the ratings of ``feedback_stage`` by content into the final and archive tables in use, as run ``run``.

    The stage needs ``md5_hash`` over a rating's content without its id.  Rows
    that both tables held before stay.  Returns the route of every stage row.
    """
    _promote(lake, FEEDBACK, "feedback", run, lake.table("feedback_stage"), ep.route_new_content)
    return lake.table("feedback_routes").where(F.col("load_run") == run).select("feedback_id", "arrival_no", "md5_hash", "route")


def _hashed_run(raw: DataFrame, run: int, keys, fields, drop_headers=False) -> DataFrame:
    rows = raw.where(F.col("load_batch") == run)
    if drop_headers:
        rows = ep.drop_header_rows(rows)
    return ep.with_raw_hash(ep.first_in_run(rows, keys), fields).withColumn(
        "dv_load_timestamp", F.lit(None).cast("timestamp_ntz")
    )


def _raw_runs(raw: DataFrame) -> list[int]:
    return sorted(r[0] for r in raw.select("load_batch").distinct().collect())


def promote_orders_to_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promote each run's staged orders to final by key, archiving known ids once."""
    lake = Lake.fresh(spark, "promote_orders")
    raw = read_raw(spark, base_dir, ORDERS)
    def router(c, f, a):
        return ep.route_by_key(c, f, a, ["order_id"])

    for run in _raw_runs(raw):
        cands = _hashed_run(raw, run, ["order_id"], ORDERS.business_columns)
        _promote(lake, ORDERS, "orders", run, cands, router)
    return lake.table("orders_routes").select("load_batch", "order_id", "arrival_no", "route")


def _promote_by_content(spark, base_dir, spec, drop_headers):
    lake = Lake.fresh(spark, f"promote_{spec.name}")
    raw = read_raw(spark, base_dir, spec)
    keys = list(spec.keys)
    def router(c, f, a):
        return ep.route_by_content(c, f, a, keys)

    for run in _raw_runs(raw):
        cands = _hashed_run(raw, run, keys, spec.business_columns, drop_headers)
        _promote(lake, spec, spec.name, run, cands, router)
    return lake.table(f"{spec.name}_routes").select("load_batch", *keys, "arrival_no", "md5_hash", "route")


def promote_order_items_to_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promote each run's staged order lines by content."""
    return _promote_by_content(spark, base_dir, ORDER_ITEMS, drop_headers=True)


def promote_payments_to_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promote each run's staged payments by content."""
    return _promote_by_content(spark, base_dir, PAYMENTS, drop_headers=False)


def feedback_stage(raw_feedback: DataFrame) -> DataFrame:
    """First arrival of each exact feedback_id, with the content fingerprint."""
    return ep.with_raw_hash(first_per_key(raw_feedback, ("feedback_id",)), FEEDBACK_CONTENT_FIELDS)


def promote_feedback_to_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """One promotion of the whole feedback stage by content uniqueness."""
    lake = Lake.fresh(spark, "promote_feedback")
    stage = feedback_stage(read_raw(spark, base_dir, FEEDBACK)).withColumn(
        "dv_load_timestamp", F.lit(None).cast("timestamp_ntz")
    )
    _promote(lake, FEEDBACK, "feedback", 1, stage, ep.route_unique_hash)
    return lake.table("feedback_routes").select("feedback_id", "arrival_no", "md5_hash", "route")


def _feedback_runs(spark, base_dir):
    raw = read_raw(spark, base_dir, FEEDBACK)
    for run in _raw_runs(raw):
        yield run, _hashed_run(raw, run, ["feedback_id"], FEEDBACK_CONTENT_FIELDS)


def _insert_new_hashes(lake: Lake, run: int, stage_run: DataFrame) -> None:
    """Insert a run's rows whose content hash final does not hold yet."""
    def router(c, f, a):
        return c.join(f.select("md5_hash").distinct(), "md5_hash", "left_anti").withColumn("route", F.lit("final"))

    _promote(lake, FEEDBACK, "feedback_new_hash", run, stage_run, router)


def promote_feedback_new_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert staged ratings whose content hash is not yet final, run by run."""
    lake = Lake.fresh(spark, "feedback_new_hash")
    for run, stage_run in _feedback_runs(spark, base_dir):
        _insert_new_hashes(lake, run, stage_run)
    return lake.table("feedback_new_hash_final").select("load_batch", "feedback_id", "arrival_no", "md5_hash")


def archive_rekeyed_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive ratings whose content is already final under another id.

    Runs after each run's new-hash insertions and sees them.  The archive is
    unique on md5_hash: within a run the first arrival of a hash wins.
    """
    lake = Lake.fresh(spark, "feedback_rekeyed")
    schema = _text_schema(FEEDBACK, AUDIT)
    lake.ensure("feedback_rekeyed_routes", schema, ("load_run",))
    lake.ensure("feedback_rekeyed_archive", schema, ("load_run",))
    for run, stage_run in _feedback_runs(spark, base_dir):
        _insert_new_hashes(lake, run, stage_run)
        final = lake.table("feedback_new_hash_final")
        archived = lake.table("feedback_rekeyed_archive").where(F.col("load_run") != run)
        # One row per content before any join on it: copies of one content stay apart.
        unknown_ids = stage_run.join(final.select("feedback_id").distinct(), "feedback_id", "left_anti")
        firsts = (
            unknown_ids.groupBy("md5_hash")
            .agg(F.min("arrival_no").alias("arrival_no"))
            .join(final.select("md5_hash").distinct(), "md5_hash", "left_semi")
            .join(archived.select("md5_hash").distinct(), "md5_hash", "left_anti")
        )
        picked = stage_run.join(firsts.select("arrival_no"), "arrival_no", "left_semi").withColumn("load_run", F.lit(run))
        lake.overwrite_runs(picked, "feedback_rekeyed_routes")
        routed = lake.table("feedback_rekeyed_routes").where(F.col("load_run") == run)
        lake.overwrite_run(routed, "feedback_rekeyed_archive", run)
    return lake.table("feedback_rekeyed_archive").select("load_batch", "feedback_id", "arrival_no", "md5_hash")


def promote_after_upgrade_not_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """NOT IN promotion when final holds rows from before the audit columns.

    Final is created without audit columns and loaded with the first run,
    then gains ``md5_hash`` (NULL for those rows).  Candidates from the later
    runs are promoted when their hash is NOT IN final's hashes, with SQL's
    three-valued logic: one NULL hash in final blocks every candidate.
    """
    lake = Lake.fresh(spark, "feedback_upgrade")
    raw = read_raw(spark, base_dir, FEEDBACK)
    lake.ensure("feedback_final", _text_schema(FEEDBACK), ("load_run",))
    run1 = ep.first_in_run(raw.where(F.col("load_batch") == 1), ["feedback_id"])
    lake.overwrite_runs(run1.withColumn("load_run", F.lit(1)), "feedback_final")
    lake.add_columns("feedback_final", T.StructType(AUDIT))
    candidates = feedback_stage(raw.where(F.col("load_batch") != 1))
    return ep.not_in_hashes(candidates, lake.table("feedback_final")).select(
        "feedback_id", "arrival_no", "md5_hash"
    )


def _promote_staged(lake: Lake, spec: DatasetSpec, keys: tuple[str, ...], run: int, router) -> None:
    """Promote the whole stage table as run ``run``, like :func:`_promote`.

    Every stage row is routed by its key and fingerprint alone, which the routes
    table keeps with its place in the landing.  Whole rows are read only from the
    runs that have rows to move.
    """
    place = ["staged_run", "arrival_no"]

    def narrow(table: str) -> DataFrame:
        return lake.table(f"{spec.name}_{table}").select(*keys, packed("md5_hash").alias("md5_hash"), F.col("load_run").alias("staged_run"), "arrival_no")

    names = {t: f"{spec.name}_{t}" for t in ("stage", "routes", "final", "archive")}
    lake.ensure(names["final"], endpoint_schema(spec), ("load_run",))
    lake.clone_schema(names["final"], names["archive"])
    final, archive = (narrow(t).where(F.col("staged_run") != run) for t in ("final", "archive"))
    routed = router(narrow("stage"), final, archive).withColumns({"md5_hash": unpacked("md5_hash"), "load_run": F.lit(run)})
    lake.ensure(names["routes"], routed.schema, ("load_run",))
    lake.empty_runs(names["routes"], [run])
    lake.overwrite_runs(routed, names["routes"])
    routes = lake.table(names["routes"]).where(F.col("load_run") == run)
    counts = {(r["staged_run"], r["route"]): r["count"] for r in routes.groupBy("staged_run", "route").count().collect()}
    totals: dict[int, int] = {}
    for (staged, _), n in counts.items():
        totals[staged] = totals.get(staged, 0) + n
    rows = lake.table(names["stage"]).withColumn("staged_run", F.col("load_run"))
    for t in ("final", "archive"):
        # A staged run that moves as a whole needs no look at its single rows.
        whole = [x for x, n in totals.items() if counts.get((x, t)) == n]
        part = [x for x in totals if (x, t) in counts and x not in whole]
        moved = rows.where(F.col("staged_run").isin(whole))
        if part:
            places = routes.where((F.col("route") == t) & F.col("staged_run").isin(part)).select(*place)
            moved = moved.unionByName(rows.where(F.col("staged_run").isin(part)).join(places, place, "left_semi").select(*rows.columns))
        if whole or part:
            lake.overwrite_runs(moved.withColumn("load_run", F.lit(run)), names[t])
        else:
            lake.empty_runs(names[t], [run])


def endpoint_job(
    lake: Lake,
    spec: DatasetSpec,
    records: DataFrame,
    keys: tuple[str, ...],
    hash_fields: tuple[str, ...],
    router,
    drop_headers: bool = False,
) -> None:
    """Each run: load new records into stage, then promote the whole stage."""
    for run in _runs(records):
        load_new_records(lake, spec, records, run, keys, hash_fields, drop_headers)
        _promote_staged(lake, spec, keys, run, router)


def _first_run_per(table: DataFrame, keys, name: str) -> DataFrame:
    return table.groupBy(*keys).agg(F.min("load_run").alias(name))


def orders_endpoint_job(lake: Lake, records: DataFrame) -> DataFrame:
    """Whole orders endpoint job over the landed runs."""
    endpoint_job(
        lake, ORDERS, records, ("order_id",), tuple(ORDERS.business_columns),
        lambda c, f, a: ep.route_by_key(c, f, a, ["order_id"]),
    )
    stage = lake.table("orders_stage")
    arch = _first_run_per(lake.table("orders_archive"), ["order_id"], "archived_batch")
    return stage.join(arch, "order_id", "left").select(
        "order_id", "load_batch", "arrival_no", "md5_hash", "archived_batch"
    )


def _content_endpoint_job(lake: Lake, spec: DatasetSpec, records: DataFrame, drop_headers: bool) -> DataFrame:
    keys = tuple(spec.keys)
    endpoint_job(
        lake, spec, records, keys, tuple(spec.business_columns),
        lambda c, f, a: ep.route_by_content(c, f, a, list(keys)),
        drop_headers,
    )
    stage = lake.table(f"{spec.name}_stage")
    arch = _first_run_per(lake.table(f"{spec.name}_archive"), ["md5_hash"], "archived_batch")
    return stage.join(arch, "md5_hash", "left").select(*keys, "load_batch", "md5_hash", "archived_batch")


def order_items_endpoint_job(lake: Lake, records: DataFrame) -> DataFrame:
    """Whole order-lines endpoint job over the landed runs."""
    return _content_endpoint_job(lake, ORDER_ITEMS, records, drop_headers=True)


def payments_endpoint_job(lake: Lake, records: DataFrame) -> DataFrame:
    """Whole payments endpoint job over the landed runs."""
    return _content_endpoint_job(lake, PAYMENTS, records, drop_headers=False)


def feedback_endpoint_job(lake: Lake, records: DataFrame) -> DataFrame:
    """Whole ratings endpoint job over the landed runs."""
    endpoint_job(
        lake, FEEDBACK, records, ("feedback_id",), FEEDBACK_CONTENT_FIELDS, ep.route_unique_hash
    )
    stage = lake.table("feedback_stage")
    final = _first_run_per(lake.table("feedback_final"), ["feedback_id"], "final_batch")
    arch = _first_run_per(lake.table("feedback_archive"), ["feedback_id"], "archived_batch")
    return (
        stage.join(final, "feedback_id", "left")
        .join(arch, "feedback_id", "left")
        .select("feedback_id", "load_batch", "md5_hash", "final_batch", "archived_batch")
    )
