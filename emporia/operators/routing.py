"""Incremental load with a duplicate archive.

Each landed row is routed once:

* ``stage``   -- the first arrival of its key (compared exactly);
* ``archive`` -- a later arrival of a staged key whose fingerprint has not
  been archived before (the archive is unique on the fingerprint);
* ``skip``    -- everything else.

State is the stage and archive tables left by earlier runs.  Any number of
pending runs are routed in one pass: the first arrival of a key over the
pending runs, in arrival order, is also its first arrival run by run, so one
pass gives the same routes as applying the runs one at a time.

The plan is skew-safe: firsts are found with map-side-combined aggregations
over the key and the fingerprint, and the results are joined back on the
row's unique place in arrival order, so no key's rows gather in one task.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.cleaning import key_column, ntz_literal, typed_column
from emporia.functions.fingerprints import md5_normalized, packed, unpacked
from emporia.operators.dedup import null_safe_join
from emporia.operators.erasure import nameless_routes
from emporia.sources.lake import Lake
from emporia.specs import DatasetSpec

ROUTES = ("stage", "archive", "skip")


def prepare_rows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Typed business columns, fingerprint, run and landing columns of each row.

    The fingerprint is taken from the landed text before typing.  A text key
    is the trimmed text; a blank one stays a key and does not become NULL.
    """
    return raw.select(
        *[key_column(c, t) if c in spec.keys else typed_column(c, t) for c, t in spec.columns],
        md5_normalized(spec.fingerprint_fields).alias("md5_hash"),
        F.col("load_run"),
        F.col("load_batch"),
        F.col("arrival_no"),
    )


RUN_ORDER = ("load_run", "load_batch", "arrival_no")


def arrival_number() -> Column:
    """A row's place in application order as one number, which also identifies the row.

    One number instead of a struct lets Spark aggregate by hashing.
    """
    run, batch, arrival = (F.col(c).cast("decimal(19,0)") for c in RUN_ORDER)
    wide = [F.lit(f"1{'0' * zeros}").cast("decimal(38,0)") for zeros in (28, 19)]
    return (run * wide[0] + batch * wide[1] + arrival).cast("decimal(38,0)")


def route_rows(
    prepared: DataFrame,
    staged_keys: DataFrame,
    archived_hashes: DataFrame,
    keys: tuple[str, ...],
) -> DataFrame:
    """Route every prepared row against the state left by earlier runs.

    ``prepared`` carries the keys, ``md5_hash``, ``load_run`` (the landing
    run being applied), ``load_batch`` and ``arrival_no``.  Every column of
    ``prepared`` is kept and ``route`` is added.  All routes are decided on
    the key and fingerprint columns: keys and fingerprints are reduced to
    their first arrival before they meet earlier ones, so copies of one
    content never gather in one task.  The full rows are joined once.
    Fingerprints are shuffled as bytes, in half the room of their text.
    """
    prepared = prepared.withColumns({"_at": arrival_number(), "md5_hash": packed("md5_hash")})
    slim = prepared.select(*keys, "md5_hash", "_at")
    first_of_key = slim.groupBy(*keys).agg(F.min("_at").alias("_at"))
    staged = unknown_keys(first_of_key, staged_keys, keys).select("_at")
    first_of_hash = (
        slim.select("md5_hash", "_at")
        .join(staged, "_at", "left_anti")
        .groupBy("md5_hash")
        .agg(F.min("_at").alias("_at"))
    )
    first_of_hash = first_of_hash.withColumn("md5_hash", unpacked("md5_hash"))
    archived = first_of_hash.join(archived_hashes.select("md5_hash").distinct(), "md5_hash", "left_anti").select("_at")
    chosen = staged.withColumn("_route", F.lit("stage")).union(archived.withColumn("_route", F.lit("archive")))
    return (
        prepared.join(chosen, "_at", "left")
        .withColumns({"route": F.coalesce("_route", F.lit("skip")), "md5_hash": unpacked("md5_hash")})
        .drop("_at", "_route")
    )


def unknown_keys(rows: DataFrame, staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` whose key is not staged; a missing part of a key equals a missing one.

    Whole keys are compared as they are, so a stage table that is dealt by key
    stays where it is; the few keys with a missing part are compared by themselves.
    """
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    found = rows.where(whole).join(staged.where(whole).select(*keys), list(keys), "left_anti")
    return found.unionByName(null_safe_join(rows.where(~whole), staged.where(~whole).select(*keys), keys, "left_anti"))


def table_names(spec: DatasetSpec) -> dict[str, str]:
    return {
        "stage": f"{spec.name}_stage",
        "archive": f"{spec.name}_duplicate_archive",
        "routes": f"{spec.name}_routes",
        "log": f"{spec.name}_load_log",
    }


def stage_schema(spec: DatasetSpec) -> T.StructType:
    """Stage and archive rows: typed columns, audit columns, landing columns."""
    return T.StructType(
        spec.typed_schema().fields
        + [
            T.StructField("md5_hash", T.StringType()),
            T.StructField("dv_load_timestamp", T.TimestampNTZType()),
            T.StructField("load_batch", T.IntegerType()),
            T.StructField("arrival_no", T.LongType()),
            T.StructField("load_run", T.IntegerType()),
        ]
    )


def routes_schema(spec: DatasetSpec) -> T.StructType:
    """Every landed row with its route: the stage columns plus ``route``."""
    fields = stage_schema(spec).fields
    return T.StructType(fields[:-1] + [T.StructField("route", T.StringType()), fields[-1]])


LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_run", T.IntegerType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("staged", T.LongType()),
        T.StructField("archived", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("dv_load_timestamp", T.TimestampNTZType()),
        T.StructField("position", T.IntegerType()),  # the load's place in the order in which loads count
        T.StructField("replaces", T.IntegerType()),  # the load whose place it took
    ]
)


def ensure_load_tables(lake: Lake, spec: DatasetSpec) -> dict[str, str]:
    """Create the stage, archive, routes and log tables if they are missing."""
    names = table_names(spec)
    lake.ensure(names["stage"], stage_schema(spec), ("load_run",), cluster_by=spec.keys)
    lake.ensure(names["archive"], stage_schema(spec), ("load_run",), cluster_by=("md5_hash",))
    lake.ensure(names["routes"], routes_schema(spec), ("load_run",))
    lake.ensure(names["log"], LOG_SCHEMA)
    return names


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Loads:
    """What the load log of a dataset says: each logged load with its position, and the loads replaced since."""

    positions: dict[int, int]
    replaced: frozenset[int]

    @property
    def standing(self) -> list[int]:
        """The loads that count, in the order in which they do."""
        return sorted(self.positions.keys() - self.replaced, key=self.positions.__getitem__)

    def rows(self) -> Column:
        """Whether a row of the stage, archive or routes table counts.

        Loads with a negative number (late files and replacements) count once
        they are logged, all others until they are replaced.
        """
        run = F.col("load_run")
        return ((run >= 0) | run.isin(list(self.positions))) & ~run.isin(list(self.replaced))


def logged_loads(lake: Lake, spec: DatasetSpec) -> Loads:
    rows = lake.table(table_names(spec)["log"]).select("load_run", "position", "replaces").collect()
    return Loads({r["load_run"]: r["position"] for r in rows}, frozenset(r["replaces"] for r in rows if r["replaces"] is not None))


def loaded(lake: Lake, spec: DatasetSpec, kind: str = "stage") -> DataFrame:
    """The rows that count of the ``stage``, ``archive`` or ``routes`` table."""
    return lake.table(table_names(spec)[kind]).where(logged_loads(lake, spec).rows())


def load_with_archive(
    lake: Lake,
    spec: DatasetSpec,
    raw: DataFrame,
    load_ts: dt.datetime | None = None,
    run: Column | None = None,
) -> DataFrame:
    """Load every row of ``raw`` that is not loaded yet into stage and archive.

    ``run`` numbers the landing runs (by default each row's ``load_batch``).
    A run that is not in the load log is loaded whole: its rows are written
    with partition overwrite and its log row last, so calling this again after
    a failure replaces partial output.  Of a logged run, only rows that landed
    since are loaded, as one further run with a negative number.  Returns the
    routes of every row of ``raw``.
    """
    names = ensure_load_tables(lake, spec)
    load_ts = load_ts or utc_now()
    landed = raw.withColumn("load_run", (run if run is not None else F.col("load_batch")).cast("int"))
    runs = sorted(r[0] for r in landed.select("load_run").distinct().collect())
    loads = logged_loads(lake, spec)
    pending = [r for r in runs if r not in loads.positions]
    if pending:
        loads = _load_runs(lake, spec, landed.where(F.col("load_run").isin(pending)), dict.fromkeys(pending), loads, load_ts)
    again = [r for r in runs if r not in pending]
    further = F.col("load_run") < 0
    if run is None:
        further &= F.col("load_batch").isin(runs)
    routes = lake.table(names["routes"])
    if again:
        known = routes.where(loads.rows() & (F.col("load_run").isin(again) | further)).select("load_batch", "arrival_no")
        late = landed.where(F.col("load_run").isin(again)).join(known, ["load_batch", "arrival_no"], "left_anti")
        if not late.isEmpty():
            number = min(0, *loads.positions) - 1
            loads = _load_runs(lake, spec, late.withColumn("load_run", F.lit(number)), {number: None}, loads, load_ts)
    return lake.table(names["routes"]).where(loads.rows() & (F.col("load_run").isin(runs) | further))


def _load_runs(
    lake: Lake, spec: DatasetSpec, batch: DataFrame, runs: dict[int, int | None], loads: Loads, load_ts: dt.datetime
) -> Loads:
    prepared = prepare_rows(batch, spec).withColumn("dv_load_timestamp", ntz_literal(load_ts))
    return _write_loads(lake, spec, prepared, runs, loads, load_ts)


def replace_run(lake: Lake, spec: DatasetSpec, raw: DataFrame, run: int, load_ts: dt.datetime | None = None) -> None:
    """Put the corrected delivery ``raw`` of landing run ``run`` in the place of all that was loaded of it.

    Stage and archive become what they would be if the run had come like this
    at first: a later row that only a withdrawn one had kept out is staged.
    Loads before the run stay as they are.  The run and the loads after it are
    routed again, from the rows they left, and written as new loads beside the
    old ones; one log entry then puts them all in force, so readers and a
    repeated call find the old tables or the new ones.  A run that was never
    loaded is loaded.
    """
    names = ensure_load_tables(lake, spec)
    load_ts = load_ts or utc_now()
    loads = logged_loads(lake, spec)
    delivery = raw.where(F.col("load_batch") == run)
    if run not in loads.positions:
        load_with_archive(lake, spec, delivery, load_ts)
        return
    place = loads.positions[run]
    old = [x for x in loads.standing if loads.positions[x] >= place]
    first = min(0, *loads.positions) - len(old)
    numbers = {x: first + i for i, x in enumerate(old)}  # ascending, as rows are routed in the order of their load
    prepared = prepare_rows(delivery.withColumn("load_run", F.lit(first)), spec).withColumn("dv_load_timestamp", ntz_literal(load_ts))
    renumbered = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    later = lake.table(names["routes"]).where(F.col("load_run").isin(old[1:]) & (F.col("load_batch") != run)).drop("route")
    later = later.where("md5_hash is not null")  # leaves out erased customer records
    batch = prepared.unionByName(later.withColumn("load_run", renumbered[F.col("load_run")]))
    _write_loads(lake, spec, batch, {new: x for x, new in numbers.items()}, loads, load_ts)


def _write_loads(
    lake: Lake, spec: DatasetSpec, prepared: DataFrame, runs: dict[int, int | None], loads: Loads, load_ts: dt.datetime
) -> Loads:
    """Route prepared rows as loads ``runs``, each new or in the place of an older one, and write and log them.

    Takes the loads logged so far and returns them with the new ones.
    """
    names = table_names(spec)
    replaced = [x for x in runs.values() if x is not None]
    earlier = loads.rows() & ~F.col("load_run").isin([*runs, *replaced])
    staged_keys = lake.table(names["stage"]).where(earlier).select(*spec.keys)
    archived = lake.table(names["archive"]).where(earlier).select("md5_hash")
    lake.empty_runs(names["routes"], runs)  # what an attempt that was stopped has left
    lake.overwrite_runs(nameless_routes(lake, spec, route_rows(prepared, staged_keys, archived, spec.keys)), names["routes"])

    # Stage and archive are filtered copies of the written routes: the raw
    # rows are scanned and parsed once per load.
    routes = lake.table(names["routes"]).where(F.col("load_run").isin(list(runs)))
    counts = {(r["load_run"], r["route"]): r["count"] for r in routes.groupBy("load_run", "route").count().collect()}

    def fill(route: str) -> None:
        # Most rows are staged: each task writes those it reads to their buckets, without a shuffle.
        # The few archived ones are dealt like the buckets, so that they make few files.
        rows = routes.where(F.col("route") == route).drop("route")
        if route == "archive":
            rows = rows.repartition(lake.buckets, "md5_hash")
        if any((run, route) in counts for run in runs):
            lake.overwrite_runs(rows, names[route])
        lake.empty_runs(names[route], [run for run in runs if (run, route) not in counts])

    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(fill, ("stage", "archive")))

    last = max(loads.positions.values(), default=0)
    log = []
    for number, (run, old) in enumerate(runs.items(), 1):
        by_route = [counts.get((run, route), 0) for route in ROUTES]
        log.append((run, sum(by_route), *by_route, load_ts, last + number if old is None else loads.positions[old], old))
    lake.append_values(log, names["log"])
    positions = {row[0]: row[6] for row in log}
    return Loads(loads.positions | positions, loads.replaced | frozenset(replaced))
