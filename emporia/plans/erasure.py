"""Erasure of customers from the tables in use."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.erasure import mark_erased, nameless_routes, remember_erased, without_erased
from emporia.operators.routing import ROUTES, ensure_load_tables, loaded, logged_loads, utc_now
from emporia.sources.lake import Lake
from emporia.specs import ORDERS, USERS, DatasetSpec

WAREHOUSE = {"dim_users": True, "dim_orders": False, "fact_sales": False}  # whether rows are deleted

Report = tuple[str, str, int, int, int]


def _report(lake: Lake, layer: str, table: str, rows: DataFrame, delete: bool) -> Report:
    total, hit = mark_erased(lake, rows).agg(F.count("*"), F.count_if("erased")).first()
    return (layer, table, hit, 0, total - hit) if delete else (layer, table, 0, hit, total)


def _purge(lake: Lake, spec: DatasetSpec, tables: list[str]) -> None:
    """Take out the rows that no longer count, which may hold erased names."""
    stale = ~logged_loads(lake, spec).rows()
    for table in tables:
        lake.empty_runs(table, [r[0] for r in lake.table(table).where(stale).select("load_run").distinct().collect()])


def _erase_loads(lake: Lake, spec: DatasetSpec) -> list[Report]:
    """Erase from stage, archive and routes of ``spec``.

    Loads that hold an erased name are written again beside the old ones, and one log
    entry puts them in force.  The old rows are taken out afterwards.
    """
    delete = spec is USERS
    names = ensure_load_tables(lake, spec)
    tables = [names[x] for x in ("stage", "archive", "routes")]
    _purge(lake, spec, tables)
    loads = logged_loads(lake, spec)
    reports = [_report(lake, kind, spec.name, loaded(lake, spec, kind), delete) for kind in ("stage", "archive")]
    found = mark_erased(lake, loaded(lake, spec, "routes")).where("erased").select("load_run").distinct().collect()
    old = sorted((r[0] for r in found), key=loads.positions.__getitem__)
    if old:
        first = min(0, *loads.positions) - len(old)
        numbers = {x: first + i for i, x in enumerate(old)}
        renumbered = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])

        def held(kind: str) -> DataFrame:
            rows = lake.table(names[kind]).where(F.col("load_run").isin(old))
            return rows.withColumn("load_run", renumbered[F.col("load_run")])

        lake.overwrite_runs(nameless_routes(lake, spec, held("routes"), landed_before=True), names["routes"])
        # Rows without a fingerprint are dealt by their key, so that they don't gather in one task.
        for kind, dealt_by in (("stage", spec.keys), ("archive", [F.coalesce("md5_hash", *spec.keys)])):
            rows = without_erased(lake, held(kind), delete).repartition(lake.buckets, *dealt_by)
            lake.overwrite_runs(rows, names[kind])
        routes = lake.table(names["routes"]).where(F.col("load_run").isin(list(numbers.values())))
        counts = {(r["load_run"], r["route"]): r["count"] for r in routes.groupBy("load_run", "route").count().collect()}
        log, now = [], utc_now()
        for x, number in numbers.items():
            by_route = [counts.get((number, route), 0) for route in ROUTES]
            log.append((number, sum(by_route), *by_route, now, loads.positions[x], x))
        lake.append_values(log, names["log"])
        _purge(lake, spec, tables)
    return reports


def _erase_table(lake: Lake, table: str) -> list[Report]:
    if not lake.exists(table):
        return []
    report = _report(lake, "warehouse", table, lake.table(table), WAREHOUSE[table])
    if report[2] or report[3]:
        lake.swap(without_erased(lake, lake.table(table), WAREHOUSE[table]), table)
    lake.empty_spare(table)
    return [report]


def erase_customers(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase the customers whose ``user_name`` is in ``requests``; their orders and sales stay, without a name.

    Customer records are deleted from stage, duplicate archive and ``dim_users``.
    Orders and sales lose name, fingerprint and customer state.  Every table
    changes in one step, and a repeated call completes one that was stopped.
    Later loads and rebuilds in this lake leave the erased names out, whatever
    files they read.  A warehouse kept by ``extend_warehouse`` follows at its next
    refresh, but the rows of its earlier versions stay in its files.

    Returns a row per table: ``layer``, ``table_name``, ``rows_deleted``,
    ``rows_blanked`` (rows that stay without their name) and ``rows_left``.
    """
    remember_erased(lake, requests)
    with ThreadPoolExecutor(max_workers=5) as pool:
        parts = [pool.submit(_erase_loads, lake, spec) for spec in (USERS, ORDERS)]
        parts += [pool.submit(_erase_table, lake, table) for table in WAREHOUSE]
        rows = [row for part in parts for row in part.result()]
    schema = "layer string, table_name string, rows_deleted long, rows_blanked long, rows_left long"
    return lake.spark.createDataFrame(rows, schema)
