"""Warehouse jobs: dimensions, the sales fact and the full build."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import reports
from emporia.operators import warehouse as wh
from emporia.operators.erasure import without_erased
from emporia.operators.history import as_known_then, record_versions
from emporia.operators.routing import load_with_archive, loaded, logged_loads, replace_run, table_names
from emporia.plans.loads import load_all
from emporia.sources.lake import Lake
from emporia.sources.raw import read_raw
from emporia.specs import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, SPECS, USERS, DatasetSpec

DIMENSIONS = {
    "dim_users": (USERS, wh.dim_users),
    "dim_sellers": (SELLERS, wh.dim_sellers),
    "dim_products": (PRODUCTS, wh.dim_products),
    "dim_orders": (ORDERS, wh.dim_orders),
    "dim_feedback": (FEEDBACK, wh.dim_feedback),
    "dim_payments": (PAYMENTS, wh.dim_payments),
    "dim_order_items": (ORDER_ITEMS, wh.dim_order_items),
}


def build_dimension(
    spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """The plan of one dimension straight from its raw table (not written)."""
    spec, fn = DIMENSIONS[name]
    return fn(read_raw(spark, base_dir, spec), columns=columns)


def _write_dimension(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    lake = Lake.fresh(spark, "warehouse")
    lake.replace(build_dimension(spark, base_dir, name), name)
    return lake.table(name)


def dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_users")


def dim_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller dimension, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_sellers")


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension with integer measures, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_products")


def dim_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order dimension with parsed timestamps, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_orders")


def dim_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating dimension, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_feedback")


def dim_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment dimension, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_payments")


def dim_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line dimension, written to the warehouse."""
    return _write_dimension(spark, base_dir, "dim_order_items")


def build_tables(lake: Lake, dimension: Callable[[str], DataFrame]) -> None:
    """Write the seven dimensions that ``dimension`` plans by name, then the fact from them.

    Every table is replaced, so a rerun gives the same rows.  The dimensions
    are independent and are written concurrently; the fact starts once all of
    them are done.
    """
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        list(pool.map(lambda name: lake.replace(without_erased(lake, dimension(name), delete=name == "dim_users"), name), DIMENSIONS))
    fact = wh.fact_sales(
        lake.table("dim_order_items"),
        lake.table("dim_orders"),
        lake.table("dim_users"),
        lake.table("dim_sellers"),
        lake.table("dim_products"),
        lake.table("dim_payments"),
        lake.table("dim_feedback"),
    )
    lake.replace(fact, "fact_sales")


def build_warehouse(spark: SparkSession, base_dir: str, lake: Lake) -> DataFrame:
    """Build the warehouse from the raw tables; returns one row per table with its row count."""
    build_tables(lake, lambda name: build_dimension(spark, base_dir, name))
    counts = [
        lake.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in [*DIMENSIONS, "fact_sales"]
    ]
    return reduce(DataFrame.unionByName, counts)


def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full warehouse build into a fresh lake, reporting each table's size."""
    return build_warehouse(spark, base_dir, Lake.fresh(spark, "warehouse"))


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact, built after all dimensions are written."""
    lake = Lake.fresh(spark, "warehouse")
    build_warehouse(spark, base_dir, lake)
    return lake.table("fact_sales")


def raw_to_route_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed raw files to stage, stage to warehouse, warehouse to report.

    Orders, order lines, sellers and customers are loaded into stage and
    duplicate archive; the four dimensions are built from the stage tables
    and the busiest routes are written as a report table.  Loads skip runs
    already logged and dimensions are replaced whole, so rerunning the job
    on the same lake changes no stage or dimension row.
    """
    lake = Lake.fresh(spark, "route_report")
    names = ("dim_orders", "dim_order_items", "dim_sellers", "dim_users")

    def refresh(name: str) -> None:
        spec = DIMENSIONS[name][0]
        load_with_archive(lake, spec, read_raw(spark, base_dir, spec))
        lake.replace(from_stage(lake, name), name)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        list(pool.map(refresh, names))
    sides = [lake.table(n) for n in ("dim_order_items", "dim_sellers", "dim_orders", "dim_users")]
    lake.replace(reports.top_routes(*sides), "top_routes_report")
    return lake.table("top_routes_report")


def from_stage(lake: Lake, name: str) -> DataFrame:
    """The plan of one dimension from its stage table."""
    spec = DIMENSIONS[name][0]
    return wh.staged_dimension(loaded(lake, spec), spec)


def build_dashboard(lake: Lake) -> DataFrame:
    """Write the seven dashboard reports as tables and return their values in one long table.

    Returns a row per report row and measure: ``report``, ``label`` (the row's
    group as text), ``measure`` and ``value``.
    """
    orders, users, payments = (lake.table(n) for n in ("dim_orders", "dim_users", "dim_payments"))
    routes = reports.top_routes(lake.table("dim_order_items"), lake.table("dim_sellers"), orders, users)
    plans = {
        "payment_mix": (reports.payment_mix(payments), F.col("payment_type")),
        "orders_by_hour": (reports.orders_by_hour(orders), F.col("hour_of_day")),
        "orders_by_month": (reports.orders_by_month(orders).drop("month_num"), F.col("month_name")),
        "top_routes": (routes, F.col("route")),
        "delivery_by_state": (reports.delivery_by_state(orders, users), F.col("customer_state")),
        "avg_installments": (reports.avg_installments(payments), F.lit(None)),
        "delay_score_correlation": (reports.delay_score_correlation(orders, lake.table("dim_feedback")), F.lit(None)),
    }

    def write(name: str) -> DataFrame:
        plan, label = plans[name]
        lake.replace(plan, f"{name}_report")
        table = lake.table(f"{name}_report")
        measures = [c for c, kind in table.dtypes if kind != "string" and c != "hour_of_day"]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return table.select(F.lit(name).alias("report"), label.cast("string").alias("label"), F.inline(values))

    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        return reduce(DataFrame.unionByName, pool.map(write, plans))


def landed_files_to_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed raw files to stage, stage to warehouse, warehouse to all dashboard reports."""
    lake = Lake.fresh(spark, "dashboard")
    failures = load_all(spark, base_dir, lake)
    if failures:
        raise RuntimeError(f"loads failed: {sorted(failures)}") from next(iter(failures.values()))
    build_tables(lake, lambda name: from_stage(lake, name))
    return build_dashboard(lake)


FACT_VERSIONS = "fact_sales_versions"
REFRESHES = "warehouse_refreshes"
REFRESH_SCHEMA = T.StructType(
    [T.StructField("refresh", T.IntegerType()), T.StructField("dimension", T.StringType()), T.StructField("load_run", T.IntegerType())]
)

LoadsByDimension = dict[str, list[int]]


def last_refresh(lake: Lake) -> tuple[int, LoadsByDimension]:
    """Number of the last complete refresh (0 before the first), and the loads that it stands on."""
    lake.ensure(REFRESHES, REFRESH_SCHEMA)
    log = lake.table(REFRESHES)
    last = log.agg(F.max("refresh")).first()[0] or 0
    loads: LoadsByDimension = {name: [] for name in DIMENSIONS}
    for row in log.where((F.col("refresh") == last) & F.col("dimension").isNotNull()).collect():
        loads[row["dimension"]].append(row["load_run"])
    return last, loads


# What the fact takes from each dimension, and the column by which its rows are dealt.
DRAWN = {
    "dim_users": ("user_name", ["customer_state"]),
    "dim_sellers": ("seller_id", ["seller_state"]),
    "dim_products": ("product_id", ["product_category"]),
    "dim_orders": ("order_id", ["user_name", "order_status", "order_date"]),
    "dim_feedback": ("order_id", ["feedback_score"]),
    "dim_payments": ("order_id", ["payment_value"]),
    "dim_order_items": ("order_id", ["product_id", "seller_id", "price", "shipping_cost"]),
}
REFERENCES = {"dim_orders": ["user_name"], "dim_order_items": ["seller_id", "product_id"]}


def refresh_warehouse(lake: Lake, loads: LoadsByDimension) -> None:
    """Bring dimensions and fact in line with the rows that ``loads`` left in the stage tables.

    Each dimension is a table of the rows that its loads brought; those of new
    loads are added.  What came or went since the last refresh decides which
    order lines are computed again, wherever and whenever they landed.  Their
    rows are written beside the older ones (see :func:`current_fact`), and the
    refresh counts once it is logged: a job that was stopped starts it again.

    Rows are dealt by order, customer, seller or product as they are written.  The
    orders and lines that name a customer, seller or product are kept dealt by that
    name too.  So a refresh finds the lines to compute without shuffling the others.
    """
    last, before = last_refresh(lake)
    number = last + 1
    references: dict[str, DataFrame] = {}

    def extend(name: str) -> tuple[str, DataFrame]:
        spec, table = DIMENSIONS[name][0], f"{name}_rows"
        dealt_by, values = DRAWN[name]
        then, now = before[name], loads[name]
        came = F.col("load_run").isin([run for run in now if run not in then])
        stage = wh.keyed_rows(lake.table(table_names(spec)["stage"]), spec).select(*spec.business_columns, "load_batch", "arrival_no", "load_run")
        if name == "dim_order_items":
            stage = stage.fillna("", "order_id")  # lines without an order are lines too, and meet no order
        lake.ensure(table, stage.schema, ("load_run",), cluster_by=(dealt_by,))
        lake.overwrite_runs(stage.where(came), table)
        for key in REFERENCES.get(name, []):
            named = stage.where(came & F.col(key).isNotNull()).select(key, *spec.keys, "load_run")
            lake.ensure(f"{name}_by_{key}", named.schema, ("load_run",), cluster_by=(key,))
            lake.overwrite_runs(named, f"{name}_by_{key}")
            # New orders and lines are computed anyway, unless they may be old ones in a new load.
            old = now if set(then) - set(now) else [run for run in now if run in then]
            references[key] = lake.table(f"{name}_by_{key}").where(F.col("load_run").isin(old))
        keys = list(dict.fromkeys([dealt_by, *spec.keys]))
        blank = "feedback_id" if spec is FEEDBACK else None
        # A stage may hold a blank order beside a missing one; only for lines that makes a difference.
        return name, wh.then_and_now(lake.table(table), keys, values, then, now, blank, unique=spec is not ORDER_ITEMS)

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        dims = dict(pool.map(extend, DIMENSIONS))
    versions = wh.refreshed_fact(dims, references, lake.buckets).withColumn("refresh", F.lit(number))
    lake.ensure(FACT_VERSIONS, versions.schema, ("refresh",), cluster_by=("order_id",))
    lake.empty_runs(FACT_VERSIONS, [number])
    lake.overwrite_runs(versions, FACT_VERSIONS)
    log = [(number, name, run) for name, runs in loads.items() for run in runs] or [(number, None, None)]
    lake.append_values(log, REFRESHES)


def current_fact(lake: Lake, since: int | None = None) -> DataFrame:
    """The sales fact: each line's latest row, with ``created_batch`` and ``refreshed_batch``.

    ``since``, the number of a refresh, adds ``touched``: whether later refreshes
    brought the line (``new``), computed it again (``refreshed``) or left it (``no``).
    The rows are dealt by order, so each line's latest is found without a shuffle.
    """
    last, _ = last_refresh(lake)
    versions = lake.table(FACT_VERSIONS).where(F.col("refresh") <= last)
    keys = ["order_id", "order_item_id"]
    rest = F.struct(*[c for c in versions.columns if c not in keys])
    rows = versions.groupBy(*keys).agg(F.max_by(rest, "refresh").alias("latest")).select(*keys, "latest.*").where("own <> 'gone'")
    if since is None:
        return rows.drop("own", "refresh")
    touched = F.when(F.col("refresh") <= since, "no").when(F.col("own") == "new", "new").otherwise("refreshed")
    return rows.withColumn("touched", touched).drop("own", "refresh")


def follow_loads(lake: Lake) -> None:
    """Refresh the warehouse for all loads since the last refresh: landing runs one by one, then late files and replacements."""
    loads = {name: logged_loads(lake, spec) for name, (spec, _) in DIMENSIONS.items()}
    standing = {name: x.standing for name, x in loads.items()}
    known = last_refresh(lake)[1]
    for run in sorted({r for name, runs in standing.items() for r in runs if r >= 0 and r not in known[name]}):
        known = {name: known[name] + [run] * (run in standing[name] and run not in known[name]) for name in DIMENSIONS}
        refresh_warehouse(lake, known)
    if any(set(standing[name]) != set(known[name]) for name in DIMENSIONS):
        refresh_warehouse(lake, standing)


def extend_warehouse(
    spark: SparkSession,
    base_dir: str,
    lake: Lake,
    read: Callable[[SparkSession, str, DatasetSpec], DataFrame] = read_raw,
) -> DataFrame:
    """Load what has landed since the last call into stage and bring the fact up to date.

    ``read`` gives the landed rows of a dataset.  Files may belong to runs that
    were loaded before.
    """
    failures = load_all(spark, base_dir, lake, read=read)
    if failures:
        raise RuntimeError(f"loads failed: {sorted(failures)}") from next(iter(failures.values()))
    follow_loads(lake)
    return current_fact(lake)


def redeliver_run(lake: Lake, run: int, corrected: dict[str, DataFrame]) -> DataFrame:
    """Put corrected deliveries of landing run ``run`` in the place of the old ones, from stage to fact.

    ``corrected`` holds the landed rows by dataset; datasets that it lacks stay as
    they are.  Returns the fact, as a full rebuild over the corrected run gives it.
    """
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        list(pool.map(lambda name: replace_run(lake, SPECS[name], corrected[name], run), corrected))
    follow_loads(lake)
    return current_fact(lake)


def fact_sales_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact kept current run by run, without full rebuilds."""
    return extend_warehouse(spark, base_dir, Lake.fresh(spark, "warehouse"))


def fact_sales_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with the customer, seller and product record known when each line landed.

    Later moves and renames add versions and leave past sales as they were.  All
    versions are written to the lake, each with the run it starts in.
    """
    lake = Lake.fresh(spark, "sales_history")
    with ThreadPoolExecutor(max_workers=3) as pool:
        histories = (USERS, SELLERS, PRODUCTS)
        list(pool.map(lambda s: lake.replace(record_versions(read_raw(spark, base_dir, s), s), f"{s.name}_versions"), histories))
    items = ["product_id", "seller_id", "price"]
    lines = wh.dimension(read_raw(spark, base_dir, ORDER_ITEMS), ORDER_ITEMS, drop_null_keys=True, columns=items, run=True)
    lines = lines.join(build_dimension(spark, base_dir, "dim_orders", ["user_name"]), "order_id", "left")
    lines = as_known_then(lines, lake.table("users_versions"), "user_name", "customer_state", "user_version")
    lines = as_known_then(lines, lake.table("sellers_versions"), "seller_id", "seller_state", "seller_version")
    lines = as_known_then(lines, lake.table("products_versions"), "product_id", "product_category", "product_version")
    versions = ("user_version", "seller_version", "product_version")
    values = ("customer_state", "seller_state", "product_category")
    return lines.select("order_id", "order_item_id", *items[:2], "price", "user_name", *versions, *values)
