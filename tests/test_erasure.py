"""Erasure of customers, on small rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from emporia.operators.routing import load_with_archive, loaded, replace_run, table_names
from emporia.plans.erasure import erase_customers
from emporia.plans.warehouse import build_tables, from_stage
from emporia.sources.lake import Lake
from emporia.specs import COMMERCE_SPECS, ORDERS, USERS

LANDED = {
    "users": [(1, "ann", "1", "x", "AA"), (1, "bob", "2", "y", "BB"), (2, " ann ", "3", "z", "CC"), (2, None, "4", "x", "DD")],
    "orders": [(1, "o1", "ann", "sent"), (1, "o2", "bob", "sent"), (2, "o3", "ann", "sent"), (2, "o1", "ann", "lost"), (2, "o2", "ann", "lost"), (2, "o4", None, "sent")],
    "order_items": [(1, "o1", "1", "p", "s", None, "5", "1"), (1, "o2", "1", "p", "s", None, "7", "1"), (2, "o3", "1", "p", "s", None, "9", "1")],
}


def landed(spark, spec, extra=()):
    width = len(spec.business_columns)
    rows = [(*texts, *[None] * (width - len(texts)), run, n) for n, (run, *texts) in enumerate([*LANDED.get(spec.name, []), *extra], 1)]
    return spark.createDataFrame(rows, spec.raw_schema())


def files_with(spark, lake, name):
    """Tables of which a file under the lake holds ``name``."""
    found = []
    for table in spark.catalog.listTables(lake.database):
        for folder in (lake.location(table.name), f"{lake.location(table.name)}_spare"):
            try:
                rows = spark.read.parquet(folder)
            except Exception:  # no such folder, or no rows in it
                continue
            if "user_name" in rows.columns and rows.where(F.col("user_name") == name).count():
                found.append(folder)
    return found


@pytest.fixture
def lake(spark):
    lake = Lake.fresh(spark, "erasing")
    for spec in COMMERCE_SPECS:
        load_with_archive(lake, spec, landed(spark, spec))
    build_tables(lake, lambda name: from_stage(lake, name))
    return lake


def test_names_go_and_sales_stay(spark, lake):
    requests = spark.createDataFrame([("ann ",), ("nobody",), (None,), (" ",), ("ann",)], "user_name string")
    sales = lake.table("fact_sales").drop("user_name", "customer_state").collect()
    assert len(files_with(spark, lake, "ann")) == 9
    got = {(r.layer, r.table_name): tuple(r)[2:] for r in erase_customers(lake, requests).collect()}
    assert got == {
        ("stage", "users"): (1, 0, 2),
        ("archive", "users"): (1, 0, 0),
        ("stage", "orders"): (0, 2, 4),
        ("archive", "orders"): (0, 2, 2),
        ("warehouse", "dim_users"): (1, 0, 2),
        ("warehouse", "dim_orders"): (0, 2, 4),
        ("warehouse", "fact_sales"): (0, 2, 3),
    }
    assert files_with(spark, lake, "ann") == []
    assert sorted(lake.table("fact_sales").drop("user_name", "customer_state").collect()) == sorted(sales)
    for rows in (loaded(lake, ORDERS), loaded(lake, ORDERS, "archive")):
        assert rows.where("user_name is null and md5_hash is not null and order_id <> 'o4'").count() == 0
    again = erase_customers(lake, requests).collect()
    assert all(r.rows_deleted == r.rows_blanked == 0 and r.rows_left == got[r.layer, r.table_name][2] for r in again)


def test_later_loads_bring_no_erased_name_back(spark, lake):
    erase_customers(lake, spark.createDataFrame([("ann",)], "user_name string"))
    counts = [loaded(lake, s, kind).count() for s in (USERS, ORDERS) for kind in ("stage", "archive")]
    for run in (None, F.lit(7)):  # the same files, in their own runs and as a new one
        for spec in (USERS, ORDERS):
            load_with_archive(lake, spec, landed(spark, spec), run=run)
        if run is None:
            assert counts == [loaded(lake, s, kind).count() for s in (USERS, ORDERS) for kind in ("stage", "archive")]
    replace_run(lake, ORDERS, landed(spark, ORDERS), 1)
    replace_run(lake, USERS, landed(spark, USERS), 1)
    load_with_archive(lake, ORDERS, landed(spark, ORDERS, [(3, "o9", "ann", "sent")]))
    build_tables(lake, lambda name: from_stage(lake, name))
    assert files_with(spark, lake, "ann") == []
    assert {r.order_id for r in loaded(lake, ORDERS).collect()} == {"o1", "o2", "o3", "o4", "o9"}
    assert {r.user_name for r in loaded(lake, USERS).collect()} == {"bob", None}


def test_a_stopped_erasure_leaves_old_tables_and_is_completed(spark, lake, monkeypatch):
    requests = spark.createDataFrame([("ann",)], "user_name string")
    before = {t: sorted(map(str, loaded(lake, s, t).collect())) for s in (ORDERS,) for t in ("stage", "archive")}
    append = Lake.append_values
    monkeypatch.setattr(Lake, "append_values", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the log")))
    with pytest.raises(RuntimeError):
        erase_customers(lake, requests)
    assert before == {t: sorted(map(str, loaded(lake, ORDERS, t).collect())) for t in before}
    monkeypatch.setattr(Lake, "append_values", append)
    erase_customers(lake, requests)
    assert files_with(spark, lake, "ann") == []
    assert lake.table(table_names(ORDERS)["stage"]).count() == 4
