"""Late files, corrected deliveries and repeated runs, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators.endpoint import with_raw_hash
from emporia.operators.routing import loaded
from emporia.plans import endpoint, warehouse
from emporia.sources.files import RUN
from emporia.sources.lake import Lake
from emporia.specs import COMMERCE_SPECS, FEEDBACK, ORDERS, PAYMENTS, SELLERS

# dataset: landed texts in arrival order, each with its landing run; columns that are left out are NULL
LANDED = {
    "orders": [(1, "o1", "u1"), (1, "o2", "u2"), (2, "o3", "u1"), (3, "o1", "u9"), (3, "o4", "u3"), (4, "o4", "u1")],
    "order_items": [(1, "o1", "1", "p1", "s1"), (1, "o2", "1", "p2", "s1"), (2, "o3", "1", "p1", "s2"), (2, " ", "1", "p1", "s1"),
                    (3, "o4", "1", "p1", "s2"), (3, "", "1", "p2", "s2"), (4, "o1", "2", "p2", "s2"), (4, "o4", "1", "p2", "s1")],
    "payments": [(1, "o1", "1", "card", "1", "10"), (2, "o1", "2", "card", "1", None), (3, "o2", "1", "card", "1", "7"), (4, "o4", "1", "cash", "1", "3")],
    "feedback": [(2, "f1", "o1", "5"), (3, "f2", "o4", "1"), (4, "f1", "o2", "2")],
    "users": [(1, "u1", "1", "x", "AA"), (2, "u3", "1", "x", "BB"), (3, "u2", "1", "x", "CC"), (4, "u3", "1", "x", "DD")],
    "sellers": [(1, "s1", "1", "x", "EE"), (3, "s2", "1", "x", "FF"), (4, "s2", "1", "x", "GG")],
    "products": [(1, "p1", "toys"), (3, "p2", "books")],
}


def landed(spark, spec):
    width = len(spec.business_columns)
    rows = [(*texts, *[None] * (width - len(texts)), run, n) for n, (run, *texts) in enumerate(LANDED[spec.name], 1)]
    return spark.createDataFrame(rows, spec.raw_schema())


def reader(condition="true"):
    return lambda spark, _, spec: landed(spark, spec).where(condition)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def rebuilt(spark):
    """The fact over all landed rows, each run loaded whole."""
    return rows(warehouse.extend_warehouse(spark, "", Lake.fresh(spark, "whole"), reader()).drop("refreshed_batch"))


def test_late_lines_reach_the_fact(spark):
    """Rows of a loaded run that land later: only the lines that they touch are computed again."""
    lake = Lake.fresh(spark, "late_lines")
    late = "load_batch <= 2 and arrival_no in (2, 3)"
    warehouse.extend_warehouse(spark, "", lake, reader(f"load_batch <= 2 and not ({late})"))
    built, _ = warehouse.last_refresh(lake)
    warehouse.extend_warehouse(spark, "", lake, reader("load_batch <= 2"))
    whole = warehouse.extend_warehouse(spark, "", Lake.fresh(spark, "in_time"), reader("load_batch <= 2"))
    got = warehouse.current_fact(lake, since=built)
    assert rows(got.drop("touched")) == rows(whole)
    assert {(r.order_id, r.order_item_id): r.touched for r in got.collect()} == {
        ("o1", 1): "refreshed",  # by a payment without a value
        ("o2", 1): "new",
        ("o3", 1): "new",
        (None, 1): "no",
    }
    last = warehouse.last_refresh(lake)
    warehouse.extend_warehouse(spark, "", lake, reader("load_batch <= 2"))
    assert warehouse.last_refresh(lake) == last


def test_corrected_run_leaves_nothing_of_the_first(spark, rebuilt, monkeypatch):
    def corrected(spec):  # run 3 without o4 and the blank order, so run 4 holds their first rows
        return landed(spark, spec).where("load_batch = 3" + (" and trim(order_id) not in ('o4', '')" if "order_id" in spec.business_columns else ""))

    lake = Lake.fresh(spark, "corrected")
    assert rows(warehouse.extend_warehouse(spark, "", lake, reader()).drop("refreshed_batch")) == rebuilt
    delivery = {s.name: corrected(s) for s in COMMERCE_SPECS}

    append = Lake.append

    def stop(self, df, table):
        if table == "orders_load_log":
            raise RuntimeError("stopped before the orders were logged")
        append(self, df, table)

    monkeypatch.setattr(Lake, "append", stop)
    with pytest.raises(RuntimeError):
        warehouse.redeliver_run(lake, 3, {"orders": delivery["orders"]})
    monkeypatch.setattr(Lake, "append", append)
    assert [r.user_name for r in loaded(lake, ORDERS).where("order_id = 'o4'").collect()] == ["u3"]

    other = Lake.fresh(spark, "other_rows")
    whole = warehouse.extend_warehouse(spark, "", other, lambda s, _, spec: landed(s, spec).where("load_batch <> 3").union(corrected(spec)))
    for _ in range(2):
        got = warehouse.redeliver_run(lake, 3, delivery)
        assert rows(got) == rows(whole)
        for spec in COMMERCE_SPECS:
            for kind in ("stage", "archive", "routes"):
                a, b = (loaded(x, spec, kind).drop("load_run", "dv_load_timestamp") for x in (lake, other))
                assert rows(a) == rows(b), (spec.name, kind)
    assert {(r.order_id, r.order_item_id): r.user_name for r in got.collect()}["o4", 1] == "u1"
    # The first delivery once more brings all back.
    again = warehouse.redeliver_run(lake, 3, {s.name: landed(spark, s) for s in COMMERCE_SPECS})
    assert rows(again.drop("refreshed_batch")) == rebuilt


def ratings(spark, *texts):
    schema = "feedback_id string, order_id string, load_batch int, arrival_no long"
    rows = spark.createDataFrame([(*t, 1, n) for n, t in enumerate(texts, 1)], schema)
    missing = {c: F.lit(None).cast("string") for c in ("feedback_score", "feedback_form_sent_date", "feedback_answer_date")}
    audit = {"dv_load_timestamp": F.lit(None).cast("timestamp_ntz"), "load_run": F.lit(1)}
    return with_raw_hash(rows, ["order_id"]).withColumns(missing | audit)


def test_repeated_promotion_leaves_no_old_row(spark):
    lake = Lake.fresh(spark, "promote_again")
    lake.ensure("feedback_stage", endpoint.endpoint_schema(FEEDBACK), ("load_run",))
    for stage, final, archive in (
        ([("a", "x"), ("b", "y"), ("c", "y")], ["a"], ["b", "c"]),
        ([("b", "y")], ["b"], []),
        ([("b", "y"), ("c", "y")], [], ["b", "c"]),
        ([], [], []),
    ):
        lake.empty_runs("feedback_stage", [1])
        lake.overwrite_runs(ratings(spark, *stage) if stage else ratings(spark, ("a", "x")).limit(0), "feedback_stage")
        routes = endpoint.promote_stage(lake, 5, ("feedback",))
        assert routes.count() == len(stage)
        assert sorted(r.feedback_id for r in lake.table("feedback_final").collect()) == final
        assert sorted(r.feedback_id for r in lake.table("feedback_archive").collect()) == archive


def test_promotion_by_content_twice_equals_once(spark):
    """Two deliveries, each promoted and then promoted again under the next number."""
    lake = Lake.fresh(spark, "promote_content")
    lake.ensure("feedback_stage", endpoint.endpoint_schema(FEEDBACK), ("load_run",))
    expected = [({"a": "final", "b": "final", "c": "final"}, {"a", "b", "c"}, set()), ({"a": "skip", "d": "archive", "e": "skip", "f": "final"}, {"a", "b", "c", "f"}, {"d"})]
    run = 1
    for texts, (routes, final, archive) in zip(([("a", "x"), ("b", "y"), ("c", "y")], [("a", "y"), ("d", "x"), ("e", "x"), ("f", "z")]), expected):
        lake.overwrite_runs(ratings(spark, *texts), "feedback_stage")
        for first in (True, False):
            got = {r.feedback_id: r.route for r in endpoint.promote_new_content(lake, run).collect()}
            assert got == (routes if first else dict.fromkeys(routes, "skip"))
            assert {r.feedback_id for r in lake.table("feedback_final").collect()} == final
            assert {r.feedback_id for r in lake.table("feedback_archive").collect()} == archive
            run += 1


def test_rejected_run_loads_once_it_is_corrected(spark):
    def delivery(*keys):
        rows = [(k, None, None, None, 1, n) for n, k in enumerate(keys, 1)]
        return spark.createDataFrame(rows, SELLERS.raw_schema()).withColumn(RUN, F.lit(1))

    lake = Lake.fresh(spark, "rejected")
    for keys, status in ((("a", "b", "a"), "rejected"), (("a", "a", "c"), "rejected"), (("a", "b"), "loaded"), (("a", "a"), "loaded")):
        got = endpoint.api_append_runs(lake, SELLERS, delivery(*keys)).collect()
        assert [(r.load_batch, r.status) for r in got] == [(1, status)]
    assert sorted(r.seller_id for r in lake.table("sellers_stage").collect()) == ["a", "b"]


def test_an_endpoint_job_routes_by_narrow_rows_and_moves_whole_ones(spark):
    def record(order, value, run, arrival):
        sent = {"order_id": order, "payment_sequential": "1", "payment_type": "card", "payment_installments": "1", "payment_value": value}
        return (*[sent[c] for c in PAYMENTS.business_columns], run, arrival, run)

    lake = Lake.fresh(spark, "narrow_routes")
    rows = [record("a", "5", 1, 1), record("b", "6", 1, 2), record("a", "7", 2, 3), record("c", "8", 2, 4)]
    schema = T.StructType([*PAYMENTS.raw_schema().fields, T.StructField("run", T.IntegerType())])
    got = endpoint.payments_endpoint_job(lake, spark.createDataFrame(rows, schema))
    assert {(r.order_id, r.load_batch, r.archived_batch) for r in got.collect()} == {("a", 1, 2), ("b", 1, 2), ("c", 2, None)}
    assert "payment_value" not in lake.columns("payments_routes")
    moved = {t: {(r.order_id, r.payment_value, r.load_run) for r in lake.table(f"payments_{t}").collect()} for t in ("final", "archive")}
    assert moved == {"final": {("a", "5", 1), ("b", "6", 1), ("c", "8", 2)}, "archive": {("a", "5", 2), ("b", "6", 2)}}


def test_the_fact_is_read_without_a_shuffle(spark):
    lake = Lake.fresh(spark, "dealt_fact")
    fact = warehouse.extend_warehouse(spark, "", lake, reader("load_batch = 1"))
    assert {(r.order_id, r.customer_state, r.seller_state) for r in fact.collect()} == {("o1", "AA", "EE"), ("o2", None, "EE")}
    assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
