"""Jobs without one exact answer, checked by their laws, tolerances and
brute-force versions on the landed test tables."""

import math

import pytest
from oracle import data_dir, duckdb_rows
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporia.plans import loads, quality, reports, sessions, warehouse
from emporia.plans.reference_sql import (
    DIMENSION_SQL,
    ROUTES_SQL,
    TOP_ROUTES_SQL,
    md5_normalized,
    strip,
    text,
    with_dims,
)
from emporia.specs import USERS

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_customers_within_five_percent(spark, scale):
    base = data_dir(scale)
    sql = with_dims("dim_orders", "dim_users") + (
        "SELECT customer_state, count(DISTINCT o.user_name) FROM dim_orders o JOIN dim_users u "
        "ON o.user_name = u.user_name GROUP BY 1"
    )
    exact = dict(duckdb_rows(sql, base)[1])
    approx = {r[0]: r[1] for r in reports.approx_customers_by_state(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_routes_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = dict(duckdb_rows(TOP_ROUTES_SQL.replace(" LIMIT 15", ""), base)[1])
    approx = {r[0]: r[1] for r in reports.approx_route_orders(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_percentiles_rank_tolerance(spark, scale):
    base = data_dir(scale)
    sql = with_dims("dim_orders", "dim_users") + (
        "SELECT customer_state, list(date_diff('day', order_date::DATE, delivered_date::DATE) ORDER BY 1) "
        "FROM dim_orders o JOIN dim_users u ON o.user_name = u.user_name "
        "WHERE order_date IS NOT NULL AND delivered_date IS NOT NULL GROUP BY 1"
    )
    exact = {k: sorted(v) for k, v in duckdb_rows(sql, base)[1]}
    got = {r[0]: r for r in reports.delivery_days_percentiles(spark, base).collect()}
    assert set(got) == set(exact)
    for state, values in exact.items():
        n = len(values)
        assert got[state].orders == n
        for q, value in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_purchase_model_held_out_auc(spark):
    base = data_dir("sf0.1")
    scored = sessions.purchase_intent_model(spark, base)
    stage = sessions.stage_sessions(spark, base).select("md5_hash", "Revenue")
    rows = scored.join(stage, "md5_hash")
    assert rows.count() == stage.count()
    assert rows.where((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0
    held = rows.where(F.col("held_out") & F.col("Revenue").isNotNull()).withColumn(
        "label", F.col("Revenue").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability").evaluate(held)
    assert auc >= 0.75


def test_feedback_json_round_trip(spark):
    base = data_dir("odd")
    records = quality.feedback_json_records(spark, base)
    schema = "feedback_id string, order_id string, feedback_score string, feedback_form_sent_date string, feedback_answer_date string"
    back = records.select("arrival_no", F.from_json("record", schema).alias("r")).select("arrival_no", "r.*")
    raw = spark.read.parquet(f"{base}/raw_feedback.parquet").drop("load_batch")
    assert back.count() == raw.count()
    assert back.exceptAll(raw.select(*back.columns)).count() == 0
    keys = records.select(F.explode(F.map_keys(F.from_json("record", "map<string,string>"))).alias("k"))
    assert {r.k for r in keys.distinct().collect()} <= {
        "feedback_id", "order_id", "feedback_score", "feedback_form_sent_date", "feedback_answer_date"
    }


@pytest.mark.parametrize("scale", SCALES)
def test_orders_preview_rows_are_stage_rows(spark, scale):
    base = data_dir(scale)
    preview = [tuple(r) for r in quality.orders_preview(spark, base).collect()]
    cols, dim = duckdb_rows(
        "SELECT order_id, user_name, order_status, order_date, delivered_date, estimated_time_delivery "
        f"FROM ({DIMENSION_SQL['dim_orders']})",
        base,
    )
    by_key = {r[0]: r for r in dim}
    assert len(preview) == min(10, len(dim)) == len(set(preview))
    assert all(by_key[r[0]] == r for r in preview)


def test_feedback_audit_preview(spark):
    base = data_dir("sf0.01")
    preview = quality.feedback_audit_preview(spark, base).collect()
    _, routes = duckdb_rows(ROUTES_SQL["feedback"], base)
    staged = {(r[2], r[3], r[0]) for r in routes if r[4] == "stage"}
    assert len(preview) == 5 and all(tuple(r) in staged for r in preview)


@pytest.mark.parametrize("scale", SCALES)
def test_reload_replay(spark, scale):
    base = data_dir(scale)
    got = loads.reload_orders_replay(spark, base)
    _, first = duckdb_rows(ROUTES_SQL["orders"], base)
    run1 = {(r.arrival_no, r.route) for r in got.where("run = 1").collect()}
    assert run1 == {(r[1], r[4]) for r in first}
    assert got.where("run = 2 AND route = 'stage'").count() == 0
    assert {r.route for r in got.where("run = 3").select("route").distinct().collect()} == {"skip"}


@pytest.mark.parametrize("scale", SCALES)
def test_audit_schema_upgrade(spark, scale):
    base = data_dir(scale)
    got = {r.order_id: (r.first_batch, r.md5_hash) for r in loads.audit_schema_upgrade(spark, base).collect()}
    _, routes = duckdb_rows(ROUTES_SQL["orders"], base)
    expected = {r[2]: (r[0], None if r[0] == 1 else r[3]) for r in routes if r[4] == "stage"}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_stage_audit_brute_force(spark, scale):
    base = data_dir(scale)
    cols = ", ".join(f"{text(c)} AS {c}" for c in USERS.business_columns if c != "user_name")
    sql = (
        f"SELECT {strip('user_name')} AS k, {cols}, {md5_normalized(USERS.business_columns)} AS h, "
        "load_batch, arrival_no FROM raw_users ORDER BY load_batch, arrival_no"
    )
    _, rows = duckdb_rows(sql, base)
    state = {}
    for k, zip_code, city, st, h, batch, _ in rows:
        if k not in state:
            state[k] = [zip_code, city, st, h, batch]
        else:
            state[k][3:] = [h, batch]
    got = {r.user_name: list(r)[1:] for r in loads.upsert_stage_audit(spark, base).collect()}
    assert got == state


@pytest.mark.parametrize("scale", SCALES)
def test_warehouse_laws(spark, scale):
    base = data_dir(scale)
    sizes = {r.table_name: r.rows for r in warehouse.warehouse_build(spark, base).collect()}
    for name, sql in DIMENSION_SQL.items():
        assert sizes[name] == len(duckdb_rows(sql, base)[1])
    assert sizes["fact_sales"] == sizes["dim_order_items"]


def test_fact_sales_one_row_per_line(spark):
    base = data_dir("odd")
    fact = warehouse.fact_sales(spark, base)
    assert fact.count() == fact.select("order_id", "order_item_id").distinct().count()
    cols, lines = duckdb_rows(DIMENSION_SQL["dim_order_items"], base)
    assert fact.count() == len(lines)
    sql = with_dims("dim_payments") + (
        "SELECT order_id, sum(payment_value) FROM dim_payments GROUP BY 1"
    )
    totals = dict(duckdb_rows(sql, base)[1])
    for r in fact.select("order_id", "order_payment_total").distinct().collect():
        want = totals.get(r.order_id)
        assert (r.order_payment_total is None and want is None) or math.isclose(r.order_payment_total, want)
