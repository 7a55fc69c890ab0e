"""Plan shape: pruned scans, no Python evaluation, no Cartesian products."""

import io
import contextlib

import pytest
from oracle import data_dir

from emporia.plans import quality, reports

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        reports.payment_mix,
        reports.top_routes,
        reports.delivery_by_state,
        reports.delay_score_correlation,
        reports.seller_delivery_performance,
        reports.category_revenue,
        reports.top_customers,
        quality.key_content_conflicts,
        quality.varchar_overflow_rows,
    ],
)
def test_no_python_or_cartesian(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert not [b for b in BANNED if b in plan]


def test_report_scans_read_only_used_columns(spark):
    plan = plan_text(reports.top_routes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:string,order_item_id:string,seller_id:string,load_batch:int,arrival_no:bigint>" in plan
    assert "product_id" not in plan and "price" not in plan
