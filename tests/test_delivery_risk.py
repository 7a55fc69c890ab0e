"""The delivery-risk model against a ranking by promised time, on held-out orders."""

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from emporia.operators import delivery_risk
from emporia.plans import reports
from emporia.plans.warehouse import build_dimension


def area(pairs):
    """Share of (late, punctual) pairs that the score puts in the right order; ties count half."""
    late, punctual = ([s for s, label in pairs if label == x] for x in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in late for b in punctual) / (len(late) * len(punctual))


def test_ranks_held_out_orders_at_least_as_well_as_the_promised_time(spark):
    base = data_dir("sf0.01")
    scored = reports.late_delivery_risk_model(spark, base)
    orders = build_dimension(spark, base, "dim_orders").where("order_date is not null and estimated_time_delivery is not null and order_id is not null")
    promised = F.unix_seconds(F.col("estimated_time_delivery").cast("timestamp")) - F.unix_seconds(F.col("order_date").cast("timestamp"))
    late = (F.col("delivered_date") > F.col("estimated_time_delivery")).cast("int")
    rows = orders.select("order_id", promised.alias("promised"), late.alias("late")).join(scored, "order_id", "full_outer").collect()
    assert all(0 <= r.late_probability <= 1 and r.promised is not None for r in rows)
    held = [r for r in rows if r.held_out and r.late is not None]
    assert area([(r.late_probability, r.late) for r in held]) >= area([(-r.promised, r.late) for r in held]) - 0.03
    assert abs(sum(r.late_probability - r.late for r in held)) <= 0.05 * len(held)


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([0.0, 0.0], 0.0)])
def test_without_both_classes_the_share_is_the_score(spark, labels, expected):
    rows = [(f"o{i}", False, x) for i, x in enumerate([None, *labels])]
    placed = spark.createDataFrame(rows, "order_id string, held_out boolean, label double")
    assert delivery_risk.fit(placed) is None
    assert {r.late_probability for r in delivery_risk.score(None, placed).collect()} == {expected}
