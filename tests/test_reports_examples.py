"""Reports on a small hand-built warehouse, including NULLs and ties."""

import datetime as dt

import pytest

from emporia.operators import reports as rp

D = dt.datetime


@pytest.fixture()
def warehouse(spark):
    users = spark.createDataFrame([("u1", "SP"), ("u2", "RJ")], "user_name string, customer_state string")
    sellers = spark.createDataFrame([("s1", "SP"), ("s2", "MG")], "seller_id string, seller_state string")
    orders = spark.createDataFrame(
        [
            ("o1", "u1", D(2018, 1, 1, 23), D(2018, 1, 5, 10), D(2018, 1, 7, 12)),
            ("o2", "u1", D(2018, 1, 10, 9), D(2018, 1, 20, 15), D(2018, 1, 20, 0)),
            ("o3", "u2", D(2019, 2, 1, 9, 30), D(2019, 2, 14, 1), D(2019, 2, 10, 23)),
            ("o4", "u2", D(2019, 1, 15, 23, 59), None, D(2019, 1, 25, 0)),
            ("o5", "u2", None, None, None),
        ],
        "order_id string, user_name string, order_date timestamp_ntz, delivered_date timestamp_ntz, "
        "estimated_time_delivery timestamp_ntz",
    )
    items = spark.createDataFrame(
        [("o1", 1, "s1"), ("o1", 2, "s1"), ("o1", 3, "s2"), ("o2", 1, "s1"), ("o3", 1, "s2"), ("o4", 1, "s1")],
        "order_id string, order_item_id int, seller_id string",
    )
    payments = spark.createDataFrame(
        [
            ("o1", 1, "credit_card", 3),
            ("o1", 2, "voucher", 1),
            ("o2", 1, "credit_card", 6),
            ("o3", 1, "boleto", None),
            ("o4", 1, "credit_card", 0),
            ("o5", 1, "voucher", 1),
        ],
        "order_id string, payment_sequential int, payment_type string, payment_installments int",
    )
    feedback = spark.createDataFrame(
        [("f1", "o1", 5), ("f2", "o2", 4), ("f3", "o3", 1), ("f4", "o4", 2)],
        "feedback_id string, order_id string, feedback_score int",
    )
    return dict(users=users, sellers=sellers, orders=orders, items=items, payments=payments, feedback=feedback)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payment_mix(warehouse):
    assert rows(rp.payment_mix(warehouse["payments"])) == [
        ("credit_card", 3, 50.0),
        ("voucher", 2, 33.33),
        ("boleto", 1, 16.67),
    ]


def test_orders_by_hour_and_month(warehouse):
    assert rows(rp.orders_by_hour(warehouse["orders"])) == [(9, 2), (23, 2)]
    assert rows(rp.orders_by_month(warehouse["orders"])) == [(1, "Jan", 3), (2, "Feb", 1)]


def test_top_routes(warehouse):
    w = warehouse
    assert rows(rp.top_routes(w["items"], w["sellers"], w["orders"], w["users"])) == [
        ("SP→SP", 2),
        ("MG→RJ", 1),
        ("MG→SP", 1),
        ("SP→RJ", 1),
    ]


def test_delivery_by_state(warehouse):
    assert rows(rp.delivery_by_state(warehouse["orders"], warehouse["users"])) == [
        ("RJ", 13.0, 4.0, 100.0),
        ("SP", 7.0, -1.0, 50.0),
    ]


def test_avg_installments(warehouse):
    assert rows(rp.avg_installments(warehouse["payments"])) == [(2.2,)]


def test_delay_score_correlations(warehouse):
    corr = rows(rp.delay_score_correlation(warehouse["orders"], warehouse["feedback"]))[0][0]
    r = rows(rp.delay_score_pearson(warehouse["orders"], warehouse["feedback"]))[0][0]
    assert corr == pytest.approx(-0.657494, abs=1e-6)
    assert r == pytest.approx(-0.986241, abs=1e-6)


def test_correlation_null_when_constant(spark):
    orders = spark.createDataFrame(
        [("o1", D(2020, 1, 2), D(2020, 1, 1)), ("o2", D(2020, 1, 3), D(2020, 1, 1))],
        "order_id string, delivered_date timestamp_ntz, estimated_time_delivery timestamp_ntz",
    )
    feedback = spark.createDataFrame([("o1", 3), ("o2", 3)], "order_id string, feedback_score int")
    assert rows(rp.delay_score_correlation(orders, feedback)) == [(None,)]
    assert rows(rp.delay_score_pearson(orders, feedback)) == [(None,)]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(rp.round_ratio_2(df.n, df.d)).collect()]
    assert got == [0.13, -0.13, 0.01, -0.01, 0.67]


def test_rounding_is_exact_for_very_many_rows(spark):
    whole = 912_568_953_131
    part = -(-9874_5 * whole // 100_000)  # the smallest part that rounds up to 98.75
    pair = spark.createDataFrame([(part, whole), (part - 1, whole)], "a long, b long")
    assert rows(pair.select(rp.percent_2(pair.a, pair.b))) == [(98.75,), (98.74,)]


def test_retention_and_lead_time(spark, warehouse):
    jan, feb = dt.date(2018, 1, 1), dt.date(2019, 1, 1)
    assert sorted(rows(rp.repeat_customer_share(warehouse["orders"]))) == [(jan, 1, 1, 100.0), (feb, 1, 1, 100.0)]
    orders = warehouse["orders"].withColumn("pickup_date", warehouse["orders"]["order_date"])
    lead = rows(rp.seller_state_lead_time(warehouse["items"], warehouse["sellers"], orders))
    assert sorted(lead) == [("MG", 2, 0.0, 8.5), ("SP", 2, 0.0, 7.0)]
    payments = warehouse["payments"].selectExpr("*", "1.5D payment_value")
    shares = {(r[0], r[1]): r[2:] for r in rows(rp.payment_installments_by_type(payments))}
    assert shares[("voucher", 1)] == (2, 100.0, 3.0) and shares[("credit_card", 0)] == (1, 33.33, 1.5)
