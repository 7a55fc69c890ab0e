"""Risk that an order arrives later than promised, from what is known when it is placed.

A logistic regression, so the mean probability follows the share of late orders.
Text features are hashed to a fixed number of places: the model stays small however
many spellings arrive.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROMISE_STEPS = (5, 10, 15, 20, 30)  # days at which the effect of the promised time may bend
TEXTS = ["month", "weekday", "customer_state", "payment_type"]
NUMBERS = ["promised", *[f"beyond_{d}" for d in PROMISE_STEPS], "lines", "amount", "freight", "weight", "far_lines", "installments"]


def placed_orders(
    orders: DataFrame, items: DataFrame, users: DataFrame, sellers: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """One row per order with a date and a promise: ``order_id``, ``held_out``, ``label`` (1: late) and the features.

    ``items`` carry exact amounts.  The label is NULL until the order is delivered.
    """
    days = (F.unix_seconds(F.col("estimated_time_delivery").cast("timestamp")) - F.unix_seconds(F.col("order_date").cast("timestamp"))) / 86400
    promised = F.greatest(F.lit(-30.0), F.least(F.lit(120.0), days))
    placed = orders.where("order_id is not null and order_date is not null and estimated_time_delivery is not null").select(
        "order_id",
        "user_name",
        F.substring(F.md5("order_id"), -1, 1).isin("0", "1", "2", "3").alias("held_out"),
        (F.col("delivered_date") > F.col("estimated_time_delivery")).cast("double").alias("label"),
        F.month("order_date").cast("string").alias("month"),
        F.dayofweek("order_date").cast("string").alias("weekday"),
        promised.alias("promised"),
        *[F.greatest(F.lit(0.0), promised - d).alias(f"beyond_{d}") for d in PROMISE_STEPS],
    )
    placed = placed.join(users.select("user_name", "customer_state"), "user_name", "left")
    baskets = (
        items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(products.select("product_id", "product_weight_g"), "product_id", "left")
        .join(placed.select("order_id", "customer_state"), "order_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("amount"),
            F.sum("shipping_cost").alias("freight"),
            F.max("product_weight_g").alias("weight"),
            F.count_if(F.col("seller_state") != F.col("customer_state")).alias("far_lines"),
        )
    )
    paid = payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("installments"), F.min(F.lower("payment_type")).alias("payment_type")
    )
    known = placed.join(baskets, "order_id", "left").join(paid, "order_id", "left")
    sizes = [c for c in NUMBERS if not c.startswith(("promised", "beyond"))]
    return known.select(
        "order_id",
        "held_out",
        "label",
        *[F.coalesce(c, F.lit("")).alias(c) for c in TEXTS],
        *[c for c in NUMBERS if c not in sizes],
        *[F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.lit(0.0)))).alias(c) for c in sizes],
    )


def fit(placed: DataFrame) -> PipelineModel | None:
    """The model fitted on delivered orders that are not held out; None unless some are late and some are not."""
    train = placed.where("label is not null and not held_out")
    if train.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=TEXTS + NUMBERS, outputCol="features", numFeatures=1 << 12)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.002, maxIter=60)]).fit(train)


def score(model: PipelineModel | None, placed: DataFrame) -> DataFrame:
    """``late_probability`` of every order; without a model, the share of late orders in training (0.5 if there are none)."""
    if model is None:
        share = placed.where("label is not null and not held_out").agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
        return placed.select("order_id", "held_out", F.lit(float(share)).alias("late_probability"))
    return model.transform(placed).select("order_id", "held_out", vector_to_array("probability")[1].alias("late_probability"))
