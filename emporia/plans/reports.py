"""Report jobs: each builds the dimensions it needs and runs one report.

Dimensions are planned straight from the raw tables with only the columns
the report uses, so every scan reads a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators import delivery_risk
from emporia.operators import reports as rp
from emporia.operators.warehouse import dimension
from emporia.plans.warehouse import build_dimension as dim
from emporia.sources.lake import Lake
from emporia.sources.raw import read_raw
from emporia.specs import ORDER_ITEMS, ORDERS, PAYMENTS, DatasetSpec, exact_amounts


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of payment rows by payment type, largest first."""
    return rp.payment_mix(dim(spark, base_dir, "dim_payments", ["payment_type"]))


def orders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed in each hour of the day."""
    return rp.orders_by_hour(dim(spark, base_dir, "dim_orders", ["order_date"]))


def orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per calendar month, all years pooled."""
    return rp.orders_by_month(dim(spark, base_dir, "dim_orders", ["order_date"]))


def _route_sides(spark: SparkSession, base_dir: str):
    return (
        dim(spark, base_dir, "dim_order_items", ["seller_id"]),
        dim(spark, base_dir, "dim_sellers", ["seller_state"]),
        dim(spark, base_dir, "dim_orders", ["user_name"]),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
    )


def top_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen seller-state to customer-state routes with most orders."""
    return rp.top_routes(*_route_sides(spark, base_dir))


def approx_route_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders for every shipping route."""
    return rp.approx_route_orders(*_route_sides(spark, base_dir))


_DELIVERY_COLUMNS = ["user_name", "order_date", "delivered_date", "estimated_time_delivery"]


def delivery_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery time, delay against the estimate and late share per state."""
    return rp.delivery_by_state(
        dim(spark, base_dir, "dim_orders", _DELIVERY_COLUMNS),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
    )


def avg_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of installments per payment row."""
    return rp.avg_installments(dim(spark, base_dir, "dim_payments", ["payment_installments"]))


_DELAY_ORDER_COLUMNS = ["delivered_date", "estimated_time_delivery"]
_DELAY_FEEDBACK_COLUMNS = ["order_id", "feedback_score"]


def delay_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay against rating by the historical r*(n-1)/n formula."""
    return rp.delay_score_correlation(
        dim(spark, base_dir, "dim_orders", _DELAY_ORDER_COLUMNS),
        dim(spark, base_dir, "dim_feedback", _DELAY_FEEDBACK_COLUMNS),
    )


def delay_score_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson's r between delivery delay and rating."""
    return rp.delay_score_pearson(
        dim(spark, base_dir, "dim_orders", _DELAY_ORDER_COLUMNS),
        dim(spark, base_dir, "dim_feedback", _DELAY_FEEDBACK_COLUMNS),
    )


def seller_delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, delivered orders and late share per seller."""
    return rp.seller_delivery_performance(
        dim(spark, base_dir, "dim_order_items", ["seller_id"]),
        dim(spark, base_dir, "dim_orders", _DELAY_ORDER_COLUMNS),
    )


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, revenue and freight per product category."""
    return rp.category_revenue(
        dim(spark, base_dir, "dim_order_items", ["product_id", "price", "shipping_cost"]),
        dim(spark, base_dir, "dim_products", ["product_category"]),
    )


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by month, product category and customer state with every subtotal, behind a dashboard."""
    return rp.sales_cube(
        _with_amounts(spark, base_dir, ORDER_ITEMS, ["product_id", "price", "shipping_cost"]),
        dim(spark, base_dir, "dim_orders", ["user_name", "order_date"]),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
        dim(spark, base_dir, "dim_products", ["product_category"]),
    )


def monthly_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and paid value per order month and payment type."""
    return rp.monthly_payment_mix(
        dim(spark, base_dir, "dim_payments", ["payment_type", "payment_value"]),
        dim(spark, base_dir, "dim_orders", ["order_date"]),
    )


def late_delivery_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating of late against on-time deliveries."""
    return rp.late_delivery_feedback(
        dim(spark, base_dir, "dim_feedback", _DELAY_FEEDBACK_COLUMNS),
        dim(spark, base_dir, "dim_orders", _DELAY_ORDER_COLUMNS),
    )


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers who placed the most orders."""
    return rp.top_customers(
        dim(spark, base_dir, "dim_orders", ["user_name"]),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
    )


def approx_customers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per customer state."""
    return rp.approx_customers_by_state(
        dim(spark, base_dir, "dim_orders", ["user_name"]),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
    )


def delivery_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per state."""
    return rp.delivery_days_percentiles(
        dim(spark, base_dir, "dim_orders", ["user_name", "order_date", "delivered_date"]),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
    )


def payment_installments_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installment distribution per payment type."""
    columns = ["payment_type", "payment_installments", "payment_value"]
    return rp.payment_installments_by_type(dim(spark, base_dir, "dim_payments", columns))


def seller_state_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller handling and carrier days per seller state."""
    return rp.seller_state_lead_time(
        dim(spark, base_dir, "dim_order_items", ["seller_id"]),
        dim(spark, base_dir, "dim_sellers", ["seller_state"]),
        dim(spark, base_dir, "dim_orders", ["order_date", "pickup_date", "delivered_date"]),
    )


def repeat_customer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers who ordered again, per month of their first order."""
    return rp.repeat_customer_share(dim(spark, base_dir, "dim_orders", ["user_name", "order_date"]))


def _with_amounts(spark: SparkSession, base_dir: str, spec: DatasetSpec, columns: list[str]) -> DataFrame:
    return dimension(read_raw(spark, base_dir, spec), exact_amounts(spec), drop_null_keys=True, columns=columns)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that were paid more or less than their lines cost, to the cent."""
    items = _with_amounts(spark, base_dir, ORDER_ITEMS, ["price", "shipping_cost"])
    return rp.payment_reconciliation(items, _with_amounts(spark, base_dir, PAYMENTS, ["payment_value"]))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs in the same order, for recommendations and bundles."""
    return rp.products_bought_together(dim(spark, base_dir, "dim_order_items", ["product_id"]))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each order over the landing runs."""
    return rp.order_versions(read_raw(spark, base_dir, ORDERS))


def _fifth(lake: Lake, values: DataFrame, column: str) -> Column:
    """Score 1 to 5: 1 + floor(5 * share of rows with a smaller value).

    Distinct values are counted and written in sorted ranges.  Each range adds
    the counts of the ranges below it to its own running count, so no task
    sorts all values.  The four values that a higher score must exceed remain.
    """
    table = f"{column}_counts"
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(column)
    lake.replace(counts.withColumn("part", F.spark_partition_id()), table)
    sizes = lake.table(table).groupBy("part").agg(F.sum("n").alias("size"))
    below = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("below"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("part").orderBy(column))
    ranked = lake.table(table).join(F.broadcast(below), "part").select(column, "total", upto.alias("upto"))  # a row per range
    bounds = [F.min(F.when(F.col("upto") * 5 >= F.col("total") * k, F.col(column))) for k in range(1, 5)]
    limits = ranked.agg(F.array(*bounds)).scalar()
    return sum(((limits[k] < F.col(column)).cast("int") for k in range(4)), F.lit(1))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers scored by recency, frequency and spend for retention campaigns."""
    lake = Lake.fresh(spark, "customer_scores")
    orders = dim(spark, base_dir, "dim_orders", ["user_name", "order_date"])
    payments = _with_amounts(spark, base_dir, PAYMENTS, ["payment_value"])
    lake.replace(rp.customer_activity(orders, payments), "customer_activity")
    customers = lake.table("customer_activity")
    return customers.select(
        "user_name",
        "last_order",
        "orders",
        F.col("paid").cast("double").alias("paid"),
        _fifth(lake, customers, "last_order").alias("recency_score"),
        _fifth(lake, customers, "orders").alias("frequency_score"),
        _fifth(lake, customers, "paid").alias("monetary_score"),
    )


def late_delivery_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from delivered orders which orders arrive late, save the model and score every order.

    Only what is known when an order is placed counts.  A quarter of the orders is
    held out of training, by a hash of the order id.
    """
    lake = Lake.fresh(spark, "delivery_risk")
    placed = delivery_risk.placed_orders(
        dim(spark, base_dir, "dim_orders", ["user_name", "order_date", "delivered_date", "estimated_time_delivery"]),
        _with_amounts(spark, base_dir, ORDER_ITEMS, ["product_id", "seller_id", "price", "shipping_cost"]),
        dim(spark, base_dir, "dim_users", ["customer_state"]),
        dim(spark, base_dir, "dim_sellers", ["seller_state"]),
        dim(spark, base_dir, "dim_products", ["product_weight_g"]),
        dim(spark, base_dir, "dim_payments", ["payment_type", "payment_installments"]),
    )
    lake.replace(placed, "placed_orders")
    placed = lake.table("placed_orders")
    model = delivery_risk.fit(placed)
    if model is not None:
        model.write().overwrite().save(f"{lake.root}/delivery_risk_model")
    return delivery_risk.score(model, placed)
