"""Business reports over the warehouse dimensions.

Percentages and rounded means are computed from exact integer sums and
counts, then rounded half away from zero with integer division, so a
result never depends on how a double happened to round on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.cleaning import blank_to_null, strip, typed_column
from emporia.operators.history import content_changes
from emporia.specs import ORDERS

ROUTE_ARROW = "→"


def round_ratio_2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to 2 places.

    Both sides are integers and the denominator is positive.  The rounding
    is done on exact integers, and the result is the double nearest to the
    rounded decimal.
    """
    num = numerator.cast("decimal(28,0)")
    den = denominator.cast("decimal(28,0)")
    hundredths = F.call_function("div", F.abs(num) * 200 + den, den * 2)
    signed = F.when(num < 0, -hundredths).otherwise(hundredths)
    return signed.cast("double") / F.lit(100.0)


def percent_2(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 places."""
    return round_ratio_2(part.cast("decimal(25,0)") * 100, whole)


def payment_mix(dim_payments: DataFrame) -> DataFrame:
    """Payment rows per payment type with their share of all rows."""
    counts = dim_payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("txn_cnt"))
    # The total is summed over the grouped counts (one row per payment
    # type), so the payments are scanned once and no join is needed.
    total = F.sum("txn_cnt").over(Window.partitionBy())
    return counts.select(
        "payment_type", "txn_cnt", percent_2(F.col("txn_cnt"), total).alias("pct")
    ).orderBy(F.desc("txn_cnt"), F.asc_nulls_last("payment_type"))


def orders_by_hour(dim_orders: DataFrame) -> DataFrame:
    return (
        dim_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.hour("order_date").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("hour_of_day")
    )


def orders_by_month(dim_orders: DataFrame) -> DataFrame:
    return (
        dim_orders.where(F.col("order_date").isNotNull())
        .groupBy(
            F.month("order_date").alias("month_num"),
            F.date_format("order_date", "MMM").alias("month_name"),
        )
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("month_num")
    )


def route_label(seller_state: Column, customer_state: Column) -> Column:
    """'SELLER→CUSTOMER' state route; NULL when either side is NULL."""
    return F.concat(seller_state, F.lit(ROUTE_ARROW), customer_state)


def route_orders(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """Distinct (route, order_id) pairs over lines joined to all three sides.

    Customers join orders, and lines shrink to one row per order and seller
    state, before the two meet.
    """
    shipped = orders.select("order_id", "user_name").join(users.select("user_name", "customer_state"), "user_name")
    return (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
        .join(shipped, "order_id")
        .select(route_label(F.col("seller_state"), F.col("customer_state")).alias("route"), "order_id")
        .distinct()
    )


def top_routes(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, users: DataFrame, k: int = 15
) -> DataFrame:
    """The ``k`` routes with the most distinct orders; ties by route."""
    counts = route_orders(items, sellers, orders, users).groupBy("route").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return counts.orderBy(F.desc("orders"), F.asc_nulls_last("route")).limit(k)


def _delivered_orders(dim_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    return (
        dim_orders.where(
            F.col("order_date").isNotNull()
            & F.col("delivered_date").isNotNull()
            & F.col("estimated_time_delivery").isNotNull()
        )
        .select("user_name", "order_date", "delivered_date", "estimated_time_delivery")
        .join(dim_users.select("user_name", "customer_state"), "user_name")
    )


def delivery_by_state(dim_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Mean shipping days, mean days past the estimate and late share."""
    d = _delivered_orders(dim_orders, dim_users)
    agg = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.datediff("delivered_date", "order_date")).alias("_ship"),
        F.sum(F.datediff("delivered_date", "estimated_time_delivery")).alias("_delay"),
        F.sum((F.col("delivered_date") > F.col("estimated_time_delivery")).cast("long")).alias("_late"),
    )
    return agg.select(
        "customer_state",
        round_ratio_2(F.col("_ship"), F.col("_n")).alias("avg_ship_days"),
        round_ratio_2(F.col("_delay"), F.col("_n")).alias("avg_actual_minus_est_days"),
        percent_2(F.col("_late"), F.col("_n")).alias("pct_late"),
    ).orderBy(F.desc("avg_actual_minus_est_days"), F.asc_nulls_last("customer_state"))


def avg_installments(dim_payments: DataFrame) -> DataFrame:
    return dim_payments.agg(F.avg("payment_installments").cast("double").alias("avg_installments"))


def delay_score_pairs(dim_orders: DataFrame, dim_feedback: DataFrame) -> DataFrame:
    """(x, y): whole days late (negative when early) and the rating."""
    return (
        dim_feedback.where(F.col("feedback_score").isNotNull())
        .select("order_id", "feedback_score")
        .join(
            dim_orders.where(
                F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull()
            ).select("order_id", "delivered_date", "estimated_time_delivery"),
            "order_id",
        )
        .select(
            F.timestamp_diff("DAY", F.col("estimated_time_delivery"), F.col("delivered_date"))
            .cast("double")
            .alias("x"),
            F.col("feedback_score").cast("double").alias("y"),
        )
    )


def delay_score_correlation(dim_orders: DataFrame, dim_feedback: DataFrame) -> DataFrame:
    """Population covariance over the product of sample deviations.

    This is r * (n - 1) / n rather than Pearson's r; it is the long-standing
    definition of this report and kept for comparability.
    """
    p = delay_score_pairs(dim_orders, dim_feedback)
    return p.agg(
        F.try_divide(
            F.covar_pop("x", "y"),
            F.nullif(F.stddev_samp("x"), F.lit(0.0)) * F.nullif(F.stddev_samp("y"), F.lit(0.0)),
        ).alias("pearson_corr")
    )


def delay_score_pearson(dim_orders: DataFrame, dim_feedback: DataFrame) -> DataFrame:
    """Pearson's correlation coefficient of the same pairs."""
    p = delay_score_pairs(dim_orders, dim_feedback)
    r = F.try_divide(
        F.covar_samp("x", "y"),
        F.nullif(F.stddev_samp("x"), F.lit(0.0)) * F.nullif(F.stddev_samp("y"), F.lit(0.0)),
    )
    # Rounding in the sums can put a perfect correlation just outside [-1, 1].
    bounded = F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))
    return p.agg(bounded.alias("pearson_r"))


def seller_delivery_performance(dim_order_items: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Orders, delivered orders and late share per seller."""
    pairs = (
        dim_order_items.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
        .join(dim_orders.select("order_id", "delivered_date", "estimated_time_delivery"), "order_id")
    )
    delivered = F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull()
    agg = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(delivered.cast("long")).alias("delivered_orders"),
        F.sum((delivered & (F.col("delivered_date") > F.col("estimated_time_delivery"))).cast("long")).alias(
            "_late"
        ),
    )
    return agg.select(
        "seller_id",
        "orders",
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        F.when(F.col("delivered_orders") > 0, percent_2(F.col("_late"), F.col("delivered_orders"))).alias(
            "pct_late"
        ),
    )


def category_revenue(dim_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, revenue and freight per product category (NULL for unknown)."""
    return (
        dim_order_items.select("product_id", "price", "shipping_cost")
        .join(dim_products.select("product_id", "product_category"), "product_id", "left")
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("revenue"),
            F.sum("shipping_cost").alias("freight"),
        )
    )


def sales_cube(items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by month, product category and customer state, with every subtotal.

    ``items`` carry exact amounts.  An order has one month and one state but may
    span categories, so one of its categories is marked: counting the marks gives
    the orders of a total over categories.  No total then has to go back to the
    order lines, only to the much smaller table of all groups.
    """
    placed = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "user_name", F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")
    )
    placed = placed.join(users.select("user_name", "customer_state"), "user_name", "left")
    amounts = [F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight")]
    baskets = (
        items.select("order_id", "product_id", F.col("price").alias("revenue"), F.col("shipping_cost").alias("freight"))
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .join(placed, "order_id")
        .groupBy("order_id", "order_month", "product_category", "customer_state")
        .agg(F.count(F.lit(1)).alias("lines"), *amounts)
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category")) == 1
    groups = ("order_month", "product_category", "customer_state")
    cells = (
        baskets.withColumn("first", first.cast("int"))
        .groupBy(*groups)
        .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("baskets"), F.sum("first").alias("orders"), *amounts)
    )
    totalled = {"all_months": "order_month", "all_categories": "product_category", "all_states": "customer_state"}
    cube = cells.cube(*groups).agg(
        *[(F.grouping(c) == 1).alias(name) for name, c in totalled.items()],
        F.sum("lines").alias("lines"),
        F.when(F.grouping("product_category") == 1, F.sum("orders")).otherwise(F.sum("baskets")).alias("orders"),
        *[a.cast("double").alias(n) for a, n in zip(amounts, ("revenue", "freight"))],
    )
    return cube.select(*groups, *totalled, "lines", "orders", "revenue", "freight")


def monthly_payment_mix(dim_payments: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Payments and paid value per order month and payment type."""
    months = dim_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")
    )
    return (
        dim_payments.select("order_id", "payment_type", "payment_value")
        .join(months, "order_id")
        .groupBy("order_month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    )


def late_delivery_feedback(dim_feedback: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Mean rating of late against on-time deliveries."""
    return (
        dim_feedback.where(F.col("feedback_score").isNotNull())
        .select("order_id", "feedback_score")
        .join(
            dim_orders.where(
                F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull()
            ).select("order_id", (F.col("delivered_date") > F.col("estimated_time_delivery")).alias("late")),
            "order_id",
        )
        .groupBy("late")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("feedback_score").cast("double").alias("avg_score"))
    )


def top_customers(dim_orders: DataFrame, dim_users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most orders; ties by user_name."""
    top = (
        dim_orders.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("user_name"))
        .limit(k)
    )
    return (
        top.join(dim_users.select("user_name", "customer_state"), "user_name", "left")
        .select("user_name", "customer_state", "orders")
        .orderBy(F.desc("orders"), F.asc("user_name"))
    )


def approx_customers_by_state(dim_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per state."""
    return (
        dim_orders.select("user_name")
        .join(dim_users.select("user_name", "customer_state"), "user_name")
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("user_name", rsd=0.01).cast("double").alias("approx_customers"))
    )


def delivery_days_percentiles(dim_orders: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Exact order count and approximate median and 90th percentile days."""
    days = (
        dim_orders.where(F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull())
        .select("user_name", F.datediff("delivered_date", "order_date").alias("days"))
        .join(dim_users.select("user_name", "customer_state"), "user_name")
    )
    agg = days.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("days", [0.5, 0.9], 10000).alias("_q"),
    )
    return agg.select(
        "customer_state",
        "orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_route_orders(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders for every route."""
    return (
        route_orders(items, sellers, orders, users)
        .groupBy("route")
        .agg(F.approx_count_distinct("order_id", rsd=0.01).cast("double").alias("approx_orders"))
    )


def payment_installments_by_type(dim_payments: DataFrame) -> DataFrame:
    """Payments, their share within the payment type, and value per number of installments."""
    counts = (
        dim_payments.where(F.col("payment_installments").isNotNull())
        .groupBy("payment_type", "payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("double").alias("value"))
    )
    of_type = F.sum("payments").over(Window.partitionBy("payment_type"))
    return counts.select(
        "payment_type", "payment_installments", "payments", percent_2(F.col("payments"), of_type).alias("pct"), "value"
    )


def seller_state_lead_time(items: DataFrame, sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean days from order to pickup and from pickup to delivery per seller state.

    An order counts once per state, so lines shrink to that before they meet orders.
    """
    shipped = orders.where("order_date is not null and pickup_date is not null and delivered_date is not null").select(
        "order_id",
        F.datediff("pickup_date", "order_date").alias("handling"),
        F.datediff("delivered_date", "pickup_date").alias("carrier"),
    )
    return (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
        .join(shipped, "order_id")
        .groupBy("seller_state")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("handling").alias("handling"), F.sum("carrier").alias("carrier"))
        .select(
            "seller_state",
            "orders",
            round_ratio_2(F.col("handling"), F.col("orders")).alias("avg_handling_days"),
            round_ratio_2(F.col("carrier"), F.col("orders")).alias("avg_carrier_days"),
        )
    )


def repeat_customer_share(dim_orders: DataFrame) -> DataFrame:
    """Customers and the share of those who ordered again, per month of the first order."""
    customers = (
        dim_orders.where("user_name is not null and order_date is not null")
        .groupBy("user_name")
        .agg(F.min("order_date").alias("first"), F.count(F.lit(1)).alias("orders"))
    )
    return (
        customers.groupBy(F.trunc(F.col("first").cast("date"), "month").alias("first_order_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"))
        .withColumn("pct_repeat", percent_2(F.col("repeat_customers"), F.col("customers")))
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and shipping of their lines.

    Takes exact amounts.  Both sides shrink to one row per order before they meet.
    """
    nothing = F.lit(0)
    billed = items.where("order_id is not null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("price") + F.col("shipping_cost")).alias("billed")
    )
    paid = payments.where("order_id is not null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid")
    )
    both = billed.join(paid, "order_id", "full_outer").select(
        "order_id", *[F.coalesce(c, nothing).alias(c) for c in ("lines", "payments", "billed", "paid")]
    )
    return both.where("billed <> paid").select(
        "order_id",
        "lines",
        "payments",
        F.col("billed").cast("double").alias("billed"),
        F.col("paid").cast("double").alias("paid"),
        (F.col("paid") - F.col("billed")).cast("double").alias("difference"),
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    Lift is the number of orders with both products over the number expected
    if products were bought independently of each other.
    """
    baskets = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    singles = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders").cast("double") * all_orders / expected
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def customer_activity(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Last order date, number of orders and exact amount paid per customer."""
    paid = payments.where("order_id is not null").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    return (
        orders.where("user_name is not null and order_date is not null")
        .select("order_id", "user_name", "order_date")
        .join(paid, "order_id", "left")
        .groupBy("user_name")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"),
        )
    )


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Each order's versions: the arrivals whose content differs from the one before."""
    versions = content_changes(raw_orders, ORDERS).drop("order_id")
    types = ORDERS.types
    return raw_orders.join(versions, ["load_batch", "arrival_no"]).select(
        typed_column("order_id", types["order_id"]),
        "version",
        *[typed_column(c, t) for c, t in ORDERS.columns if c != "order_id"],
        F.col("load_batch").alias("valid_from_batch"),
        F.col("arrival_no").alias("valid_from_arrival"),
        "valid_to_arrival",
        F.col("valid_to_arrival").isNull().alias("is_current"),
    )
