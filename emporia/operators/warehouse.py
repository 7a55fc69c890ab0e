"""Warehouse dimensions and the sales fact.

A dimension holds one typed row per key, taken from the key's first arrival.
Keys are the stripped landed text (integers for line and payment numbers);
every other value is cleaned into its declared type.  Only the picked rows
are parsed: de-duplication runs on the raw text and the key expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.cleaning import typed_column
from emporia.operators.dedup import ARRIVAL, first_per_key
from emporia.specs import (
    FEEDBACK,
    INT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TEXT,
    USERS,
    DatasetSpec,
)

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "shipping_cost",
    "user_name",
    "order_status",
    "order_date",
    "customer_state",
    "seller_state",
    "product_category",
    "order_payment_total",
    "order_feedback_score",
)
LOOKED_UP = ("customer_state", "seller_state", "product_category")


def dimension(
    raw: DataFrame,
    spec: DatasetSpec,
    drop_null_keys: bool = False,
    columns: Sequence[str] | None = None,
    run: bool = False,
) -> DataFrame:
    """One typed row per key of ``spec`` from its first arrival.

    ``drop_null_keys`` leaves out rows whose numeric key part is NULL
    (header lines and junk numbers).  ``columns`` limits the non-key columns
    carried, so a report reads only what it uses from the scan.  ``run`` adds the
    ``load_batch`` of the first arrival.
    """
    types = spec.types
    wanted = [
        c
        for c in spec.business_columns
        if c not in spec.keys and (columns is None or c in columns)
    ]
    keyed = raw.select(
        *[typed_column(k, types[k]) for k in spec.keys],
        *[F.col(c) for c in wanted],
        "load_batch",
        "arrival_no",
    )
    if drop_null_keys:
        for k in spec.keys:
            if types[k] == INT:
                keyed = keyed.where(F.col(k).isNotNull())
    first = first_per_key(keyed, spec.keys)
    return first.select(
        *[F.col(c) if c in spec.keys else typed_column(c, types[c]) for c in spec.business_columns if c in spec.keys or c in wanted],
        *["load_batch"] * run,
    )


def keyed_rows(stage: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Stage rows with the keys of the dimension: a blank text key is NULL, and a row needs its numbers."""
    types = spec.types
    rows = stage.withColumns({k: F.nullif(k, F.lit("")) for k in spec.keys if types[k] == TEXT})
    for k in spec.keys:
        if types[k] != TEXT:
            rows = rows.where(F.col(k).isNotNull())
    return rows


def one_per_key(rows: DataFrame, spec: DatasetSpec, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """The first of the rows that share a key with a NULL in it; all others are unique already."""
    blank = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys])
    return rows.where(~blank).unionByName(first_per_key(rows.where(blank), spec.keys, order))


def staged_dimension(stage: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The same dimension from the stage table, which is typed and unique on its keys.

    The stage keeps a blank and a missing text key apart; here both are NULL.
    """
    rows = keyed_rows(stage, spec).select(*spec.business_columns, *ARRIVAL)
    return one_per_key(rows, spec).select(*spec.business_columns)


def dim_users(raw_users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_users, USERS, columns=columns)


def dim_sellers(raw_sellers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_sellers, SELLERS, columns=columns)


def dim_products(raw_products: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_products, PRODUCTS, columns=columns)


def dim_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_orders, ORDERS, columns=columns)


def dim_feedback(raw_feedback: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_feedback, FEEDBACK, columns=columns)


def dim_payments(raw_payments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_payments, PAYMENTS, drop_null_keys=True, columns=columns)


def dim_order_items(raw_order_items: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return dimension(raw_order_items, ORDER_ITEMS, drop_null_keys=True, columns=columns)


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    feedback: DataFrame,
) -> DataFrame:
    """One row per order line, enriched with order-level facts.

    Payments and ratings are reduced to one row per order before joining,
    so a line is never multiplied.  Each lookup side is unique on its join
    key, which keeps the fact at exactly one row per line.  The order-level
    totals repeat on every line of an order and must not be summed across
    lines.
    """
    order_payment = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_payment_total"))
    order_rating = feedback.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.avg("feedback_score").alias("order_feedback_score")
    )
    # Everything known of an order meets first, so the lines join once by order.
    # Full outer joins keep payments and ratings whose order never arrived.
    by_order = (
        orders.select("order_id", "user_name", "order_status", "order_date")
        .join(users.select("user_name", "customer_state"), "user_name", "left")
        .join(order_payment, "order_id", "full_outer")
        .join(order_rating, "order_id", "full_outer")
    )
    return (
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "shipping_cost")
        .join(by_order, "order_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .select(*FACT_COLUMNS[:-2], *[F.col(c).cast("double").alias(c) for c in FACT_COLUMNS[-2:]])
    )


def then_and_now(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], then: list[int], now: list[int], blank: str | None = None, unique: bool = True
) -> DataFrame:
    """The dimension that the loads ``now`` give, and what became of each key since it stood on the loads ``then``.

    ``own`` is ``new``, ``gone``, ``changed`` or NULL.  The loads are given in the order in which
    they count, and the first row of a key holds; with ``unique`` the loads share no key.
    Rows that are dealt by one of ``keys`` stay where they are.  Rows without a value in
    ``blank``, of which a stage holds two at most, count as one key wherever they lie.
    """
    run = F.col("load_run")

    def place(loads: list[int]) -> Column:
        """The place in application order of a row that counts, NULL for others."""
        load = F.create_map(*[F.lit(x) for i, load in enumerate(loads) for x in (load, i)]).cast("map<int,int>")[run]
        counts = run.isin(loads)
        if blank:
            found = rows.where(F.col(blank).isNull() & counts).select("load_run", *ARRIVAL).collect()
            for later in sorted(found, key=lambda r: (loads.index(r[0]), *r[1:]))[1:]:
                counts &= ~((run == later[0]) & (F.col("load_batch") == later[1]) & (F.col("arrival_no") == later[2]))
        return F.when(counts, F.struct(load, *ARRIVAL))

    if now[: len(then)] == then:  # loads were only added, so known keys keep their rows
        own = F.when(~run.isin(then), "new").alias("own")
        added = rows.where(run.isin(now))
        if unique:
            return added.where(place(now).isNotNull()).select(*keys, "load_batch", *values, own)
        first = F.min_by(F.struct("load_batch", *values, own), place(now)).alias("_now")
        return added.groupBy(*keys).agg(first).select(*keys, "_now.*")
    first_then, first_now = (F.min_by(F.struct("load_batch", *values), place(loads)) for loads in (then, now))
    both = rows.where(run.isin([*{*then, *now}])).groupBy(*keys).agg(first_then.alias("_then"), first_now.alias("_now"))
    held, holds = F.col("_then").isNotNull(), F.col("_now").isNotNull()
    own = F.when(holds & ~held, "new").when(held & ~holds, "gone").when(~F.col("_then").eqNullSafe(F.col("_now")), "changed")
    return both.select(*keys, "_now.*", own.alias("own"))


def refreshed_fact(dims: dict[str, DataFrame], references: dict[str, DataFrame], parts: int) -> DataFrame:
    """Fact rows of the order lines that came, went or draw on a dimension row that did.

    Takes the seven dimensions from :func:`then_and_now`, and for customers, sellers and products
    the ``references`` to them: the keys of the orders or lines that name each.  Lines, orders,
    payments and ratings are dealt by order into ``parts`` and references by what they refer to,
    so only touched lines are shuffled, to meet their customer, seller and product.
    ``own`` says what became of the line itself, or ``refreshed``.  ``created_batch`` is the
    ``load_batch`` of the line, and ``refreshed_batch`` the latest of all rows that the fact row draws on.
    """

    def whole_order(name: str, value: Column, side: str) -> DataFrame:
        rows = dims[name].where(F.col("order_id").isNotNull()).groupBy("order_id")
        return rows.agg(value, F.max("load_batch").alias(f"{side}_batch"), F.max(F.col("own").isNotNull()).alias(f"{side}_moved"))

    def touched(name: str, key: str) -> DataFrame:
        """The orders with references to changed rows, and these references."""
        moved = dims[name].where("own is not null").select(key)
        found = references[key].join(moved, key, "left_semi").repartition(parts, "order_id")
        line = F.struct(*[c for c in ("order_item_id", key) if c in found.columns])
        return found.groupBy("order_id").agg(F.collect_set(line).alias(f"{key}_moved"))

    def side(name: str, *columns: str) -> DataFrame:
        return dims[name].where("load_batch is not null").select(*columns, F.col("load_batch").alias(f"{name}_batch"))

    orders = dims["dim_orders"].withColumnsRenamed({"load_batch": "order_batch", "own": "order_own"})
    moved = F.col("own").isNotNull() | F.col("order_own").isNotNull() | F.col("user_name_moved").isNotNull()
    for side_moved in ("payment_moved", "rating_moved"):
        moved |= F.coalesce(side_moved, F.lit(False))
    for key in ("seller_id", "product_id"):
        moved |= F.coalesce(F.array_contains(f"{key}_moved", F.struct("order_item_id", key)), F.lit(False))
    lines = (
        dims["dim_order_items"]
        .join(orders, "order_id", "left")
        .join(whole_order("dim_payments", F.sum("payment_value").alias("order_payment_total"), "payment"), "order_id", "left")
        .join(whole_order("dim_feedback", F.avg("feedback_score").alias("order_feedback_score"), "rating"), "order_id", "left")
        .join(touched("dim_users", "user_name"), "order_id", "left")
        .join(touched("dim_sellers", "seller_id"), "order_id", "left")
        .join(touched("dim_products", "product_id"), "order_id", "left")
        .where(moved)
        .withColumn("known_batch", F.greatest("load_batch", "order_batch", "payment_batch", "rating_batch"))
        .select(*[c for c in FACT_COLUMNS if c not in LOOKED_UP], "load_batch", "known_batch", F.coalesce("own", F.lit("refreshed")).alias("own"))
    )
    return (
        lines.join(side("dim_sellers", "seller_id", "seller_state"), "seller_id", "left")
        .join(side("dim_products", "product_id", "product_category"), "product_id", "left")
        .join(side("dim_users", "user_name", "customer_state"), "user_name", "left")
        .select(
            F.nullif("order_id", F.lit("")).alias("order_id"),
            *FACT_COLUMNS[1:],
            F.col("load_batch").alias("created_batch"),
            F.greatest("known_batch", "dim_sellers_batch", "dim_products_batch", "dim_users_batch").alias("refreshed_batch"),
            "own",
        )
    )
