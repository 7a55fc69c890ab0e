"""Data-check jobs over the landed tables and the warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import quality as q
from emporia.operators.routing import load_with_archive, table_names
from emporia.plans.warehouse import build_dimension as dim
from emporia.sources.lake import Lake
from emporia.sources.raw import read_raw
from emporia.specs import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, USERS

# Column widths of the source schema, in characters.
ORDERS_WIDTHS = {c: 64 for c in ORDERS.business_columns}
USERS_WIDTHS = {"user_name": 64, "customer_zip_code": 20, "customer_city": 100, "customer_state": 100}
SELLERS_WIDTHS = {"seller_id": 64, "seller_zip_code": 20, "seller_city": 100, "seller_state": 100}
PRODUCTS_WIDTHS = {"product_id": 64, "product_category": 64}

ORDER_DATE_COLUMNS = [c for c, t in ORDERS.columns if t == "timestamp_ntz"]


def _quarantine(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    lake = Lake.fresh(spark, "quarantine")
    lake.replace(df, table)
    return lake.table(table)


def orphan_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose order does not exist, written to quarantine."""
    found = q.orphan_order_items(
        dim(spark, base_dir, "dim_order_items", ["seller_id"]), dim(spark, base_dir, "dim_orders", [])
    )
    return _quarantine(spark, found, "orphan_order_items")


def orphan_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings whose order does not exist."""
    return q.orphan_feedback(
        dim(spark, base_dir, "dim_feedback", ["order_id"]), dim(spark, base_dir, "dim_orders", [])
    )


def unknown_seller_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose seller is missing or unknown."""
    return q.unknown_seller_items(
        dim(spark, base_dir, "dim_order_items", ["seller_id"]), dim(spark, base_dir, "dim_sellers", [])
    )


def varchar_overflow_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than the widths the source schema declares."""
    parts = [
        q.overflow_cells(read_raw(spark, base_dir, spec), spec.raw_table, widths)
        for spec, widths in (
            (ORDERS, ORDERS_WIDTHS),
            (USERS, USERS_WIDTHS),
            (SELLERS, SELLERS_WIDTHS),
            (PRODUCTS, PRODUCTS_WIDTHS),
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_content_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids received with more than one distinct content."""
    return q.key_content_conflicts(read_raw(spark, base_dir, ORDERS), ORDERS.business_columns)


def delivery_date_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose timestamps are out of order."""
    return q.delivery_date_anomalies(
        dim(spark, base_dir, "dim_orders", ["order_date", "order_approved_date", "delivered_date"])
    )


def duplicate_order_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids received more than once."""
    return q.duplicate_keys(read_raw(spark, base_dir, ORDERS), "order_id")


def duplicate_feedback_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating ids received more than once."""
    return q.duplicate_keys(read_raw(spark, base_dir, FEEDBACK), "feedback_id")


def timestamp_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present but unreadable order date cells, written to quarantine."""
    found = q.unreadable_timestamps(read_raw(spark, base_dir, ORDERS), ORDER_DATE_COLUMNS)
    return _quarantine(spark, found, "unreadable_order_dates")


def numeric_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present but unreadable number cells of lines and payments."""
    found = q.unreadable_numbers(
        read_raw(spark, base_dir, ORDER_ITEMS), "raw_order_items", ["order_item_id", "price", "shipping_cost"]
    ).unionByName(
        q.unreadable_numbers(
            read_raw(spark, base_dir, PAYMENTS),
            "raw_payments",
            ["payment_sequential", "payment_installments", "payment_value"],
        )
    )
    return _quarantine(spark, found, "unreadable_numbers")


def orders_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rows of the orders stage after loading every run."""
    lake = Lake.fresh(spark, "load_orders")
    load_with_archive(lake, ORDERS, read_raw(spark, base_dir, ORDERS))
    stage = lake.table(table_names(ORDERS)["stage"])
    return (
        stage.select("order_id", "user_name", "order_status", "order_date", "delivered_date", "estimated_time_delivery")
        .orderBy(F.asc_nulls_last("order_id"))
        .limit(10)
    )


def feedback_audit_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit columns of five staged ratings."""
    lake = Lake.fresh(spark, "load_feedback")
    load_with_archive(lake, FEEDBACK, read_raw(spark, base_dir, FEEDBACK))
    stage = lake.table(table_names(FEEDBACK)["stage"])
    return stage.select("feedback_id", "md5_hash", "load_batch").orderBy(F.asc_nulls_last("feedback_id")).limit(5)


def fingerprint_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four seller fingerprint variants side by side."""
    return q.fingerprint_variants(read_raw(spark, base_dir, SELLERS), SELLERS.business_columns)


def feedback_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows as JSON record text."""
    return q.json_records(read_raw(spark, base_dir, FEEDBACK), FEEDBACK.business_columns)
