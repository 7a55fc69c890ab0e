"""Data checks: orphans, unknown references, overflowing text, conflicting
content, impossible dates and unreadable cells.

Checks that look at every landed cell unpivot the columns with one
``inline`` over an array of structs, so each table is scanned once however
many columns are checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.cleaning import DECIMAL_PATTERN, parse_timestamp, strip
from emporia.functions.fingerprints import md5_normalized, md5_raw, md5_skip_nulls


def orphan_order_items(dim_order_items: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Lines whose order_id matches no order."""
    return dim_order_items.join(dim_orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_item_id", "seller_id"
    )


def orphan_feedback(dim_feedback: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Ratings whose order_id is NULL or matches no order."""
    return dim_feedback.join(dim_orders.select("order_id"), "order_id", "left_anti").select(
        "feedback_id", "order_id"
    )


def unknown_seller_items(dim_order_items: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Lines whose seller_id is NULL or matches no seller."""
    return dim_order_items.join(dim_sellers.select("seller_id"), "seller_id", "left_anti").select(
        "order_id", "order_item_id", "seller_id"
    )


def _cells(raw: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """One row per (arrival_no, column) with ``value(column)`` as ``v``."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), value(c).alias("v"), F.col(c).alias("raw")) for c in columns]
    )
    return raw.select("arrival_no", F.inline(cells))


def overflow_cells(raw: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """Cells whose stripped text has more characters than the column width."""
    cols = list(widths)
    width_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(widths[c]))])
    return (
        _cells(raw, cols, lambda c: F.length(strip(c)))
        .where(F.col("v") > F.element_at(width_map, F.col("column_name")))
        .select(
            F.lit(table_name).alias("table_name"),
            "arrival_no",
            "column_name",
            F.col("v").cast("int").alias("length"),
        )
    )


def key_content_conflicts(raw_orders: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Order ids received with more than one distinct normalized content."""
    return (
        raw_orders.select(
            strip("order_id").alias("order_id"),
            md5_normalized(list(fields)).alias("md5_hash"),
            "load_batch",
        )
        .groupBy("order_id")
        .agg(
            F.count_distinct("md5_hash").alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("load_batch").alias("first_batch"),
            F.max("load_batch").alias("last_batch"),
        )
        .where(F.col("versions") >= 2)
    )


def delivery_date_anomalies(dim_orders: DataFrame) -> DataFrame:
    """Orders delivered or approved before they were placed."""
    delivered_early = F.coalesce(F.col("delivered_date") < F.col("order_date"), F.lit(False))
    approved_early = F.coalesce(F.col("order_approved_date") < F.col("order_date"), F.lit(False))
    return dim_orders.where(delivered_early | approved_early).select(
        "order_id",
        "order_date",
        "order_approved_date",
        "delivered_date",
        F.when(delivered_early & approved_early, F.lit("both"))
        .when(delivered_early, F.lit("delivered_before_order"))
        .otherwise(F.lit("approved_before_order"))
        .alias("anomaly"),
    )


def duplicate_keys(raw: DataFrame, key: str) -> DataFrame:
    """Stripped keys received in more than one row, with their row count."""
    return (
        raw.groupBy(strip(key).alias(key))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def unreadable_timestamps(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Present, non-blank timestamp cells that no accepted form reads."""
    return (
        _cells(raw, columns, lambda c: parse_timestamp(c).isNull() & (strip(c) != ""))
        .where(F.col("v"))
        .select("arrival_no", "column_name", F.col("raw").alias("raw_value"))
    )


def unreadable_numbers(raw: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Present, non-blank number cells that are not finite decimal numbers."""
    return (
        _cells(raw, columns, lambda c: (strip(c) != "") & ~strip(c).rlike(DECIMAL_PATTERN))
        .where(F.col("v"))
        .select(F.lit(table_name).alias("table_name"), "arrival_no", "column_name", F.col("raw").alias("raw_value"))
    )


def fingerprint_variants(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The four fingerprint variants of each row side by side."""
    f = list(fields)
    return raw.select(
        "arrival_no",
        md5_normalized(f).alias("md5_normalized"),
        md5_raw(f, "None").alias("md5_raw_null"),
        md5_raw(f, "").alias("md5_raw_absent"),
        md5_skip_nulls(f).alias("md5_skip_nulls"),
    )


def json_records(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each row as the text of one JSON object of its fields, in order."""
    return raw.select("arrival_no", F.to_json(F.struct(*[F.col(c) for c in fields])).alias("record"))
