"""Customers erased on request: who they are, and rows without their names.

A lake keeps digests of the erased names, never the names, so that loads and
rebuilds that find a name again in older files leave it out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.cleaning import blank_to_null
from emporia.sources.lake import Lake
from emporia.specs import DatasetSpec

ERASED = "erased_customers"
PERSONAL = ("user_name", "md5_hash", "customer_state")


def remember_erased(lake: Lake, requests: DataFrame) -> None:
    """Add the ``user_name`` values of ``requests`` to the erased ones."""
    lake.ensure(ERASED, T.StructType([T.StructField("name_digest", T.StringType())]))
    wanted = requests.select(F.sha2(blank_to_null("user_name"), 256).alias("name_digest")).where("name_digest is not null")
    lake.append(wanted.distinct().join(lake.table(ERASED), "name_digest", "left_anti"), ERASED)


def mark_erased(lake: Lake, rows: DataFrame) -> DataFrame:
    """``rows`` with ``erased``: whether their ``user_name`` was erased."""
    names = lake.table(ERASED).distinct().withColumn("erased", F.lit(True))
    marked = rows.join(names, F.sha2("user_name", 256) == F.col("name_digest"), "left")
    return marked.select(*rows.columns, F.coalesce("erased", F.lit(False)).alias("erased"))


def without_erased(lake: Lake, rows: DataFrame, delete: bool) -> DataFrame:
    """``rows`` without those of erased customers (``delete``), or with these rows stripped of what names them."""
    if "user_name" not in rows.columns or not lake.exists(ERASED):
        return rows
    marked = mark_erased(lake, rows)
    if delete:
        return marked.where("not erased").drop("erased")
    return marked.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL if c in rows.columns}).drop("erased")


def nameless_routes(lake: Lake, spec: DatasetSpec, routes: DataFrame, landed_before: bool = False) -> DataFrame:
    """Routes of landed rows without the names of erased customers.

    Of a customer record only its place in the landing is left, without a
    fingerprint, so that the row counts as known.  An order keeps its values;
    its fingerprint is replaced by one that cannot be computed from the row but
    still tells copies apart.  Further copies of such orders are not archived
    again, unless they were ``landed_before``.
    """
    if "user_name" not in spec.business_columns or not lake.exists(ERASED):
        return routes
    record = spec.keys == ("user_name",)
    erased = F.col("erased")
    changes = {c: F.when(~erased, F.col(c)) for c in (spec.business_columns if record else ["user_name"])}
    other = F.lit(None) if record else F.md5(F.concat(F.lit(uuid.uuid4().hex), "md5_hash"))
    changes["md5_hash"] = F.when(erased, other).otherwise(F.col("md5_hash"))
    if record or not landed_before:
        dropped = erased if record else erased & (F.col("route") == "archive")
        changes["route"] = F.when(dropped, "skip").otherwise(F.col("route"))
    return mark_erased(lake, routes).withColumns(changes).drop("erased")
