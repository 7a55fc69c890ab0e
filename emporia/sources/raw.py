"""Scans of the raw landed tables.

Raw tables are Parquet files named after the table inside one folder.  They
are always read with the declared all-text schema, so a file written with
other physical types, or missing a column, still yields the declared shape
(missing columns read as NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.specs import DatasetSpec


def raw_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, base_dir: str, spec: DatasetSpec) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(spec.raw_schema()).parquet(raw_path(base_dir, spec.raw_table))


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read any table of the folder with the schema stored in its files."""
    return spark.read.parquet(raw_path(base_dir, table))
