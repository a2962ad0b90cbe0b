"""Batch scans of stored tables (raw line tables, manifest, published tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; naming columns prunes the scan to them."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
