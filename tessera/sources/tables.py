"""Reading the raw Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
