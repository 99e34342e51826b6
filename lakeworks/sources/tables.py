"""Reading the input tables and zone datasets."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "sectors",
    "companies",
    "income_extract",
    "quotes",
    "api_responses",
    "county_votes",
    "health_indicators",
    "images",
)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a whole zone folder (all files, all partitions)."""
    return spark.read.parquet(path)
