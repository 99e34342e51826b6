"""Intermediate tables in the shared folder, so that a lost executor costs no earlier work."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeworks.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own below the folder that ``spark.checkpoint.dir`` names."""
    return posixpath.join(checkpoint_root(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends, for work whose results are all written or collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
