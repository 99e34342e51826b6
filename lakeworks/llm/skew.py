"""Figures of keys that may each have a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(rows: DataFrame, key: str, *figures: Column) -> DataFrame:
    """``key`` and the aggregates ``figures`` of each key, to be joined back to rows by ``key``.

    Adaptive execution splits the rows of a frequent key only if both sides of the join
    come straight from a shuffle, not from an aggregate that is dealt by the same key.
    Grouping by the key's hash as well leaves the groups as they are, but deals them
    differently, so the join shuffles them again.
    """
    return rows.groupBy(key, F.xxhash64(key).alias("__hash")).agg(*figures).drop("__hash")
