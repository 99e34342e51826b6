"""Set operations: stacking batches and labelled unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become NULL."""
    frames = list(dfs)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def labelled_union(dfs_by_label: Mapping[object, DataFrame], label: str = "label") -> DataFrame:
    """Stack frames and record each one's origin in ``label``."""
    return union_all(df.withColumn(label, F.lit(key)) for key, df in dfs_by_label.items())
