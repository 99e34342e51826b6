"""Aggregations: totals, grouped sums and means, counts, null profiles, latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def total(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """One row holding the sum of ``col``; 0 on empty input."""
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias(name))


def group_sum(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per key; NULL keys are dropped and an all-NULL group sums to 0."""
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(F.coalesce(F.sum(col), F.lit(0)).alias(name or col))


def _all_not_null(keys: list[str]) -> Column:
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_mean(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Unweighted mean of ``col`` per key; NULL keys are dropped."""
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(F.avg(col).alias(name or col))


def value_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Rows per non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame, nan_as_missing: bool = False, name: str = "n_null") -> DataFrame:
    """Missing values per column: one row per column, in table order.

    A single pass computes every count (``count_if`` per column), then the
    one-row result is unpivoted.  With ``nan_as_missing`` a NaN in a floating
    point column counts as missing too.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if nan_as_missing and isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*exprs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("long").alias(name)) for f in df.schema.fields])
    )
    return wide.select(stacked.alias("_c")).select("_c.column_name", f"_c.{name}")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Unique values of ``col``."""
    return df.select(col).distinct()


def shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """Row and column counts of ``df``."""
    out = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "n_rows", "n_columns")
    return out


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """Keep one row per key: the one with the largest ``order`` tuple.

    Expressed as ``max(struct(order..., payload...))`` per key, a hash/sort
    aggregate with map-side partial aggregation: a hot key is reduced on every
    map task before the shuffle, unlike a ``row_number`` window that would sort
    all of that key's rows in one task.  NULLs in an order column sort lowest.
    """
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(p) for p in payload])).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
