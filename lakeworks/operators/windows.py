"""Window-style operators: global row numbers, year-over-year change, shares, rescaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.colutil import as_col
from lakeworks.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def row_index(
    df: DataFrame,
    order_by: list,
    partition_by: list[str] | None = None,
    start: int = 0,
    name: str = "row_idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Consecutive row number in ``order_by`` order, globally or within ``partition_by``.

    No single task sorts the whole table (or a whole group): rows are range
    partitioned on the sort keys, sorted within each partition and tagged with
    their position there.  The tagged rows are checkpointed to the shared
    checkpoint folder so the tags are fixed, then a small table of per-partition
    counts gives each partition (and group) its starting offset.  The counts
    table has one row per (partition, group present in it), so it is broadcast
    by the optimizer when small and shuffled otherwise.

    Give a total order (add a unique key last) for a repeatable result.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = list(partition_by or [])
    keys = [as_col(c) for c in groups] + [as_col(c) for c in order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = tagged.withColumn("_pid", pid).withColumn("_local", local)
    counts = tagged.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"starts.{c}")) for c in ["_pid", *groups]]
    out = tagged.alias("rows").join(offsets.alias("starts"), on=same).select("rows.*", "_first", "_offset")
    idx = (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast("long")
    return out.withColumn(name, idx).drop("_rid", "_pid", "_local", "_first", "_offset")


def yoy_change(
    df: DataFrame,
    entity: str,
    year: str,
    value: str,
    align: str = "current",
    name: str = "yoy_change_pct",
) -> DataFrame:
    """Year-over-year change ``(current - previous) / previous * 100`` as a double.

    ``df`` holds one row per (entity, year).  The partner row is found by a
    range frame of exactly one year, so a gap year gives NULL (plain ``lag``
    would compare across the gap); a zero base gives NULL.

    * ``align="current"`` stores the change from y-1 to y on year y; an
      entity's first year is NULL.
    * ``align="previous"`` stores the change from y to y+1 on year y, and 0.0 on
      rows of the largest year of the whole table.
    """
    w = Window.partitionBy(entity).orderBy(F.col(year))
    v = F.col(value)
    if align == "current":
        prev = F.max(v).over(w.rangeBetween(-1, -1))
        pct = F.try_divide((v - prev).cast("double"), prev.cast("double")) * F.lit(100.0)
    elif align == "previous":
        nxt = F.max(v).over(w.rangeBetween(1, 1))
        last_year = df.agg(F.max(year)).scalar()
        pct = F.when(F.col(year) == last_year, F.lit(0.0)).otherwise(
            F.try_divide((nxt - v).cast("double"), v.cast("double")) * F.lit(100.0)
        )
    else:
        raise ValueError(f"align must be 'current' or 'previous', not {align!r}")
    return df.withColumn(name, pct)


def share_of_total(df: DataFrame, value: str, within: list[str] | None = None, name: str = "share") -> DataFrame:
    """Each row's fraction of the total of ``value`` (within ``within`` groups), as a double.

    Ungrouped, the total is a one-row aggregate evaluated once as a scalar
    subquery; grouped, a window over the (already aggregated) rows.  A zero
    total gives NULL.
    """
    v = F.col(value).cast("double")
    if within:
        total = F.sum(v).over(Window.partitionBy(*within))
    else:
        total = df.agg(F.sum(F.col(value).cast("double"))).scalar()
    return df.withColumn(name, F.try_divide(v, total))


def scale_by_group_max(df: DataFrame, by: list[str], col: str, to: float = 255.0, name: str | None = None) -> DataFrame:
    """Rescale ``col`` so each group's maximum becomes ``to``; an all-zero group stays 0.

    The per-group maxima are aggregated (with map-side partial aggregation) and
    joined back on the group keys.
    """
    maxima = df.groupBy(*by).agg(F.max(col).alias("_gmax"))
    scaled: Column = F.when(F.col("_gmax") == 0, F.lit(0.0)).otherwise(F.col(col) * F.lit(float(to)) / F.col("_gmax"))
    return df.join(maxima, on=by, how="inner").withColumn(name or col, scaled).drop("_gmax")
