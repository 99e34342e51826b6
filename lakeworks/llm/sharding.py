"""Placing rows on shards by a hierarchical weighted hash tree.

A tree has regions, racks in them and shards in those.  A row descends from the top:
at each level, every child draws a number from the row's key and the child's name,
scaled by the child's weight (the capacity below it), and the smallest draw wins.
Raising one child's weight only ever draws rows towards it, so a change confines
movement to the subtrees whose weights change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.storage import keep

#: Region -> rack -> shard -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS_PER_RACK, RACKS_PER_REGION = 2, 2


def even_tree(shards: int) -> Tree:
    """A tree of ``shards`` equal shards, filled rack by rack and region by region.

    A shard that opens a new region takes rows only into itself.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS_PER_REGION}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _choose(key: Column, weights: Mapping[str, float]) -> Column:
    """Name of the child with the smallest weighted draw; a child without weight gets nothing."""
    draws = []
    for name, weight in weights.items():
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def place(key: Column, tree: Tree) -> Column:
    """Shard of a key.  Rows with a null key share one shard."""
    racks = {region: {rack: sum(shards.values()) for rack, shards in below.items()} for region, below in tree.items()}
    region = _choose(key, {name: sum(below.values()) for name, below in racks.items()})
    rack = F.coalesce(*(F.when(region == name, _choose(key, below)) for name, below in racks.items() if sum(below.values()) > 0))
    found = []
    for below in tree.values():
        for name, shards in below.items():
            if sum(shards.values()) > 0:
                found.append(F.when(rack == name, _choose(key, {f"shard{i}": w for i, w in shards.items()})))
    return F.substring(F.coalesce(*found), 6, 10).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its shard and its slot there.

    Returns ``key_column``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``,
    ``shard``, ``slot`` (from 0, without gaps in each shard) and ``grown_shard`` (the shard
    in the tree ``grown``; null without one).  A null text has no bytes.  Rows with equal
    keys share a shard and have slots of their own.  Other columns play no part.

    Slots are counted within each part of the table and moved on by the counts of the
    parts before, so no task sees a whole shard.
    """
    key = F.col(key_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        key,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(key, tree).alias("shard"),
        (place(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = keep(rows, "placed")
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (
        rows.withColumn("within", within)
        .join(starts, ["shard", "part"])
        .select(key_column, "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"), "grown_shard")
    )
