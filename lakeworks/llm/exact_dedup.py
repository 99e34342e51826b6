"""Exact deduplication of texts, with frequent texts taken out before the shuffle.

Texts are equal if they are identical without ASCII white space.  Misra-Gries
counters find the digests that occur most; exact counts over all rows then verify
them, and the few rows that stay are broadcast, so their copies are labelled where
they lie.  Every other digest is rare by the counters' guarantee and takes the
ordinary way through a shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.storage import keep
from lakeworks.session import ship_package

#: Counters kept; a digest with more than one in this many rows is always found.
COUNTERS = 1000


def digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``n_chars`` (code points) and ``digest`` (SHA-256 without white space) of every text; null counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            digest = [hashlib.sha256(x.as_py().translate(None, b" \t\n\x0b\x0c\r")).digest() for x in texts.cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.utf8_length(texts).cast(pa.int64()), pa.array(digest, pa.binary())], ["id", "n_chars", "digest"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, n_chars long, digest binary")


def misra_gries(counts: Counter, more: Counter, size: int = COUNTERS) -> Counter:
    """Add ``more`` to the counters and reduce them to ``size``: each loses what the first one left out has."""
    counts = counts + more
    if len(counts) > size:
        level = counts.most_common(size + 1)[-1][1]
        counts = Counter({k: n - level for k, n in counts.items() if n > level})
    return counts


def frequent(rows: DataFrame, column: str) -> DataFrame:
    """At most ``COUNTERS`` values of ``column`` (binary), among them all that more than one in ``COUNTERS`` rows has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts = misra_gries(counts, Counter(batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], [column, "counter"])

    counters = rows.select(column).mapInArrow(run, f"{column} binary, counter long")
    return counters.groupBy(column).agg(F.sum("counter").alias("counter")).where("counter > 1").orderBy(F.desc("counter"), column).limit(COUNTERS).select(column)


def _first() -> Column:
    """The row that stays: most code points, then smallest id (null last), then first in the table."""
    return F.min(F.struct((-F.col("n_chars")).alias("size"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the row of its group that stays.

    Returns ``id_column``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest without white space).  Exactly one row of
    each group is kept, also where ids repeat or are null.  Null and empty texts are
    one group; other columns of ``docs`` play no part.
    """
    rows = keep(digests(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id()), "digests")
    candidates = F.broadcast(frequent(rows, "digest"))
    groups = [F.count("*").alias("group_size"), _first()]
    winners = keep(rows.join(candidates, "digest").groupBy("digest").agg(*groups), "winners")
    rare = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    labelled = rows.join(F.broadcast(winners), "digest").unionByName(rare.join(rare.groupBy("digest").agg(*groups), "digest"))
    return labelled.select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
