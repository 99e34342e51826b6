"""Incremental ingestion of daily drops with Structured Streaming.

A drop is an immutable folder of files that lands in a landing area.  The
stream reads the landing area with a declared schema, applies a row-wise
transformation and appends to a Parquet sink partitioned by ingest date.  The
sink's commit log and the query's checkpoint (kept beside the sink) make every
run exactly-once: a stopped job resumes where it left off, and a run with no
new drop adds nothing.  ``trigger(availableNow=True)`` processes whatever has
arrived and stops, which suits a daily schedule.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.functions.scalar import utc_date
from lakeworks.plans.statements import parse_statements
from lakeworks.session import writer_tasks
from lakeworks.sources.files import list_files

BYTES_PER_FILE = 256 << 20


def drop_parts(spark: SparkSession, landing: str) -> int:
    """Blocks of ``BYTES_PER_FILE`` in the largest day's drop, at most one for each writer task."""
    drops = list_files(spark, landing).groupBy(F.to_date("modificationTime")).agg(F.sum("length").alias("size"))
    return min(writer_tasks(spark), math.ceil((drops.agg(F.max("size")).first()[0] or 1) / BYTES_PER_FILE))


def ingest_drops(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    sink: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: list[str],
    cluster_by: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every drop that has arrived in ``landing`` since the last run, once.

    The checkpoint lives at ``<sink>/_checkpoint`` so it moves with the sink.
    Each micro-batch is dealt to writer tasks by the sink's partition columns, so a
    small partition value gets one file per batch.  Where a day's drop is large, the
    rows of one value are also split by the hash of ``cluster_by``, into as many parts
    as the largest drop in the landing area has blocks of ``BYTES_PER_FILE``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    part = F.pmod(F.xxhash64(cluster_by), F.lit(drop_parts(spark, landing)))
    stream = transform(reader.parquet(landing)).repartition(writer_tasks(spark), *partition_by, part)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", posixpath.join(sink, "_checkpoint"))
        .partitionBy(*partition_by)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


API_RESPONSE_SCHEMA = (
    "response_id long, symbol string, requested_at timestamp, ingest_date date, http_status int, body string"
)
QUOTE_SCHEMA = (
    "quote_id long, company string, quote_ts timestamp, open double, close double, volume long, "
    "year int, ingested_at timestamp"
)


def ingest_statements(spark: SparkSession, landing: str, sink: str) -> DataFrame:
    """Land the statements of every newly arrived API drop exactly once.

    Returns the sink's committed rows.
    """
    ingest_drops(spark, landing, API_RESPONSE_SCHEMA, sink, parse_statements, ["ingest_date"], cluster_by="response_id")
    return spark.read.parquet(sink)


def _with_landing_day(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("ingest_date", utc_date(F.col("ingested_at")))


def ingest_quotes(spark: SparkSession, landing: str, sink: str) -> DataFrame:
    """Land every newly arrived price bar exactly once, with its UTC landing day.

    Late bars are kept in the drop where they land.  Returns the sink's
    committed rows.
    """
    ingest_drops(spark, landing, QUOTE_SCHEMA, sink, _with_landing_day, ["ingest_date"], cluster_by="quote_id")
    return spark.read.parquet(sink)
