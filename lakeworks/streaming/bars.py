"""Daily price bars kept up to date while quotes arrive as a stream.

Every micro-batch is stored by calendar month, and the months it touches are rolled up
again from all their stored quotes.  A late quote so corrects the day it belongs to, and
a copy loaded again changes nothing.  Both writes replace what an earlier attempt at the
same batch left, so a batch that is repeated after a stop has the same result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.scalar import utc_date
from lakeworks.plans.prices import dedupe_bars, roll_up_days
from lakeworks.session import writer_tasks
from lakeworks.streaming.ingest import QUOTE_SCHEMA, drop_parts

DAILY_ORDER = ["company", "day", "open", "high", "low", "close", "volume", "n_bars"]


def maintain_daily_bars(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in every quote that has arrived in ``landing`` since the last run, and return the daily bars.

    ``table`` holds the stored quotes, the daily bars and the stream's checkpoint.
    """
    stored, daily = posixpath.join(table, "quotes"), posixpath.join(table, "daily")
    writers, parts = writer_tasks(spark), drop_parts(spark, landing)

    def take_in(batch: DataFrame, number: int) -> None:
        day = utc_date("quote_ts")
        quotes = batch.withColumn("month", F.year(day) * 100 + F.month(day))
        dealt = quotes.repartition(writers, "month", F.pmod(F.xxhash64("quote_id"), F.lit(parts)))
        arrived = posixpath.join(stored, f"batch={number}")
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(arrived)
        session = batch.sparkSession
        months = [row["month"] for row in session.read.parquet(arrived).select("month").distinct().collect()]
        touched = session.read.parquet(stored).where(F.col("month").isin(months))
        days = roll_up_days(dedupe_bars(touched)).withColumn("month", F.year("day") * 100 + F.month("day"))
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(daily)

    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(take_in)
        .option("checkpointLocation", posixpath.join(table, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(daily).select(*DAILY_ORDER)
