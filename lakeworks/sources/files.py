"""File sources and sinks: JSON, CSV, Parquet, dated snapshots and manifests."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeworks.session import ship_package

#: Stands for a null in text exports; a text that begins with a backslash is written with one more.
NULL_TEXT = "\\N"
_EXACT_CSV = {"header": True, "nullValue": NULL_TEXT, "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """One row per record; a file holding one top-level JSON array yields one row per element.

    Arrays written over several lines need ``multi_line``; each file is then read as a whole.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Headed CSV; every column is text unless a schema is given or inference is asked for."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a zone dataset with Parquet files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV export, overwriting the folder."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines export, overwriting the folder."""
    df.write.mode("overwrite").json(path)


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write every partition as a JSON file that holds one array, a record on each line."""
    ship_package(df.sparkSession)

    def bracket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = "["
        for batch in batches:
            if len(batch):
                lines = batch.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([before + lines[0], *("," + x for x in lines[1:])])], ["value"])
                before = ","
        yield pa.RecordBatch.from_arrays([pa.array(["[]" if before == "[" else "]"])], ["value"])

    df.select(F.to_json(F.struct("*")).alias("value")).mapInArrow(bracket, "value string").write.text(path)


def export_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Headed CSV from which ``import_csv`` reads every value back unchanged, line breaks and empty texts included."""
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, StringType)}
    escaped = {name: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c) for name, c in texts.items()}
    df.withColumns(escaped).write.options(sep=sep, quoteAll=True, **_EXACT_CSV).csv(path)


def import_csv(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Rows written by ``export_csv``, with the types declared in ``schema``."""
    df = spark.read.schema(schema).options(sep=sep, multiLine=True, **_EXACT_CSV).csv(path)
    texts = {f.name: F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, StringType)}
    return df.withColumns({name: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c) for name, c in texts.items()})


def publish(df: DataFrame, path: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the dataset at ``path`` and read it from there.

    Earlier versions stay, so results that still read them are not disturbed.  Readers
    hold thousands of rows of a row group at once; ``group_rows`` makes the groups smaller,
    for tables with very large rows.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"
    target = posixpath.join(path, f"version={version}")
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a dataset written by ``publish``."""
    versions = list_files(spark, path, "*.parquet").select(F.regexp_extract("path", "/version=([^/]+)/", 1).alias("version"))
    return spark.read.parquet(posixpath.join(path, f"version={versions.agg(F.max('version')).first()[0]}"))


def land_snapshot(df: DataFrame, path: str, run_date: dt.date | str, column: str = "ingest_date") -> None:
    """Write ``df`` as the dated snapshot of ``run_date`` under ``path``.

    The dataset is partitioned by ``column`` and only the partition of ``run_date``
    is replaced, so a same-day rerun is idempotent and other days are untouched.
    A snapshot without rows leaves that day empty.
    """
    df.drop(column).write.mode("overwrite").parquet(posixpath.join(path, f"{column}={run_date}"))


def list_files(spark: SparkSession, prefix: str, pattern: str = "*") -> DataFrame:
    """Manifest of the files under ``prefix``: path, size and modification time.

    Only file metadata is selected, so the binary content is never read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(prefix)
        .select("path", "length", "modificationTime")
    )
