"""Image files to an image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.windows import row_index


def read_image_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Decode every image file under ``root``, one row per file, without a shuffle.

    Spark's ``image`` source decodes each file on the executors; files that do
    not decode are kept with height, width, channels and mode -1 and empty
    data, so validation can quarantine them.  Columns: path, origin, height, width,
    n_channels, mode, data (B, G, R byte order as decoded).
    """
    files = spark.read.format("image").option("dropInvalid", False).option("recursiveFileLookup", recursive).load(root)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
    )


def read_images(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """The files of :func:`read_image_files` with ``image_id``, their number in path order.

    Only the paths are sorted and numbered (densely and repeatably); the numbers are then
    joined to the images.
    """
    manifest = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(root)
    numbers = row_index(manifest.select(F.col("_metadata.file_path").alias("path")), ["path"], name="image_id")
    return read_image_files(spark, root, recursive).join(numbers, "path").select("image_id", "origin", "height", "width", "n_channels", "mode", "data")
