"""Operators over image tables.

An image table has one row per image: ``image_id``, ``height``, ``width``,
``n_channels`` and the raw row-major bytes ``data`` (channels stored B, G, R).
Every operator here works per image row, so images are spread over tasks by
the scan and nothing is shuffled; per-pixel results are produced by exploding
arrays in Spark.  Numeric kernels run in NumPy inside ``mapInArrow`` tasks that
take a few images at a time from each Arrow batch, so a task's memory does not
depend on the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lakeworks.operators import kernels
from lakeworks.session import ship_package

PART_IMAGES = 32  # images that a task handles, and yields, together
PART_BYTES = 1 << 20  # ... or fewer, when they have more bytes than this


def class_label(origin) -> Column:
    """Name of the folder directly containing the file."""
    col = F.col(origin) if isinstance(origin, str) else origin
    return F.regexp_extract(col, r"([^/\\]+)[/\\][^/\\]*$", 1)


def invalid_reason(df: DataFrame) -> Column:
    """Why an image row cannot be used, or NULL when it is valid."""
    h, w, c = F.col("height"), F.col("width"), F.col("n_channels")
    return (
        F.when(F.col("data").isNull(), F.lit("no_data"))
        .when((h <= 0) | (w <= 0) | h.isNull() | w.isNull(), F.lit("bad_size"))
        .when(~c.isin(1, 3) | c.isNull(), F.lit("bad_channels"))
        .when(F.length("data") != h * w * c, F.lit("bad_length"))
    )


def valid_images(df: DataFrame) -> DataFrame:
    """Rows that decode: positive size, 1 or 3 channels and exactly h x w x c bytes."""
    return df.where(invalid_reason(df).isNull())


def quarantined_images(df: DataFrame) -> DataFrame:
    """Rows that do not decode, with their origin and reason."""
    return df.select("image_id", "origin", invalid_reason(df).alias("reason")).where(F.col("reason").isNotNull())


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-image work at least one task per core.

    A scan of few, small files yields fewer partitions than cores; only then are
    the image rows redistributed (a small round-robin shuffle).  Scans of many
    files keep their partitioning.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def few_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of few images, by their number and the bytes of ``data``."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch.column("data")).to_numpy(zero_copy_only=False), dtype=np.int64) // PART_BYTES
        starts = np.flatnonzero((np.diff(filled, prepend=-1) > 0) | (np.arange(len(batch)) % PART_IMAGES == 0))
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def map_images(
    df: DataFrame,
    fn: Callable[[np.ndarray], dict],
    schema: str,
    keep: list[str] | None = None,
    decode: str = "rgb",
) -> DataFrame:
    """Apply ``fn`` to every image and return one output row per image.

    ``fn`` receives the decoded image (``rgb``: h x w x c in R, G, B order;
    ``gray``: h x w grey values) and returns a dict of output columns, which,
    with the ``keep`` input columns, must match ``schema``.
    """
    ship_package(df.sparkSession)
    keep = list(keep or ["image_id"])
    cols = list(dict.fromkeys([*keep, "height", "width", "n_channels", "data"]))
    result = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_images(batches):
            out = []
            for rec in part.to_pylist():
                rgb = kernels.decode_rgb(rec["data"], rec["height"], rec["width"], rec["n_channels"])
                out.append({k: rec[k] for k in keep} | fn(kernels.gray(rgb) if decode == "gray" else rgb))
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name] for row in out], f.type) for f in result], schema=result)

    return spread(df.select(*cols)).mapInArrow(run, schema)


def explode_grid(df: DataFrame, values: str, width: str, name: str, keep: list[str] | None = None) -> DataFrame:
    """One row per array element of a row-major grid: ``(keep..., y, x, name)``."""
    keep = list(keep or ["image_id"])
    exploded = df.select(*keep, width, F.posexplode(values).alias("_k", name))
    w = F.col(width)
    return exploded.select(
        *keep, (F.col("_k") / w).cast("int").alias("y"), (F.col("_k") % w).cast("int").alias("x"), name
    )


def decode_pixels(df: DataFrame) -> DataFrame:
    """Valid images with ``pixels``: the bytes as integers, channels in R, G, B order."""
    ship_package(df.sparkSession)
    valid = valid_images(df.drop("pixels"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_images(batches):
            sizes = zip(*(part.column(c).to_pylist() for c in ("data", "height", "width", "n_channels")), strict=True)
            pixels = [kernels.decode_rgb(*image).ravel() for image in sizes]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pixels, pa.list_(pa.int32()))], [*part.schema.names, "pixels"])

    return valid.mapInArrow(run, StructType([*valid.schema, StructField("pixels", ArrayType(IntegerType()))]))


def to_rgb(images: DataFrame, col: str = "pixels") -> DataFrame:
    """Reorder an interleaved B, G, R integer array to R, G, B (grey images unchanged).

    An indexed ``transform`` over the array, evaluated in the JVM.
    """
    arr = F.col(col)
    swapped = F.transform(arr, lambda v, k: arr[(k - k % 3) + 2 - k % 3])
    return images.withColumn(col, F.when(F.col("n_channels") == 3, swapped).otherwise(arr))


def to_pixels(images: DataFrame) -> DataFrame:
    """Colour images (with ``pixels``) to a pixel table ``(image_id, y, x, r, g, b)``."""
    colour = images.where(F.col("n_channels") == 3).select("image_id", "width", "height", "pixels")
    n = F.col("height") * F.col("width")
    triples = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda p: F.struct(
            p.alias("p"),
            F.col("pixels")[p * 3].alias("r"),
            F.col("pixels")[p * 3 + 1].alias("g"),
            F.col("pixels")[p * 3 + 2].alias("b"),
        ),
    )
    exploded = colour.select("image_id", "width", F.inline(triples))
    w = F.col("width")
    return exploded.select(
        "image_id", (F.col("p") / w).cast("int").alias("y"), (F.col("p") % w).cast("int").alias("x"), "r", "g", "b"
    )


def to_images(pixels: DataFrame) -> DataFrame:
    """Pixel table back to one row-major RGB array per image.

    A pixel travels as one number, its position above its colours.  Pixels are gathered
    into one list per image and Arrow batch before the shuffle, so tasks exchange and
    sort a few rows for each image instead of one for each pixel.  Images with 2**19 or
    more pixels on a side raise an error.
    """
    ship_package(pixels.sparkSession)
    side = lambda c: F.when(F.col(c) < 1 << 19, F.col(c)).otherwise(F.raise_error(F.lit("the image is too large for one array"))).cast("int")
    packed = F.lit(0).cast("long")
    for column, bits in (("y", 20), ("x", 20), ("r", 8), ("g", 8), ("b", 8)):
        packed = F.shiftleft(packed, bits).bitwiseOR(F.col(column).cast("long"))
    key = StructField("image_id", pixels.schema["image_id"].dataType)
    integer, gathered = IntegerType(), ["image_id", "y_max", "x_max", "px_list"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = pa.Table.from_batches([batch]).group_by("image_id", use_threads=False)
            yield from images.aggregate([("y", "max"), ("x", "max"), ("px", "list")]).select(gathered).to_batches()

    def assemble(parts: pa.Table) -> pa.Table:
        px = np.sort(pc.drop_null(pc.list_flatten(parts["px_list"])).to_numpy()).astype(np.int32)
        colours = (np.stack([px >> 16, px >> 8, px], axis=1) & 255).ravel()
        height, width = (pa.array([pc.max(parts[c]).as_py() + 1], pa.int32()) for c in ("y_max", "x_max"))
        return pa.table([parts["image_id"][:1], height, width, pa.array([colours], pa.list_(pa.int32()))], ["image_id", "height", "width", "pixels"])

    rows = pixels.select("image_id", side("y").alias("y"), side("x").alias("x"), packed.alias("px"))
    lists = rows.mapInArrow(gather, StructType([key, StructField("y_max", integer), StructField("x_max", integer), StructField("px_list", ArrayType(LongType()))]))
    return lists.groupBy("image_id").applyInArrow(
        assemble, StructType([key, StructField("height", integer), StructField("width", integer), StructField("pixels", ArrayType(integer))])
    )


def normalize_pixels(images: DataFrame, keep_channel: int | None = None) -> DataFrame:
    """``values`` = pixel / 255; with ``keep_channel`` the other colour channels become 0."""
    def scale(v: Column, i: Column) -> Column:
        out = v.cast("double") / F.lit(255.0)
        if keep_channel is None:
            return out
        zeroed = (F.col("n_channels") == 3) & ((i % 3) != F.lit(int(keep_channel)))
        return F.when(zeroed, F.lit(0.0)).otherwise(out)

    return images.select(
        "image_id", "height", "width", "n_channels", F.transform("pixels", scale).alias("values")
    )


def convolve(pixels: DataFrame, kernel: list[list[float]], value: str = "v", name: str = "out") -> DataFrame:
    """Cross-correlation (no flip) of a pixel table ``(image_id, y, x, value)`` with a
    square m x m kernel, without padding: each side shrinks by m - 1.

    Every pixel is exploded into its m^2 weighted contributions, keyed by the
    output position it feeds, and summed by a group-by.  An image's pixels come
    from one scan partition, so the partial aggregate collapses the m^2
    contributions map-side and only one row per output pixel is shuffled.  This
    path lets a single raster larger than one task be spread over the cluster.
    Pixel positions must be unique per image.
    """
    m = len(kernel)
    taps = F.array(
        *[
            F.struct(F.lit(i).alias("dy"), F.lit(j).alias("dx"), F.lit(float(kernel[i][j])).alias("w"))
            for i in range(m)
            for j in range(m)
        ]
    )
    spread_px = pixels.select("image_id", "y", "x", F.col(value).cast("double").alias("_v"), F.explode(taps).alias("_t"))
    contrib = spread_px.select(
        "image_id",
        (F.col("y") - F.col("_t.dy")).alias("y"),
        (F.col("x") - F.col("_t.dx")).alias("x"),
        (F.col("_v") * F.col("_t.w")).alias("_p"),
    ).where((F.col("y") >= 0) & (F.col("x") >= 0))
    summed = contrib.groupBy("image_id", "y", "x").agg(F.sum("_p").alias(name), F.count(F.lit(1)).alias("_n"))
    # An output position inside the valid area receives all m^2 taps; one near
    # the right or bottom edge misses some, so the count alone bounds the result.
    return summed.where(F.col("_n") == m * m).select("image_id", "y", "x", name)
