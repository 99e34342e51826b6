"""Jobs over the image collection: manifest, validation with quarantine,
pixel tables, grey and normalised values, area resizing, the training image
set, bootstrap batches, band statistics and principal components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import kernels
from lakeworks.operators.imaging import (
    PART_IMAGES,
    class_label,
    decode_pixels,
    explode_grid,
    map_images,
    normalize_pixels as scale_pixels,
    quarantined_images,
    to_images,
    to_pixels,
    valid_images,
)
from lakeworks.operators.ml import random_vectors, sample_with_replacement
from lakeworks.operators.pca import covariance, pca_fit
from lakeworks.operators.windows import row_index
from lakeworks.session import zone_path
from lakeworks.sources.files import publish
from lakeworks.sources.images import read_image_files
from lakeworks.sources.tables import read_table

TARGET_SIZE = 256
BANDS = ["r", "g", "b"]


def _images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed image file with its class folder and size in bytes."""
    images = _images(spark, root)
    return images.select(
        "image_id", "origin", class_label("origin").alias("label"), F.coalesce(F.length("data"), F.lit(0)).cast("long").alias("n_bytes")
    )


IMAGE_MANIFEST_SQL = """
SELECT image_id, origin, regexp_extract(origin, '([^/\\\\]+)[/\\\\][^/\\\\]*$', 1) AS label,
       CAST(coalesce(octet_length(data), 0) AS BIGINT) AS n_bytes
FROM images
"""


def decode_images(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Validate images, quarantine the bad files, and return RGB pixel arrays by class.

    The quarantine (image id, origin and reason) is written to its own zone.
    """
    images = _images(spark, root)
    publish(quarantined_images(images), zone_path(spark, "quarantine", "images", lake))
    decoded = decode_pixels(images)
    return decoded.select(
        "image_id", class_label("origin").alias("label"), "height", "width", "n_channels", "pixels"
    )


def read_image_folders(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Every decodable image file in the class folders below ``folder``, as RGB pixel arrays.

    The id is the number in the file name and the label is the folder's name.  Files that
    cannot be decoded go to the quarantine with their path and the reason.
    """
    images = read_image_files(spark, folder).withColumn("image_id", F.regexp_extract("path", r"(\d+)\.[^./]*$", 1).try_cast("long"))
    publish(quarantined_images(images), zone_path(spark, "quarantine", "image_files", lake))
    label = F.url_decode(F.replace(class_label("path"), F.lit("+"), F.lit("%2B")))
    return decode_pixels(images).select("image_id", label.alias("label"), "height", "width", "n_channels", "pixels")


def image_pixels(spark: SparkSession, root: str) -> DataFrame:
    """One row per pixel of every valid colour image, with red, green and blue values."""
    return to_pixels(decode_pixels(_images(spark, root)))


def pixels_to_images(spark: SparkSession, root: str) -> DataFrame:
    """Reassemble the pixel table into one row-major RGB array per image."""
    return to_images(image_pixels(spark, root))


def _gray_grid(g: np.ndarray) -> dict:
    return {"out_w": int(g.shape[1]), "values": g.ravel().astype(int).tolist()}


def to_gray(spark: SparkSession, root: str) -> DataFrame:
    """Grey value of every pixel of every valid image."""
    grids = map_images(
        valid_images(_images(spark, root)), _gray_grid, "image_id long, out_w int, values array<int>", decode="gray"
    )
    return explode_grid(grids, "values", "out_w", "v")


def normalize_pixels(spark: SparkSession, root: str, keep_channel: int | None = None) -> DataFrame:
    """Pixel values scaled to [0, 1], optionally keeping one colour channel."""
    return scale_pixels(decode_pixels(_images(spark, root)), keep_channel)


def _resized(rgb: np.ndarray, size: int = TARGET_SIZE, to_rgb: bool = False, scale: float = 1.0) -> dict:
    img = np.repeat(rgb, 3, axis=2) if (to_rgb and rgb.shape[2] == 1) else rgb
    out = kernels.resize_area(img, size, size) / scale
    return {
        "height": size,
        "width": size,
        "n_channels": int(img.shape[2]),
        "values": out.astype(np.float32).ravel(),
    }


def resize_area(spark: SparkSession, root: str, size: int = TARGET_SIZE) -> DataFrame:
    """Every valid image resized to ``size`` x ``size`` by area weighting, aspect ratio ignored."""
    return map_images(
        valid_images(_images(spark, root)),
        lambda rgb: _resized(rgb, size),
        "image_id long, height int, width int, n_channels int, values array<float>",
    )


def prepare_image_set(
    spark: SparkSession,
    root: str,
    size: int = TARGET_SIZE,
    limit_per_class: int | None = None,
    lake: str | None = None,
) -> DataFrame:
    """The training image set: per class folder the first images by file path
    (all of them unless ``limit_per_class``), in RGB (grey replicated), resized to
    ``size`` x ``size``, scaled to [0, 1] and written to the production zone.

    The per-class position comes from the distributed :func:`row_index`, so a
    large class is never sorted by one task; only ids and paths are sorted.
    """
    images = valid_images(_images(spark, root)).withColumn("label", class_label("origin"))
    if limit_per_class is not None:
        ranked = row_index(images.select("image_id", "label", "origin"), ["origin", "image_id"], partition_by=["label"], name="_pos")
        images = images.join(ranked.where(F.col("_pos") < limit_per_class).select("image_id"), "image_id", "left_semi")
    prepared = map_images(
        images,
        lambda rgb: {"values": _resized(rgb, size, to_rgb=True, scale=255.0)["values"]},
        "image_id long, label string, values array<float>",
        keep=["image_id", "label"],
    )
    path = zone_path(spark, "production", "image_set", lake)
    return publish(prepared, path, group_rows=PART_IMAGES)


def bootstrap_batches(
    spark: SparkSession, root: str, batch_size: int = 32, n_batches: int = 100, seed: str = "42"
) -> DataFrame:
    """Repeatable batches of image ids drawn with replacement, as the training loop samples."""
    candidates = _images(spark, root).where(F.col("height") > 0).select("image_id")
    drawn = sample_with_replacement(spark, candidates, ["image_id"], batch_size, n_batches, seed)
    return drawn.select("batch", "slot", "image_id")


def labelled_union(spark: SparkSession, root: str, dim: int = 100, seed: str = "42") -> DataFrame:
    """Real images (label 1) stacked with as many generated latent inputs (label 0)."""
    real = valid_images(_images(spark, root)).select(
        F.lit("real").alias("kind"), F.col("image_id").alias("item_id"), F.lit(1).alias("label")
    )
    n_real = real.count()
    generated = random_vectors(spark, n_real, dim=dim, seed=seed).select(
        F.lit("generated").alias("kind"), F.col("vector_id").alias("item_id"), F.lit(0).alias("label")
    )
    return real.unionByName(generated)


def _colour_pixels(spark: SparkSession, root: str) -> DataFrame:
    return to_pixels(decode_pixels(_images(spark, root)))


def center_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each colour pixel minus its image's mean red, green and blue.

    The means are summed over each image's own pixel array before it is
    exploded, so the centring needs no join and no shuffle.
    """
    colour = decode_pixels(_images(spark, root)).where(F.col("n_channels") == 3)
    n = F.col("height") * F.col("width")
    idx = F.sequence(F.lit(0), n - 1)

    def band_sum(offset: int):
        return F.aggregate(idx, F.lit(0).cast("long"), lambda acc, p: acc + F.col("pixels")[p * 3 + offset])

    with_means = colour.select(
        "image_id",
        "height",
        "width",
        "pixels",
        *[(band_sum(i) / n).alias(f"mean_{b}") for i, b in enumerate(BANDS)],
    )
    pixels = with_means.select(
        "image_id",
        "width",
        *[f"mean_{b}" for b in BANDS],
        F.inline(
            F.transform(
                idx,
                lambda p: F.struct(
                    p.alias("p"),
                    F.col("pixels")[p * 3].alias("r"),
                    F.col("pixels")[p * 3 + 1].alias("g"),
                    F.col("pixels")[p * 3 + 2].alias("b"),
                ),
            )
        ),
    )
    w = F.col("width")
    return pixels.select(
        "image_id",
        (F.col("p") / w).cast("int").alias("y"),
        (F.col("p") % w).cast("int").alias("x"),
        *[(F.col(b) - F.col(f"mean_{b}")).alias(f"{b}c") for b in BANDS],
    )


def band_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance of each band pair of every colour image (6 rows per image).

    The pixel table is aggregated per image with ``covar_samp``; an image's
    pixels come from one row, so the partial aggregate already reduces each
    image to one row before the shuffle.
    """
    return covariance(_colour_pixels(spark, root), BANDS, by=["image_id"]).select("image_id", "band_i", "band_j", "cov")


def pca_fit_images(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues, unit loadings and explained shares of each colour image's bands."""
    fit = pca_fit(_colour_pixels(spark, root), BANDS, by=["image_id"])
    return fit.select(
        "image_id",
        "component",
        "eigenvalue",
        F.col("loadings")[0].alias("lr"),
        F.col("loadings")[1].alias("lg"),
        F.col("loadings")[2].alias("lb"),
        "explained",
        "cumulative",
    )


def _band_scores(rgb: np.ndarray) -> dict:
    comp = kernels.band_components(rgb)
    out_w = int(rgb.shape[1])
    if comp["vectors"] is None:
        # A single pixel has no sample covariance, so its scores are NULL like its components.
        empty = [None] * comp["centred"].shape[0]
        return {"out_w": out_w, "s1": empty, "s2": empty, "s3": empty}
    scores = comp["centred"] @ comp["vectors"]
    return {"out_w": out_w, "s1": scores[:, 0].tolist(), "s2": scores[:, 1].tolist(), "s3": scores[:, 2].tolist()}


def pca_scores_images(spark: SparkSession, root: str) -> DataFrame:
    """Component scores of every centred pixel of every colour image.

    Centring, covariance, the eigen-solve and the projection all happen on the
    image's own row, so no pixel row is shuffled or joined.
    """
    colour = valid_images(_images(spark, root)).where(F.col("n_channels") == 3)
    grids = map_images(
        colour, _band_scores, "image_id long, out_w int, s1 array<double>, s2 array<double>, s3 array<double>"
    )
    zipped = grids.select("image_id", "out_w", F.posexplode(F.arrays_zip("s1", "s2", "s3")).alias("_k", "_s"))
    w = F.col("out_w")
    return zipped.select(
        "image_id",
        (F.col("_k") / w).cast("int").alias("y"),
        (F.col("_k") % w).cast("int").alias("x"),
        F.col("_s.s1").alias("s1"),
        F.col("_s.s2").alias("s2"),
        F.col("_s.s3").alias("s3"),
    )


VALID_IMAGES_SQL = """
SELECT * FROM images
WHERE data IS NOT NULL AND height > 0 AND width > 0 AND n_channels IN (1, 3)
  AND octet_length(data) = height * width * n_channels
"""


def _byte_sql(offset: str) -> str:
    return f"('0x' || substr(hx, 2 * ({offset}) + 1, 2))::INTEGER"


PIXEL_POSITIONS_SQL = f"""
SELECT image_id, height, width, n_channels, hex(data) AS hx, unnest(range(height * width)) AS k
FROM ({VALID_IMAGES_SQL})
"""

IMAGE_PIXELS_SQL = f"""
SELECT image_id, CAST(k // width AS INTEGER) AS y, CAST(k % width AS INTEGER) AS x,
       {_byte_sql('3 * k + 2')} AS r, {_byte_sql('3 * k + 1')} AS g, {_byte_sql('3 * k')} AS b
FROM ({PIXEL_POSITIONS_SQL}) WHERE n_channels = 3
"""

TO_GRAY_SQL = f"""
SELECT image_id, CAST(k // width AS INTEGER) AS y, CAST(k % width AS INTEGER) AS x,
       CAST(CASE WHEN n_channels = 1 THEN {_byte_sql('k')}
            ELSE (299 * {_byte_sql('3 * k + 2')} + 587 * {_byte_sql('3 * k + 1')} + 114 * {_byte_sql('3 * k')} + 500) // 1000
       END AS INTEGER) AS v
FROM ({PIXEL_POSITIONS_SQL})
"""

CENTER_BANDS_SQL = f"""
SELECT image_id, y, x, r - avg(r) OVER w AS rc, g - avg(g) OVER w AS gc, b - avg(b) OVER w AS bc
FROM ({IMAGE_PIXELS_SQL}) WINDOW w AS (PARTITION BY image_id)
"""

BAND_COVARIANCE_SQL = f"""
WITH p AS ({IMAGE_PIXELS_SQL}),
c AS (
  SELECT image_id, covar_samp(r, r) AS rr, covar_samp(r, g) AS rg, covar_samp(r, b) AS rb,
         covar_samp(g, g) AS gg, covar_samp(g, b) AS gb, covar_samp(b, b) AS bb
  FROM p GROUP BY image_id
)
SELECT image_id, 'r' AS band_i, 'r' AS band_j, rr AS cov FROM c
UNION ALL SELECT image_id, 'r', 'g', rg FROM c
UNION ALL SELECT image_id, 'r', 'b', rb FROM c
UNION ALL SELECT image_id, 'g', 'g', gg FROM c
UNION ALL SELECT image_id, 'g', 'b', gb FROM c
UNION ALL SELECT image_id, 'b', 'b', bb FROM c
"""

BOOTSTRAP_BATCHES_SQL = """
WITH c AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS i FROM images WHERE height > 0),
n AS (SELECT count(*) AS n FROM c),
s AS (SELECT t1.b, t2.s FROM range(100) t1(b), range(32) t2(s))
SELECT CAST(s.b AS INTEGER) AS batch, CAST(s.s AS INTEGER) AS slot, c.image_id
FROM s CROSS JOIN n
JOIN c ON c.i = CAST(floor(('0x' || substr(md5('42|' || s.b || '|' || s.s), 1, 8))::UBIGINT / 4294967296.0 * n.n) AS BIGINT)
"""

LABELLED_UNION_SQL = f"""
SELECT 'real' AS kind, image_id AS item_id, 1 AS label FROM ({VALID_IMAGES_SQL})
UNION ALL
SELECT 'generated', i, 0 FROM range((SELECT count(*) FROM ({VALID_IMAGES_SQL}))) t(i)
"""
