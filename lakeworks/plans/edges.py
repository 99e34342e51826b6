"""Edge detection over the image collection, stage by stage and end to end.

Every stage works on each image's own row (grey conversion, 5 x 5 Gaussian
blur, Sobel gradients, non-maximum suppression, double threshold, linking), so
the collection is processed in parallel with no shuffle; each stage's query
explodes its final grid into a pixel table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import kernels
from lakeworks.operators.imaging import class_label, explode_grid, map_images, valid_images
from lakeworks.sources.tables import read_table


def _gray_images(spark: SparkSession, root: str) -> DataFrame:
    return valid_images(read_table(spark, root, "images"))


def _stages(g: np.ndarray, upto: str, nms: str = "directional", link: str = "connected", smooth: bool = True):
    blurred = kernels.correlate_valid(g, kernels.gaussian_weights()) if smooth else g.astype(float)
    if upto == "blur":
        return blurred
    magnitude, angle = kernels.sobel(blurred)
    if upto == "sobel":
        return magnitude, angle
    z = kernels.non_max_suppress(magnitude, angle, nms)
    if upto == "nms":
        return z
    t = kernels.double_threshold(z)
    if upto == "threshold":
        return t
    return kernels.hysteresis_connected(t)


def _grid(a: np.ndarray) -> dict:
    return {"out_w": int(a.shape[1]) if a.ndim == 2 and a.size else 1, "values": a.ravel().tolist()}


def _pixel_query(spark: SparkSession, root: str, upto: str, name: str, dtype: str, **modes) -> DataFrame:
    grids = map_images(
        _gray_images(spark, root),
        lambda g: _grid(_stages(g, upto, **modes)),
        f"image_id long, out_w int, values array<{dtype}>",
        decode="gray",
    )
    return explode_grid(grids, "values", "out_w", name)


def gaussian_blur(spark: SparkSession, root: str) -> DataFrame:
    """Every grey image smoothed by the 5 x 5, sigma 1 Gaussian without padding."""
    return _pixel_query(spark, root, "blur", "b", "double")


def sobel_gradients(spark: SparkSession, root: str) -> DataFrame:
    """Gradient magnitude (per-image maximum 255) and direction of every blurred image."""

    def grids(g: np.ndarray) -> dict:
        magnitude, angle = _stages(g, "sobel")
        return {
            "out_w": int(magnitude.shape[1]) if magnitude.size else 1,
            "magnitude": magnitude.ravel().tolist(),
            "angle": angle.ravel().tolist(),
        }

    out = map_images(
        _gray_images(spark, root),
        grids,
        "image_id long, out_w int, magnitude array<double>, angle array<double>",
        decode="gray",
    )
    zipped = out.select("image_id", "out_w", F.posexplode(F.arrays_zip("magnitude", "angle")).alias("_k", "_s"))
    w = F.col("out_w")
    return zipped.select(
        "image_id",
        (F.col("_k") / w).cast("int").alias("y"),
        (F.col("_k") % w).cast("int").alias("x"),
        F.col("_s.magnitude").alias("magnitude"),
        F.col("_s.angle").alias("angle"),
    )


def non_max_suppress(spark: SparkSession, root: str, mode: str = "directional") -> DataFrame:
    """Thinned edges: magnitudes kept only at local maxima across the edge direction."""
    return _pixel_query(spark, root, "nms", "z", "int", nms=mode)


def double_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Thinned pixels classified strong (255), weak (25) or none (0) per image."""
    return _pixel_query(spark, root, "threshold", "t", "int")


def hysteresis_connected(spark: SparkSession, root: str) -> DataFrame:
    """Weak pixels kept when 8-connected to a strong pixel through weak pixels."""
    return _pixel_query(spark, root, "link", "e", "int")


def detect_edges(
    spark: SparkSession, root: str, smooth: bool = True, nms: str = "directional"
) -> DataFrame:
    """The whole edge detector on every image: one edge map (0 or 255) per image."""

    def edge_map(g: np.ndarray) -> dict:
        e = kernels.detect_edges(g, smooth=smooth, nms=nms)
        return {
            "height": int(e.shape[0]),
            "width": int(e.shape[1]) if e.ndim == 2 else 0,
            "n_edges": int((e == kernels.STRONG).sum()),
            "edges": e.ravel().astype(int).tolist(),
        }

    images = _gray_images(spark, root)
    maps = map_images(
        images,
        edge_map,
        "image_id long, origin string, height int, width int, n_edges long, edges array<int>",
        keep=["image_id", "origin"],
        decode="gray",
    )
    return maps.select("image_id", class_label("origin").alias("label"), "height", "width", "n_edges", "edges")


def _gaussian_blur_sql() -> str:
    from lakeworks.plans.images import TO_GRAY_SQL

    return f"""
WITH g AS ({TO_GRAY_SQL}),
k AS (SELECT i, j, exp(-(i * i + j * j) / 2.0) / (2 * pi()) AS w FROM range(-2, 3) a(i), range(-2, 3) b(j))
SELECT image_id, y, x, b FROM (
  SELECT g.image_id, CAST(g.y - 2 - k.i AS INTEGER) AS y, CAST(g.x - 2 - k.j AS INTEGER) AS x,
         sum(g.v * k.w) AS b, count(*) AS taps
  FROM g CROSS JOIN k GROUP BY ALL
) WHERE taps = 25
"""


GAUSSIAN_BLUR_SQL = _gaussian_blur_sql()
