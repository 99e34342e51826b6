"""Image kernels on hand-worked cases, and laws of the image jobs on the tables."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakeworks.operators.imaging import PART_BYTES, PART_IMAGES, few_images, map_images, to_images
from lakeworks.plans import edges, images


def test_pixel_round_trip_equals_decoded(spark, odd):
    decoded = images.decode_images(spark, odd).where("n_channels = 3").select("image_id", "pixels")
    rebuilt = images.pixels_to_images(spark, odd).select("image_id", "pixels")
    assert decoded.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(decoded).count() == 0


PIXELS = "image_id long, y int, x int, r int, g int, b int"


def test_reassembly_of_odd_pixel_tables(spark):
    pixels = [
        *((7, y, x, y, x, 255) for y in range(150) for x in range(100)),
        *[(1, 0, 1, 4, 5, 6), (1, 0, 0, 1, 2, 3)],
        *[(2, 0, 0, 9, 8, 7)] * 2,
        *[(None, 0, 0, 1, 1, 1), (None, 1, 0, 2, 2, 2)],
        # A pixel without a colour counts for the size only.
        *[(3, 4, 5, None, 1, 1), (4, 0, 0, 5, 6, 7), (4, 2, 0, 1, None, 1)],
    ]
    rebuilt = {r.image_id: (r.height, r.width, r.pixels) for r in to_images(spark.createDataFrame(pixels, PIXELS).repartition(5)).collect()}
    assert rebuilt.pop(7) == (150, 100, [v for y in range(150) for x in range(100) for v in (y, x, 255)])
    assert rebuilt == {
        1: (1, 2, [1, 2, 3, 4, 5, 6]),
        2: (1, 1, [9, 8, 7] * 2),
        None: (2, 1, [1, 1, 1, 2, 2, 2]),
        3: (5, 6, []),
        4: (3, 1, [5, 6, 7]),
    }
    assert to_images(spark.createDataFrame([], PIXELS)).count() == 0
    with pytest.raises(Exception, match="too large"):
        to_images(spark.createDataFrame([(1, 1 << 19, 0, 1, 1, 1)], PIXELS)).collect()


def test_reassembly_sorts_no_single_pixels(spark, odd):
    plan = images.pixels_to_images(spark, odd)._jdf.queryExecution().executedPlan().toString()
    below_shuffle = plan.split("Exchange", 1)[1]
    assert "MapInArrow gather" in below_shuffle and "Sort" not in below_shuffle and "Aggregate" not in plan


def test_decode_reorders_bgr_and_quarantines(spark, odd):
    raw = spark.read.parquet(f"{odd}/images.parquet")
    decoded = images.decode_images(spark, odd)
    bad = raw.where("height <= 0 OR width <= 0 OR length(data) <> height * width * n_channels")
    assert decoded.count() == raw.count() - bad.count()
    row = raw.where("n_channels = 3 AND height > 0").orderBy("image_id").first()
    px = decoded.where(F.col("image_id") == row.image_id).first().pixels
    assert px[:3] == [row.data[2], row.data[1], row.data[0]]


def test_center_bands_sum_to_zero(spark, odd):
    sums = images.center_bands(spark, odd).groupBy("image_id").agg(
        F.sum("rc").alias("r"), F.sum("gc").alias("g"), F.sum("bc").alias("b")
    )
    for row in sums.collect():
        assert abs(row.r) < 1e-6 and abs(row.g) < 1e-6 and abs(row.b) < 1e-6


def test_pca_scores_laws(spark, odd):
    fit = images.pca_fit_images(spark, odd).toPandas()
    scores = images.pca_scores_images(spark, odd).toPandas()
    for image_id, grp in scores.groupby("image_id"):
        values = fit[fit.image_id == image_id].sort_values("component")["eigenvalue"].to_numpy()
        if len(grp) < 2 or np.any(np.isnan(values)) or np.min(np.abs(np.diff(values))) < 1e-6:
            continue
        s = grp[["s1", "s2", "s3"]].to_numpy()
        assert np.allclose(s.mean(axis=0), 0, atol=1e-6)
        cov = np.cov(s.T)
        assert np.allclose(np.diag(cov), values, rtol=1e-6, atol=1e-6)
        assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-6 * max(1.0, values[0]))


def test_edge_stages_are_consistent(spark, odd):
    t = edges.double_threshold(spark, odd)
    e = edges.hysteresis_connected(spark, odd)
    assert t.count() == e.count()
    assert set(r.t for r in t.select("t").distinct().collect()) <= {0, 25, 255}
    maps = edges.detect_edges(spark, odd)
    per_image = e.groupBy("image_id").agg(F.sum((F.col("e") == 255).cast("long")).alias("n"))
    mismatch = maps.join(per_image, "image_id", "left").where("coalesce(n, 0) <> n_edges")
    assert mismatch.count() == 0


def test_images_are_handled_a_few_at_a_time():
    small, large = [b"x" * 10] * 100, [b"y" * (PART_BYTES // 2)] * 5
    batches = [pa.record_batch({"data": pa.array(x, pa.binary())}) for x in (small, [], large)]
    parts = [part.column(0).to_pylist() for part in few_images(iter(batches))]
    assert [x for part in parts for x in part] == small + large
    assert all(len(part) <= PART_IMAGES and sum(map(len, part)) <= 1.5 * PART_BYTES for part in parts)


def test_image_set_is_read_in_small_groups(spark, data_dir, tmp_path):
    count = images.prepare_image_set(spark, f"{data_dir}/sf0.1", size=8, lake=str(tmp_path)).count()
    files = [pq.ParquetFile(x).metadata for x in glob.glob(f"{tmp_path}/production/image_set/*/*.parquet")]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == count and max(groups) <= PART_IMAGES


def test_mapped_arrays_keep_their_values(spark, odd):
    table = images.valid_images(spark.read.parquet(f"{odd}/images.parquet"))
    halves = map_images(table, lambda rgb: {"values": (rgb / 2).astype(np.float32).ravel()}, "image_id long, values array<float>")
    expected = images.decode_images(spark, odd).select("image_id", F.transform("pixels", lambda v: (v / 2).cast("float")).alias("values"))
    assert halves.exceptAll(expected).count() == 0 and halves.count() == expected.count()
