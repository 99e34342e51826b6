"""Sources and sinks: round trips through files, image folders, manifests and keyed fetches."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import numpy as np
from pyspark.sql import functions as F

from lakeworks.operators.cleaning import classify_payloads
from lakeworks.operators.imaging import decode_pixels, quarantined_images
from lakeworks.sources.fetch import fetch_records
from lakeworks.sources.files import list_files, read_csv, read_json, write_csv, write_json, write_parquet
from lakeworks.sources.images import read_images


def _png(path: str, rgb: np.ndarray) -> None:
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + row.astype(np.uint8).tobytes() for row in rgb)

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_image_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="imgs-")
    rng = np.random.default_rng(3)
    pictures = {}
    for label in ("coast", "forest"):
        os.makedirs(os.path.join(root, label))
        for i in range(2):
            rgb = rng.integers(0, 256, size=(5 + i, 7, 3))
            path = os.path.join(root, label, f"img_{i}.png")
            _png(path, rgb)
            pictures[(label, i)] = rgb
    with open(os.path.join(root, "forest", "broken.png"), "wb") as f:
        f.write(b"not an image")  # deliberately corrupt file made up for the test
    images = read_images(spark, root)
    assert images.count() == 5
    assert sorted(r.image_id for r in images.collect()) == list(range(5))
    assert quarantined_images(images).count() == 1
    decoded = {r.origin.split("/")[-2] + "/" + r.origin.split("/")[-1]: r for r in decode_pixels(images).collect()}
    for (label, i), rgb in pictures.items():
        row = decoded[f"{label}/img_{i}.png"]
        assert (row.height, row.width, row.n_channels) == rgb.shape[:2] + (3,)
        assert row.pixels == rgb.ravel().tolist()


def test_file_manifest_reads_metadata_only(spark):
    root = tempfile.mkdtemp(prefix="files-")
    for name, size in (("a.bin", 3), ("b.bin", 10)):
        with open(os.path.join(root, name), "wb") as f:
            f.write(b"x" * size)
    manifest = list_files(spark, root)
    assert manifest.columns == ["path", "length", "modificationTime"]
    assert sorted(r.length for r in manifest.collect()) == [3, 10]


def test_json_and_csv_round_trips(spark):
    df = spark.createDataFrame([(1, "a,b", 2.5), (2, None, None)], "id int, s string, v double")
    base = tempfile.mkdtemp(prefix="rt-")
    write_json(df, os.path.join(base, "j"))
    back = read_json(spark, os.path.join(base, "j"), schema="id int, s string, v double")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    write_csv(df, os.path.join(base, "c"))
    text = read_csv(spark, os.path.join(base, "c"))
    assert text.dtypes == [("id", "string"), ("s", "string"), ("v", "string")]
    typed = read_csv(spark, os.path.join(base, "c"), schema="id int, s string, v double")
    assert typed.exceptAll(df).count() == 0
    write_parquet(df, os.path.join(base, "p"))
    assert spark.read.parquet(os.path.join(base, "p")).exceptAll(df).count() == 0


def test_json_array_file_is_one_row_per_element(spark):
    base = tempfile.mkdtemp(prefix="arr-")
    with open(os.path.join(base, "drop.json"), "w") as f:
        f.write('[{"symbol": "AAA", "eps": 1.5}, {"symbol": "BBB", "eps": 2}]')
    rows = read_json(spark, base, schema="symbol string, eps double").orderBy("symbol").collect()
    assert [(r.symbol, r.eps) for r in rows] == [("AAA", 1.5), ("BBB", 2.0)]


def test_fetch_records_keeps_raw_responses(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    # Stand-in API: response bodies made up for the test, served from files.
    with open(os.path.join(folder, "AAA.json"), "w") as f:
        f.write('[{"symbol": "AAA"}]')
    with open(os.path.join(folder, "BBB.json"), "w") as f:
        f.write("[]")

    def fetch(key):
        path = os.path.join(folder, f"{key}.json")
        if not os.path.exists(path):
            return 404, '{"error": "unknown symbol"}'
        with open(path) as fh:
            return 200, fh.read()

    keys = spark.createDataFrame([("AAA",), ("BBB",), ("ZZZ",)], "key string")
    responses = fetch_records(keys, fetch)
    labelled = {r.key: r.outcome for r in classify_payloads(responses).collect()}
    assert labelled == {"AAA": "ok", "BBB": "empty", "ZZZ": "http_error"}
    assert responses.where(F.col("requested_at").isNull()).count() == 0
