"""Cases in which rows were lost or wrongly accepted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeworks.operators.cleaning import classify_payloads
from lakeworks.operators.windows import row_index
from lakeworks.plans.income import company_revenue
from lakeworks.sources.files import land_snapshot


def test_text_after_a_json_value_is_not_json(spark):
    bodies = ['[{"symbol":"A"}] junk', '[{"a":1}][{"a":2}]', '[1],[2]', ' [{"symbol":"A"}] ', "[]", '{"a":1}', '"x"', "", None]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, http_status int, body string")
    got = [r.outcome for r in classify_payloads(df).orderBy("i").collect()]
    assert got == ["bad_json", "bad_json", "bad_json", "ok", "empty", "not_a_list", "not_a_list", "bad_json", "bad_json"]


def test_row_index_numbers_null_groups(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = {(r.g, r.v): r.row_idx for r in row_index(df, ["v"], partition_by=["g"]).collect()}
    assert got == {(None, 1): 0, (None, 2): 1, ("a", 3): 0}


def test_an_empty_snapshot_clears_its_day_only(spark, tmp_path):
    path = str(tmp_path / "zone")
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    land_snapshot(rows, path, "2024-01-01")
    land_snapshot(rows, path, "2024-01-02")
    land_snapshot(rows.limit(0), path, "2024-01-02")
    assert {str(r[0]) for r in spark.read.parquet(path).select("ingest_date").collect()} == {"2024-01-01"}


def test_too_large_revenue_is_null(spark):
    df = spark.createDataFrame([("A", 2020, 10.0**14), ("B", 2020, 2.0)], "company string, year int, revenue double")
    df = df.withColumn("revenue_raw", F.col("revenue").cast("decimal(18,2)"))
    assert {r.company: r.total_revenue is None for r in company_revenue(df).collect()} == {"A": True, "B": False}
