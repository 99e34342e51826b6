"""Hand-worked cases and laws of the column functions and generic operators.
All rows here are small inputs built by the tests, including NULLs, repeats
and gaps."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeworks.functions.scalar import (
    days_in_year,
    digits_to_int,
    keyed_uniform,
    parse_date,
    ratio,
    round_half_even,
    to_money,
)
from lakeworks.operators.aggregates import latest_per_key, null_profile
from lakeworks.operators.cleaning import classify_payloads, filter_in, impute_mean
from lakeworks.operators.flatten import flatten
from lakeworks.operators.joins import attach_years
from lakeworks.operators.windows import row_index, share_of_total, yoy_change


def test_keyed_uniform_matches_duckdb_integer(spark):
    got = spark.range(5).select(keyed_uniform("42", "cogs", F.col("id")).alias("u")).collect()
    con = duckdb.connect()
    for row_id, row in enumerate(got):
        expected = con.execute(
            f"SELECT ('0x' || substr(md5('42|cogs|{row_id}'), 1, 8))::UBIGINT / 4294967296.0"
        ).fetchone()[0]
        assert row.u == pytest.approx(expected, abs=0)
        assert 0.0 <= row.u < 1.0


def test_days_in_year_leap_rule(spark):
    rows = spark.createDataFrame([(1900,), (2000,), (2023,), (2024,)], "y int").select(days_in_year("y").alias("d"))
    assert [r.d for r in rows.collect()] == [365, 366, 365, 366]


def test_round_half_even_follows_numpy(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.25,)], "v double")
    out = df.select(round_half_even("v", 2).alias("a"), round_half_even("v", 0).alias("b"), round_half_even("v", 1).alias("c"))
    rows = out.collect()
    assert rows[0].a == 1.01
    assert rows[1].b == 2.0
    assert rows[2].c == 0.2


def test_ratio_percent_rounding_modes(spark):
    df = spark.createDataFrame([(1, 3), (1, 0)], "a int, b int").select(
        F.col("a").cast("decimal(18,2)").alias("a"), F.col("b").cast("decimal(18,2)").alias("b")
    )
    rows = df.select(ratio("a", "b", percent=True).alias("after"), ratio("a", "b", percent=True, round_ratio_first=True).alias("first")).collect()
    assert str(rows[0].after) == "33.33"
    assert str(rows[0].first) == "33.00"
    assert rows[1].after is None


def test_text_parsers(spark):
    df = spark.createDataFrame(
        [("2021", "1,234.50", "2024-03-31"), ("20x1", "n/a", "03/31/2024"), (None, None, ""), (" 2021", "12", "2024-3-31")],
        "y string, m string, d string",
    )
    rows = df.select(digits_to_int("y").alias("y"), to_money("m").alias("m"), parse_date("d").alias("d")).collect()
    assert rows[0].y == 2021 and str(rows[0].m) == "1234.50" and str(rows[0].d) == "2024-03-31"
    assert rows[1].y is None and rows[1].m is None and rows[1].d is None
    assert rows[2].y is None and rows[2].m is None and rows[2].d is None
    assert rows[3].y is None and rows[3].d is None


def test_yoy_change_both_alignments(spark):
    df = spark.createDataFrame([("A", 2020, 100.0), ("A", 2021, 110.0), ("A", 2022, 99.0)], "c string, y int, v double")
    cur = {r.y: r.p for r in yoy_change(df, "c", "y", "v", align="current", name="p").collect()}
    prev = {r.y: r.p for r in yoy_change(df, "c", "y", "v", align="previous", name="p").collect()}
    assert cur[2020] is None and cur[2021] == pytest.approx(10.0) and cur[2022] == pytest.approx(-10.0)
    assert prev[2020] == pytest.approx(10.0) and prev[2021] == pytest.approx(-10.0) and prev[2022] == 0.0


def test_yoy_change_gap_and_zero_base(spark):
    df = spark.createDataFrame(
        [("A", 2020, 100.0), ("A", 2022, 120.0), ("B", 2020, 0.0), ("B", 2021, 5.0)], "c string, y int, v double"
    )
    cur = {(r.c, r.y): r.p for r in yoy_change(df, "c", "y", "v", name="p").collect()}
    assert cur[("A", 2022)] is None
    assert cur[("B", 2021)] is None


def test_attach_years_full_outer(spark):
    prices = spark.createDataFrame([(1, "A"), (2, "A"), (3, "C")], "quote_id int, company string")
    years = spark.createDataFrame([("A", 2020), ("A", 2021), ("A", 2021), ("B", 2022)], "company string, year int")
    rows = {(r.quote_id, r.company, r.year) for r in attach_years(prices, years, ["company"]).collect()}
    assert rows == {(1, "A", 2020), (1, "A", 2021), (2, "A", 2020), (2, "A", 2021), (3, "C", None), (None, "B", 2022)}


def test_impute_mean_rounds_before_dropping(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (None,), (float("nan"),)], "v double")
    rows = [r.v for r in impute_mean(df, "v", 1).collect()]
    assert rows == [1.0, 1.5, 1.2, 1.2]


def test_flatten_multiplies_sibling_arrays_and_drops_empty(spark):
    df = spark.createDataFrame(
        [(1, [1, 2], ["a", "b", "c"], (7, "x")), (2, [], ["a"], (8, "y")), (3, None, ["a"], None)],
        "id int, xs array<int>, ys array<string>, s struct<p:int,q:string>",
    )
    flat = flatten(df)
    assert flat.columns == ["id", "xs", "ys", "s_p", "s_q"]
    assert flat.where("id = 1").count() == 6
    assert flat.where("id <> 1").count() == 0
    kept = flatten(df, keep_empty=True)
    assert kept.where("id = 2").count() == 1 and kept.where("id = 3").count() == 1


def test_flatten_name_collision_raises(spark):
    df = spark.createDataFrame([((1,), 2)], "s struct<p:int>, s_p int")
    with pytest.raises(ValueError):
        flatten(df)


def test_row_index_is_dense_and_partition_independent(spark):
    base = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    one = row_index(base.repartition(1), ["k"]).select("k", "row_idx")
    many = row_index(base.repartition(13), ["k"], num_partitions=7).select("k", "row_idx")
    assert sorted(r.row_idx for r in one.collect()) == list(range(1000))
    assert {(r.k, r.row_idx) for r in one.collect()} == {(r.k, r.row_idx) for r in many.collect()}
    assert all(r.k == r.row_idx for r in one.collect())
    grouped = row_index(base, ["k"], partition_by=["g"], num_partitions=5).collect()
    for g in range(3):
        idx = sorted(r.row_idx for r in grouped if r.g == g)
        assert idx == list(range(len(idx)))


def test_share_of_total_grouped_and_ungrouped(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), ("b", 1, 0.0)], "g string, k int, v double")
    ungrouped = {r.k: r.share for r in share_of_total(df.where("g = 'a'"), "v").collect()}
    assert ungrouped == {1: 0.25, 2: 0.75}
    grouped = {(r.g, r.k): r.share for r in share_of_total(df, "v", within=["g"]).collect()}
    assert grouped[("b", 1)] is None


def test_latest_per_key_picks_largest_order(spark):
    df = spark.createDataFrame(
        [("A", 1, "2020-01-01", 5.0), ("A", 2, "2021-01-01", 6.0), ("A", 3, "2021-01-01", 7.0), ("B", 4, None, 1.0)],
        "k string, id int, ts string, v double",
    )
    out = {r.k: (r.id, r.v) for r in latest_per_key(df, ["k"], [F.col("ts"), F.col("id")], ["id", "v"]).collect()}
    assert out == {"A": (3, 7.0), "B": (4, 1.0)}


def test_filter_in_repeats_do_not_duplicate(spark):
    df = spark.createDataFrame([("x",), ("y",), ("z",)], "c string")
    assert filter_in(df, "c", ["x", "x", "y"]).count() == 2
    keys = spark.createDataFrame([("x",), ("x",)], "k string")
    assert filter_in(df, "c", keys).count() == 1


def test_null_profile_counts_nan_only_when_asked(spark):
    df = spark.createDataFrame([(None, float("nan")), ("a", 1.0)], "s string, d double")
    plain = {r.column_name: r.n_null for r in null_profile(df).collect()}
    nan = {r.column_name: r.n_null for r in null_profile(df, nan_as_missing=True).collect()}
    assert plain == {"s": 1, "d": 0} and nan == {"s": 1, "d": 1}


def test_classify_payloads_outcomes(spark):
    # Response bodies below are made up for the test.
    rows = [
        (1, 500, '{"error": "down"}'),
        (2, 200, None),
        (3, 200, "   "),
        (4, 200, '[{"a": 1}, {"a": 2}'),
        (5, 200, '{"Error Message": "limit"}'),
        (6, 200, "[]"),
        (7, 200, ' [{"a": 1}, {"b": 2}] '),
        (8, 200, "<html>busy</html>"),
    ]
    df = spark.createDataFrame(rows, "id int, http_status int, body string")
    out = {r.id: (r.outcome, r.n_statements) for r in classify_payloads(df).collect()}
    assert out == {
        1: ("http_error", None),
        2: ("bad_json", None),
        3: ("bad_json", None),
        4: ("bad_json", None),
        5: ("not_a_list", None),
        6: ("empty", 0),
        7: ("ok", 2),
        8: ("bad_json", None),
    }
