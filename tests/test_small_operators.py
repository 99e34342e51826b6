"""Small operators: projections, renames, sorts, heads, unions, rescaling and money helpers."""

from __future__ import annotations

from decimal import Decimal

from lakeworks.functions.scalar import scale_money, truncate
from lakeworks.operators.aggregates import distinct_values, group_mean, shape, total, value_counts
from lakeworks.operators.cleaning import drop_column_range, drop_columns, lookup, rename_columns, select_columns
from lakeworks.operators.imaging import to_rgb
from lakeworks.operators.sets import labelled_union, union_all
from lakeworks.operators.windows import scale_by_group_max


def test_projections_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    assert select_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert drop_columns(df, ["b", "missing"]).columns == ["a", "c", "d", "e"]
    assert drop_column_range(df, 1, 4).columns == ["a", "e"]
    assert rename_columns(df, {"a": "x", "nope": "y"}).columns == ["x", "b", "c", "d", "e"]
    assert lookup(df, a=1, b=2).count() == 1 and lookup(df, a=1, b=3).count() == 0


def test_totals_means_counts_and_shape(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", None), (None, 5.0)], "k string, v double")
    assert total(df, "v").first()[0] == 9.0
    assert total(df.limit(0), "v").first()[0] == 0
    assert {r.k: r.v for r in group_mean(df, ["k"], "v").collect()} == {"x": 2.0, "y": None}
    assert {r.k: r.n_rows for r in value_counts(df, "k").collect()} == {"x": 2, "y": 1}
    assert distinct_values(df, "k").count() == 3
    row = shape(df, name="t").first()
    assert (row.table_name, row.n_rows, row.n_columns) == ("t", 4, 2)


def test_unions_keep_duplicates_and_label_origin(spark):
    a = spark.createDataFrame([(1,), (1,)], "id int")
    b = spark.createDataFrame([(2, "x")], "id int, extra string")
    both = union_all([a, b])
    assert both.count() == 3 and both.columns == ["id", "extra"]
    labelled = labelled_union({1: a, 0: b.select("id")})
    assert {(r.id, r.label) for r in labelled.collect()} == {(1, 1), (2, 0)}


def test_scale_by_group_max(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 0.0)], "g int, v double")
    out = {(r.g, r.v) for r in scale_by_group_max(df, ["g"], "v").collect()}
    assert out == {(1, 127.5), (1, 255.0), (2, 0.0)}


def test_money_scaling_and_truncation(spark):
    df = spark.createDataFrame([(Decimal("12.34"), -2.7)], "m decimal(18,2), d double")
    row = df.select(scale_money("m", 100000).alias("s"), truncate("d").alias("t")).first()
    assert row.s == Decimal("1234000.00") and row.t == -2


def test_to_rgb_swaps_colour_channels_only(spark):
    df = spark.createDataFrame([(3, [1, 2, 3, 4, 5, 6]), (1, [7, 8])], "n_channels int, pixels array<int>")
    rows = [r.pixels for r in to_rgb(df).collect()]
    assert rows == [[3, 2, 1, 6, 5, 4], [7, 8]]
