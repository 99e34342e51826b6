"""One small case per semantic choice, in both modes where there are two, and
laws of the derived statement on the real tables."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeworks.functions.scalar import date_in_year
from lakeworks.operators.aggregates import group_sum
from lakeworks.plans import income


def test_pnl_hand_case_with_given_rates(spark):
    clean = spark.createDataFrame(
        [("AAA", 2024, Decimal("10.00"), Decimal("0.25"), 1)],
        "company string, year int, revenue_raw decimal(18,2), net_income_raw decimal(18,2), row_id long",
    )
    row = income.pnl_columns(clean, rates={"cogs": 0.02, "expenses": 0.03, "interest": 0.001}).first()
    assert row.revenue == Decimal("1000000.00") and row.gross_profit == Decimal("980000.00")
    assert row.ebit == Decimal("950000.00") and row.ebt == Decimal("949000.00")
    assert row.tax == Decimal("142350.00") and row.net_profit == Decimal("806650.00")
    assert row.net_margin == Decimal("25.00") and row.gross_margin == Decimal("98.00")


def test_pnl_identities_on_the_tables(spark, sf001):
    st = income.build_income_statement(
        income.clean_income(spark.read.parquet(f"{sf001}/income_extract.parquet")),
        spark.read.parquet(f"{sf001}/companies.parquet"),
    )
    broken = st.where(
        (F.col("gross_profit") != F.col("revenue") - F.col("cogs"))
        | (F.col("ebit") != F.col("gross_profit") - F.col("expenses"))
        | (F.col("ebt") != F.col("revenue") - (F.col("cogs") + F.col("expenses") + F.col("interest")))
        | (F.col("net_profit") != F.col("ebit") - F.col("interest") - F.col("tax"))
        | (F.col("cogs") > F.col("revenue") * F.lit(0.03))
        | (F.year("statement_date") != F.col("year"))
    )
    assert broken.count() == 0
    assert st.count() == st.select("company", "year").distinct().count()


def test_large_amounts_do_not_overflow(spark):
    clean = spark.createDataFrame(
        [("BIG", 2024, Decimal("99999999.99"), Decimal("9999999.99"), 7)],
        "company string, year int, revenue_raw decimal(18,2), net_income_raw decimal(18,2), row_id long",
    )
    row = income.pnl_columns(clean).first()
    assert row.revenue == Decimal("9999999999000.00") and row.net_profit is not None


def test_every_day_of_the_year_can_be_drawn(spark):
    df = spark.createDataFrame([(2023, 0.0), (2023, 0.9999999), (2024, 0.9999999)], "y int, u double")
    days = [r.d for r in df.select(date_in_year("y", F.col("u")).alias("d")).collect()]
    assert [str(d) for d in days] == ["2023-01-01", "2023-12-31", "2024-12-31"]


def test_group_sum_drops_null_keys_and_sums_empty_groups_to_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 5), ("b", 2)], "k string, v long")
    assert {r.k: r.v for r in group_sum(df, ["k"], "v").collect()} == {"a": 0, "b": 2}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = income.revenue_growth(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = income.revenue_growth(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(one) == sorted(seven)
