"""Statement parsing on crafted bodies, zone landing idempotence and the daily run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import income, statements
from lakeworks.plans.statements import flatten_statements, parse_statements


def _responses(spark, bodies):
    rows = [
        (i, "SYM", dt.datetime(2024, 7, 1, 12, i), dt.date(2024, 7, 1), status, body)
        for i, (status, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "response_id long, symbol string, requested_at timestamp, ingest_date date, http_status int, body string"
    )


def test_parse_statements_reads_fields_by_declared_type(spark):
    # Response bodies below are made up for the test.
    body = (
        '[{"symbol": "abc ", "date": "2023-12-31", "Year": "2023", "period": "FY", "revenue": 10, '
        '"netIncome": "7", "eps": 1.5, "currency": "USD", "filing": {"filed": "2024-01-02", "url": 3}, '
        '"segments": [{"name": "A", "revenue": 4}, {"name": 5, "revenue": 6}, 7], "extra": true}, '
        '42, {"symbol": "XYZ", "segments": []}]'
    )
    parsed = parse_statements(_responses(spark, [(200, body), (404, body), (200, body[:-1])])).orderBy("element_pos")
    rows = parsed.collect()
    assert [r.element_pos for r in rows] == [0, 2]
    first = rows[0]
    assert first.symbol == "abc " and first.year == "2023" and first.revenue == 10
    assert first.net_income is None and first.eps == 1.5
    assert first.filing.filed == "2024-01-02" and first.filing.url is None and first.filing.accepted is None
    assert [(s.name, s.revenue) if s else None for s in first.segments] == [("A", 4), (None, 6), None]
    assert rows[1].segments == [] and rows[1].filing is None and rows[1].notes is None


def test_flatten_rows_equal_segment_count(spark, sf001):
    flat = flatten_statements(spark, sf001)
    clean = statements.clean_statement_rows(parse_statements(spark.read.parquet(f"{sf001}/api_responses.parquet")))
    expected = clean.select(F.coalesce(F.size("segments"), F.lit(0)).alias("n")).where("n > 0").agg(F.sum("n")).first()[0]
    assert flat.count() == expected
    assert not any(t.startswith(("struct", "array")) for _, t in flat.dtypes)


def test_statement_landing_replaces_only_its_day(spark, sf001):
    lake_dir = tempfile.mkdtemp(prefix="lake-")
    all_days = statements.land_statement_drops(spark, sf001, lake=lake_dir).count()
    day = spark.read.parquet(f"{sf001}/api_responses.parquet").agg(F.min("ingest_date")).first()[0]
    one_day = statements.land_statement_drops(spark, sf001, run_date=day, lake=lake_dir).count()
    again = statements.land_statement_drops(spark, sf001, run_date=day, lake=lake_dir).count()
    assert one_day == again
    landed = spark.read.parquet(os.path.join(lake_dir, "raw", "statements"))
    assert landed.count() == all_days


def test_income_snapshot_rerun_is_idempotent(spark, sf001):
    lake_dir = tempfile.mkdtemp(prefix="lake-")
    first = income.land_income_snapshot(spark, sf001, run_date="2025-01-01", lake=lake_dir).count()
    income.land_income_snapshot(spark, sf001, run_date="2025-01-02", lake=lake_dir)
    again = income.land_income_snapshot(spark, sf001, run_date="2025-01-01", lake=lake_dir).count()
    raw = spark.read.parquet(os.path.join(lake_dir, "raw", "income_extract"))
    assert first == again == raw.where("ingest_date = '2025-01-01'").count()
    assert raw.count() == 2 * first


def _duck_statements(root: str, select: str) -> "object":
    from conftest import duck_for

    from lakeworks.plans.statements import CURRENT_STATEMENTS_SQL

    return duck_for(root).execute(f"WITH {CURRENT_STATEMENTS_SQL} {select}").df()


def test_landed_statements_match_duckdb_json_reading(spark, sf001, odd):
    from conftest import assert_same_rows

    for root in (sf001, odd):
        landed = statements.land_statement_drops(spark, root, lake=tempfile.mkdtemp()).select(
            "response_id", "element_pos", "symbol", "date", "year", "period", "revenue", "net_income", "eps",
            "currency", F.col("filing.url").alias("filing_url"), F.size("segments").alias("n_segments"),
        )
        expected = _duck_statements(
            root,
            "SELECT response_id, element_pos, symbol, date, year, period, revenue, net_income, eps, currency, "
            "CASE WHEN json_type(filing, '$.url') = 'VARCHAR' THEN filing ->> '$.url' END AS filing_url, "
            "CAST(json_array_length(segments) AS INTEGER) AS n_segments FROM l",
        )
        assert_same_rows(landed, expected)


def test_clean_statements_match_duckdb(spark, sf001, odd):
    from conftest import assert_same_rows

    for root in (sf001, odd):
        clean = statements.clean_statements(spark, root, lake=tempfile.mkdtemp()).select(
            "symbol", "fiscal_date", "calendar_year", "revenue", "eps", "requested_at", "response_id"
        )
        expected = _duck_statements(
            root, "SELECT symbol, fiscal_date, calendar_year, revenue, eps, requested_at, response_id FROM cur"
        )
        assert_same_rows(clean, expected)
