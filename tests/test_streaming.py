"""Exactly-once landing of daily drops: restarts and empty runs neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeworks.plans import statements
from lakeworks.plans.statements import parse_statements
from lakeworks.streaming import bars
from lakeworks.streaming.ingest import ingest_quotes, ingest_statements


def _responses(spark, day: dt.date, first_id: int, n: int):
    # Response bodies below are made up for the test.
    rows = [
        (
            first_id + i,
            f"S{i}",
            dt.datetime.combine(day, dt.time(9, i)),
            day,
            200 if i % 3 else 500,
            f'[{{"symbol": "S{i}", "date": "2023-12-31", "revenue": {i}}}, {{"symbol": "S{i}", "date": "2022-12-31"}}]',
        )
        for i in range(n)
    ]
    return spark.createDataFrame(
        rows, "response_id long, symbol string, requested_at timestamp, ingest_date date, http_status int, body string"
    )


def test_statement_drops_land_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, sink = os.path.join(base, "landing"), os.path.join(base, "sink")
    day1 = _responses(spark, dt.date(2024, 7, 1), 0, 6)
    day2 = _responses(spark, dt.date(2024, 7, 2), 100, 4)
    day1.write.mode("append").parquet(landing)
    first = ingest_statements(spark, landing, sink).count()
    day2.write.mode("append").parquet(landing)
    second = ingest_statements(spark, landing, sink).count()
    third = ingest_statements(spark, landing, sink).count()
    expected = parse_statements(day1.unionByName(day2))
    assert first == parse_statements(day1).count()
    assert second == third == expected.count()
    landed = spark.read.parquet(sink)
    assert landed.select("response_id", "element_pos").distinct().count() == landed.count()
    assert {r.ingest_date for r in landed.select("ingest_date").distinct().collect()} == {dt.date(2024, 7, 1), dt.date(2024, 7, 2)}


def test_late_quotes_are_kept_in_their_landing_day(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, sink = os.path.join(base, "landing"), os.path.join(base, "sink")
    rows = [
        (1, "AAA", dt.datetime(2024, 1, 2, 14), 1.0, 1.1, 10, 2024, dt.datetime(2024, 1, 2, 15)),
        (2, "AAA", dt.datetime(2023, 12, 1, 14), 1.0, 1.1, 10, None, dt.datetime(2024, 1, 2, 16)),
        (3, "aaa", dt.datetime(2024, 1, 3, 14), None, 1.2, None, 2024, dt.datetime(2024, 1, 3, 15)),
    ]
    schema = (
        "quote_id long, company string, quote_ts timestamp, open double, close double, volume long, "
        "year int, ingested_at timestamp"
    )
    spark.createDataFrame(rows[:2], schema).write.mode("append").parquet(landing)
    ingest_quotes(spark, landing, sink)
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(landing)
    ingest_quotes(spark, landing, sink)
    out = {r.quote_id: r.ingest_date for r in ingest_quotes(spark, landing, sink).collect()}
    assert out == {1: dt.date(2024, 1, 2), 2: dt.date(2024, 1, 2), 3: dt.date(2024, 1, 3)}
    assert spark.read.parquet(sink).where(F.col("company") == "aaa").count() == 1


def _quotes(spark, rows: list[tuple]):
    """Price bars made up for the test: id, company, bar time, open, close and volume."""
    table = spark.createDataFrame(rows, "quote_id long, company string, at string, open double, close double, volume long")
    time = F.to_timestamp("at")
    return table.select("quote_id", "company", time.alias("quote_ts"), "open", "close", "volume", F.year(time).alias("year"), time.alias("ingested_at"))


def test_daily_bars_take_late_quotes_and_survive_a_stop(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="bars-")
    landing, table = os.path.join(base, "landing"), os.path.join(base, "table")
    run = lambda: {(r.company, str(r.day)): tuple(r)[2:] for r in bars.maintain_daily_bars(spark, landing, table).collect()}
    nan = float("nan")
    _quotes(spark, [(1, "a", "2024-01-31 10:00:00", 5.0, 6.0, 1), (2, "A ", "2024-02-01 10:00:00", None, nan, None)]).write.parquet(landing)
    assert run() == {("A", "2024-01-31"): (5.0, 6.0, 5.0, 6.0, 1, 1), ("A", "2024-02-01"): (None, None, None, pytest.approx(nan, nan_ok=True), 0, 1)}

    late = [(3, "A", "2024-01-31 09:00:00", 4.0, 9.0, 2), (4, "A", "2024-01-31 10:00:00", 5.0, 6.0, 1), (5, "B", "2024-02-01 10:00:00", 1.0, 2.0, 3)]
    _quotes(spark, late).write.mode("append").parquet(landing)
    with monkeypatch.context() as stopped:
        stopped.setattr(bars, "roll_up_days", lambda rows: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    assert str(sorted(run().items())) == str(sorted(run().items()))
    assert run()["A", "2024-01-31"] == (4.0, 9.0, 4.0, 6.0, 3, 2)
    assert run()["B", "2024-02-01"] == (1.0, 2.0, 1.0, 2.0, 3, 1)


def test_a_large_day_is_landed_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(statements, "RESPONSES_PER_FILE", 10)
    path = os.path.join(tempfile.mkdtemp(prefix="landed-"), "statements")
    day = dt.date(2024, 7, 1)
    statements.land_statements(spark, _responses(spark, day, 0, 60), path)
    assert len([f for f in os.listdir(os.path.join(path, f"ingest_date={day}")) if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(path).count() == 80
