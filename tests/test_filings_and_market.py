"""Statement drops and histories, revenue forecasts, file exchange and published versions."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.aggregates import latest_per_key
from lakeworks.plans import classifier, filings, income
from lakeworks.plans.statements import parse_statements
from lakeworks.sources.files import export_csv, import_csv, publish, read_newest

STATEMENT_LISTS = [
    '[{"symbol": "aa ", "date": "2023-12-31", "revenue": 1, "segments": [], "filing": {}, "notes": "a;\\"b\\"\\n\\\\ é"}, 7, {"eps": "x"}]',
    '[{"symbol": "AA", "date": "2023-12-31", "revenue": 5}, {"symbol": "AA", "date": "2023-12-31", "revenue": 6}]',
]


@pytest.fixture
def vendor_tables(spark, tmp_path):
    """Companies and vendor answers made up for the tests: kept, failed, empty, absent, and one overtaken by an error."""
    root = str(tmp_path)
    tickers = [("AA",), ("BB",), ("CC",), ("DD",), ("EE",), ("AA",)]
    spark.createDataFrame(tickers, "ticker string").write.parquet(f"{root}/companies.parquet")
    answers = [
        (1, "AA", "2024-01-01 00:00:00", 200, STATEMENT_LISTS[1]),
        (2, "AA", "2024-01-02 00:00:00", 200, STATEMENT_LISTS[0]),
        (3, "BB", "2024-01-01 00:00:00", 200, STATEMENT_LISTS[1]),
        (4, "BB", "2024-01-01 00:00:00", 500, "down"),
        (5, "CC", "2024-01-01 00:00:00", 200, "[]"),
        (6, "EE", "2024-01-01 00:00:00", 200, STATEMENT_LISTS[1]),
        (7, "ee", "2024-01-02 00:00:00", 200, STATEMENT_LISTS[0]),
    ]
    rows = spark.createDataFrame(answers, "response_id long, symbol string, at string, http_status int, body string")
    rows = rows.select("*", F.to_timestamp("at").alias("requested_at"), F.to_date("at").alias("ingest_date")).drop("at")
    rows.write.parquet(f"{root}/api_responses.parquet")
    return root


def test_collected_statements_survive_the_json_drop(spark, vendor_tables, tmp_path):
    lake = str(tmp_path / "lake")
    got = filings.collect_statements(spark, vendor_tables, run_date="2024-02-01", lake=lake)
    assert sorted((r.ticker, r.response_id, r.element_pos) for r in got.collect()) == [("AA", 2, 0), ("AA", 2, 2), ("EE", 6, 0), ("EE", 6, 1)]
    first = got.where("ticker = 'AA' and element_pos = 0").first()
    assert (first.symbol, first.notes, first.segments, first.filing.asDict()) == ("aa ", 'a;"b"\n\\ é', [], {"filed": None, "accepted": None, "url": None})
    for path in glob.glob(f"{lake}/raw/vendor_drops/ingest_date=2024-02-01/*/*.txt"):
        with open(path, encoding="utf-8") as file:
            assert isinstance(json.load(file), list)
    missing = read_newest(spark, f"{lake}/quarantine/tickers_without_statements")
    assert {tuple(r) for r in missing.collect()} == {("BB", "http_error"), ("CC", "empty"), ("DD", "no_answer")}


def test_collected_statements_equal_the_latest_answers(spark, sf001, tmp_path):
    got = filings.collect_statements(spark, sf001, lake=str(tmp_path))
    asked = spark.read.parquet(f"{sf001}/api_responses.parquet").withColumnRenamed("symbol", "ticker")
    listed = asked.join(spark.read.parquet(f"{sf001}/companies.parquet").select("ticker"), "ticker", "left_semi")
    latest = latest_per_key(listed, ["ticker"], [F.col("requested_at"), F.col("response_id")], ["response_id", "http_status", "body"])
    expected = parse_statements(latest, keep=("ticker", "response_id"))
    assert got.columns == expected.columns and got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_history_starts_a_version_where_figures_change(spark, tmp_path):
    # Answers made up for the test; 9 returns after a change, and a month passes within a version.
    figures = [("2024-01-30", 9), ("2024-01-31", 9), ("2024-02-01", 9), ("2024-02-02", None), ("2024-03-01", None), ("2024-03-02", 9)]
    rows = [(i, "X", d, 200, json.dumps([{"symbol": "x", "date": "2023-12-31", "revenue": n}])) for i, (d, n) in enumerate(figures)]
    table = spark.createDataFrame(rows, "response_id long, symbol string, at string, http_status int, body string")
    table.select("*", F.to_timestamp("at").alias("requested_at"), F.to_date("at").alias("ingest_date")).write.parquet(f"{tmp_path}/api_responses.parquet")
    got = filings.statement_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r.version, r.revenue, str(r.valid_from)[:10], str(r.valid_to)[:10], r.n_responses) for r in got] == [
        (1, 9, "2024-01-30", "2024-02-02", 3),
        (2, None, "2024-02-02", "2024-03-02", 2),
        (3, 9, "2024-03-02", "None", 1),
    ]


ODD_TEXTS = [None, "", " ", "\\", "\\N", "\\\\N", "N", '"', '""', 'a;"b"', "a;b", "line\nbreak", "carriage\r\nreturn", "\rx", "  padded  ", "é日", "'", "#", ","]


def test_csv_exchange_changes_no_value(spark, tmp_path):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(ODD_TEXTS, reversed(ODD_TEXTS), strict=True))], "row_id long, a string, b string")
    export_csv(rows, f"{tmp_path}/csv")
    assert sorted(import_csv(spark, f"{tmp_path}/csv", "row_id long, a string, b string").collect()) == rows.collect()


def test_exchanged_extract_is_clean_in_both_formats(spark, odd, tmp_path):
    clean = income.clean_income(spark.read.parquet(f"{odd}/income_extract.parquet"))
    got = income.income_file_exchange(spark, odd, lake=str(tmp_path))
    for name in ("csv", "json"):
        rows = got.where(F.col("file_format") == name).drop("file_format")
        assert rows.count() == clean.count() and rows.exceptAll(clean).count() == 0


def test_versions_do_not_disturb_each_other(spark, tmp_path):
    path = os.path.join(tmp_path, "table")
    first = publish(spark.range(3), path)
    publish(spark.range(5), path)
    assert (first.count(), read_newest(spark, path).count()) == (3, 5)
    publish(spark.range(0), path)
    assert (first.count(), read_newest(spark, path).count()) == (3, 0)


def extract(spark, path: str, figures: list[tuple[str, int, str]]) -> str:
    rows = [(i, c, str(y), r, "1", "2025-01-01 00:00:00") for i, (c, y, r) in enumerate(figures)]
    spark.createDataFrame(rows, "row_id long, company string, year string, revenue string, net_income string, created_at string").write.parquet(f"{path}/income_extract.parquet")
    return path


def test_tuning_reports_every_setting_and_tests_the_best(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(classifier, "TREES", (3, 6))
    got = classifier.tune_sector_classifier(spark, sf001, lake=str(tmp_path)).toPandas()
    assert sorted(zip(got.n_trees, got.max_depth, strict=True)) == [(3, 5), (3, 10), (6, 5), (6, 10)]
    assert got.chosen.sum() == 1 and got.cv_accuracy[got.chosen].iloc[0] == got.cv_accuracy.max()
    assert got.test_accuracy[got.chosen].between(0, 1).all() and got.test_accuracy[~got.chosen].isna().all()
    assert os.path.isdir(f"{tmp_path}/models/tuned_sector_forest")


def test_models_of_other_tables_are_not_used(spark, sf001, odd, tmp_path):
    paths = [classifier.model_path(spark, classifier.classifier_dataset(spark, root), str(tmp_path)) for root in (sf001, odd, sf001)]
    assert paths[0] == paths[2] != paths[1]
