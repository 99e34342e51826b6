"""Split quotas, metrics, principal components and the classifier jobs."""

from __future__ import annotations

import pathlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.operators.ml import classification_report, confusion_matrix, score_summary, stratified_split
from lakeworks.operators.pca import covariance, pca_fit, pca_fit_rows, pca_project
from lakeworks.plans import classifier


def test_stratified_split_quotas(spark):
    rows = [(c, i) for c, n in ((0, 50), (1, 30), (2, 20)) for i in range(n)]
    df = spark.createDataFrame(rows, "label int, k int")
    out = stratified_split(df, "label", ["k"], test=0.2)
    sizes = {r.label: r.n for r in out.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sizes == {0: 10, 1: 6, 2: 4}
    assert out.count() == 100


def test_stratified_split_largest_remainder(spark):
    rows = [(c, i) for c, n in ((0, 7), (1, 6), (2, 2)) for i in range(n)]
    out = stratified_split(spark.createDataFrame(rows, "label int, k int"), "label", ["k"], test=0.2)
    sizes = {r.label: r.n for r in out.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    # Remainders 0.4, 0.2 and 0.4: the one spare place goes to the smaller of the tied labels.
    assert sum(sizes.values()) == 3
    assert sizes == {0: 2, 1: 1}


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 1)], "label int, prediction int")
    summary = score_summary(df, "label", "prediction", [0, 1, 2]).first()
    assert summary.accuracy == pytest.approx(0.6)
    assert summary.weighted_precision == pytest.approx(0.6)
    report = {r["class"]: r for r in classification_report(df, "label", "prediction", [0, 1, 2]).collect()}
    assert [report[c].precision for c in "012"] == pytest.approx([1.0, 0.5, 0.0])
    assert [report[c].recall for c in "012"] == pytest.approx([0.5, 1.0, 0.0])
    assert report["2"].f1 == 0.0
    assert report["macro avg"].support == 5
    cm = confusion_matrix(df, "label", "prediction", [0, 1, 2])
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == 5


def test_score_summary_empty_is_null(spark):
    empty = spark.createDataFrame([], "label int, prediction int")
    row = score_summary(empty, "label", "prediction", [0, 1]).first()
    assert row.accuracy is None and row.weighted_precision is None


def test_pca_hand_case(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 2.0, 2.0), (2.0, 4.0, 4.0)], "a double, b double, c double")
    fit = pca_fit(df, ["a", "b", "c"]).orderBy("component").collect()
    assert [r.eigenvalue for r in fit] == pytest.approx([9.0, 0.0, 0.0], abs=1e-9)
    assert fit[0].loadings == pytest.approx([1 / 3, 2 / 3, 2 / 3])
    assert fit[0].explained == pytest.approx(1.0) and fit[2].cumulative == pytest.approx(1.0)
    scores = sorted(r.s1 for r in pca_project(df, pca_fit(df, ["a", "b", "c"]), ["a", "b", "c"]).collect())
    assert scores == pytest.approx([-3.0, 0.0, 3.0])


def test_grouped_covariance_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(40, 3))
    rows = [(i % 2, *map(float, v)) for i, v in enumerate(data)]
    df = spark.createDataFrame(rows, "g int, r double, g2 double, b double")
    cov = {(r.g, r.band_i, r.band_j): r.cov for r in covariance(df, ["r", "g2", "b"], by=["g"]).collect()}
    for grp in (0, 1):
        expected = np.cov(data[grp::2].T)
        assert cov[(grp, "r", "g2")] == pytest.approx(expected[0, 1])
        assert cov[(grp, "b", "b")] == pytest.approx(expected[2, 2])


def test_classifier_jobs(spark, sf001):
    split = classifier.holdout_split(spark, sf001)
    n = split.count()
    test_rows = split.where("split = 'test'").count()
    assert test_rows == -(-n // 5)
    assert split.select("company", "year").distinct().count() == n
    preds = classifier.sector_classifier(spark, sf001).toPandas()
    assert len(preds) == test_rows
    majority = preds["label"].value_counts().max() / len(preds)
    assert (preds["label"] == preds["prediction"]).mean() >= majority
    trip = classifier.model_roundtrip(spark, sf001).toPandas()
    assert (trip["prediction_before"] == trip["prediction_after"]).all()
    scored = classifier.batch_predict(spark, sf001).toPandas()
    assert len(scored) == n and scored["probability"].between(0, 1).all()
    assert scored["prediction"].between(0, 4).all()


def test_pca_fit_financials_is_orthonormal(spark, sf001):
    fit = classifier.pca_fit_financials(spark, sf001).orderBy("component").toPandas()
    assert len(fit) == 13
    vecs = np.array(fit["loadings"].tolist())
    assert np.allclose(vecs @ vecs.T, np.eye(13), atol=1e-6)
    assert list(fit["eigenvalue"]) == sorted(fit["eigenvalue"], reverse=True)
    assert fit["cumulative"].iloc[-1] == pytest.approx(1.0)


def test_pca_fit_financials_equals_svd_of_centred_rows(spark, sf001):
    rows = classifier.classifier_dataset(spark, sf001).select(*classifier.FEATURES).na.drop().toPandas().to_numpy(dtype=float)
    expected = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False) ** 2 / (len(rows) - 1)
    fit = classifier.pca_fit_financials(spark, sf001).orderBy("component").toPandas()
    assert (fit.eigenvalue >= 0).all()
    np.testing.assert_allclose(fit.eigenvalue[:8], expected[:8], rtol=1e-4)


def test_pca_fit_rows_of_an_empty_table(spark):
    fit = pca_fit_rows(spark.createDataFrame([(None, 1.0)], "a double, b double"), ["a", "b"]).collect()
    assert [(r.component, r.eigenvalue) for r in fit] == [(1, None), (2, None)]


def test_a_damaged_model_is_not_replaced(spark, sf001, tmp_path):
    path = classifier.model_path(spark, classifier.classifier_dataset(spark, sf001), lake=str(tmp_path))
    metadata = pathlib.Path(path) / "metadata"
    metadata.mkdir(parents=True)
    (metadata / "part-00000").write_text("damaged for this test")
    with pytest.raises(Exception):
        classifier.batch_predict(spark, sf001, lake=str(tmp_path))
    assert (metadata / "part-00000").read_text() == "damaged for this test"
