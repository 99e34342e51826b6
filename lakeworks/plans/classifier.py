"""The sector classifier: its dataset, exact hold-out split, random-forest
training, model persistence, batch scoring, and principal components of the
profit-and-loss features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.ml import (
    load_model,
    model_exists,
    predict,
    save_model,
    stratified_split,
    train_forest,
    tune_forest,
)
from lakeworks.operators.pca import pca_fit_rows
from lakeworks.plans.income import build_income_statement, clean_income
from lakeworks.session import zone_path
from lakeworks.sources.files import publish
from lakeworks.sources.tables import read_table

MONEY_FEATURES = [
    "revenue",
    "net_income",
    "net_margin",
    "cogs",
    "gross_profit",
    "expenses",
    "ebit",
    "interest",
    "ebt",
    "gross_margin",
    "tax",
    "net_profit",
]
FEATURES = ["f_year", *MONEY_FEATURES]
SECTOR_CLASSES = [0, 1, 2, 3, 4]
MODEL_NAME = "sector_forest"
TREES, DEPTHS = (50, 100), (5, 10)


def build_dataset(statement: DataFrame, sectors: DataFrame) -> DataFrame:
    """P&L features as doubles with the sector code as label; unlisted sectors drop out."""
    codes = sectors.select(F.col("sector_name").alias("sector"), F.col("sector_code").cast("int").alias("label"))
    joined = statement.join(codes, on="sector", how="inner")
    return joined.select(
        "company",
        "year",
        F.col("year").cast("double").alias("f_year"),
        *[F.col(c).cast("double").alias(c) for c in MONEY_FEATURES],
        "label",
    )


def classifier_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's table: one row per company and year with a listed sector."""
    statement = build_income_statement(
        clean_income(read_table(spark, root, "income_extract")), read_table(spark, root, "companies")
    )
    return build_dataset(statement, read_table(spark, root, "sectors"))


def split_dataset(dataset: DataFrame) -> DataFrame:
    """The dataset with a ``split`` column: exact 20% per-label test quotas.

    The per-label ranking is checkpointed inside the split and everything else
    is deterministic, so the result can be read several times (training, then
    prediction) without pinning it again.
    """
    return stratified_split(dataset, "label", ["company", "year"], test=0.2, seed="42", salt="split")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test assignment of every classifier row."""
    return split_dataset(classifier_dataset(spark, root)).select("company", "year", "label", "split")


def model_path(spark: SparkSession, dataset: DataFrame, lake: str | None = None, name: str = MODEL_NAME) -> str:
    """Where the model of this very dataset is kept; other rows have another place."""
    content = F.sum(F.xxhash64(*dataset.columns).cast("decimal(38,0)"))
    mark = dataset.agg(F.md5(F.concat_ws("|", F.count(F.lit(1)), content))).first()[0]
    return zone_path(spark, "models", f"{name}/{mark}", lake)


def _train(split: DataFrame):
    train = split.where(F.col("split") == "train")
    return train_forest(train, FEATURES, "label", num_trees=100, max_depth=10, min_per_leaf=1, seed=42)


def sector_classifier(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Train the forest on the training rows, save it, and predict every test row.

    The model goes to the models zone and the test predictions to the
    production zone; the predictions are returned from there.
    """
    dataset = classifier_dataset(spark, root)
    split = split_dataset(dataset)
    model = _train(split)
    save_model(model, model_path(spark, dataset, lake))
    test = split.where(F.col("split") == "test")
    preds = predict(model, test, FEATURES).select("company", "year", "label", "prediction")
    path = zone_path(spark, "production", "sector_predictions", lake)
    return publish(preds, path)


def model_roundtrip(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Save the trained model, load it back and predict the test rows with both."""
    dataset = classifier_dataset(spark, root)
    split = split_dataset(dataset)
    model = _train(split)
    path = model_path(spark, dataset, lake)
    save_model(model, path)
    reloaded = load_model(path)
    test = split.where(F.col("split") == "test")
    before = predict(model, test, FEATURES).select("company", "year", F.col("prediction").alias("prediction_before"))
    after = predict(reloaded, test, FEATURES).select("company", "year", F.col("prediction").alias("prediction_after"))
    return before.join(after, on=["company", "year"], how="inner")


def batch_predict(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Score every company-year with the sector model saved for these tables (trained first if there is none)."""
    dataset = classifier_dataset(spark, root)
    path = model_path(spark, dataset, lake)
    if not model_exists(spark, path):
        sector_classifier(spark, root, lake)
    scored = predict(load_model(path), dataset, FEATURES)
    return scored.select("company", "year", "prediction", "probability")


def tune_sector_classifier(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Accuracy of each forest size and depth over three folds of the training rows, and of the best one on the test rows.

    The best setting (of equals, the fewest trees, then the smallest depth) is trained on
    all training rows and saved; test rows play no part in the choice.
    """
    dataset = classifier_dataset(spark, root)
    split = split_dataset(dataset)
    chosen, accuracies = tune_forest(split.where("split = 'train'"), FEATURES, "label", ["company", "year"], TREES, DEPTHS, folds=3)
    save_model(chosen, model_path(spark, dataset, lake, name="tuned_sector_forest"))
    right = (F.col("prediction") == F.col("label")).cast("double")
    tested = predict(chosen, split.where("split = 'test'"), FEATURES).agg(F.avg(right)).first()[0]
    best = max(accuracies, key=accuracies.get)
    rows = [(*setting, accuracy, setting == best, tested if setting == best else None) for setting, accuracy in accuracies.items()]
    return spark.createDataFrame(rows, "n_trees int, max_depth int, cv_accuracy double, chosen boolean, test_accuracy double")


def pca_fit_financials(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of the 13 P&L features over all complete company-years."""
    return pca_fit_rows(classifier_dataset(spark, root), FEATURES)
