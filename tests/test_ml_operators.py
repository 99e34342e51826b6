"""Feature assembly, latent vectors, log loss and batch inference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeworks.operators.ml import assemble_features, batch_infer, binary_log_loss, few_partitions, random_vectors


def test_assemble_features_fills_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0)], "a double, b double")
    rows = [r.f for r in assemble_features(df, ["a", "b"]).select(vector_to_array("features").alias("f")).collect()]
    assert rows == [[1.0, 0.0], [0.0, 2.0]]


def test_training_rows_lie_in_as_few_partitions_as_their_number_needs(spark):
    rows = spark.range(1000).repartition(40)
    assert few_partitions(rows, "id").rdd.getNumPartitions() == 1
    assert few_partitions(rows.limit(0), "id").collect() == []
    several = few_partitions(rows, "id", rows=300)
    parts = several.rdd.map(lambda r: r.id).glom().collect()
    assert len(parts) == 4 and all(part == sorted(part) for part in parts)
    assert sorted(i for part in parts for i in part) == list(range(1000))


def test_random_vectors_are_repeatable_and_in_range(spark):
    first = random_vectors(spark, 20, dim=7).orderBy("vector_id").collect()
    again = random_vectors(spark, 20, dim=7).orderBy("vector_id").collect()
    assert first == again
    values = np.array([r.vector for r in first])
    assert values.shape == (20, 7) and values.min() >= -1.0 and values.max() < 1.0
    normal = np.array([r.vector for r in random_vectors(spark, 400, dim=25, dist="normal").collect()])
    assert abs(normal.mean()) < 0.05 and abs(normal.std() - 1.0) < 0.05


def test_binary_log_loss_hand_case_and_clipping(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 0, 0.5), ("b", 1, 0.0)], "g string, y int, p double")
    out = {r.g: (r.n_images, r.log_loss) for r in binary_log_loss(df, "y", "p", ["g"]).collect()}
    assert out["a"][0] == 2 and out["a"][1] == pytest.approx(math.log(2))
    assert out["b"][1] == pytest.approx(-math.log(1e-7))


def test_batch_infer_applies_the_model_to_every_row(spark):
    def make_summing_model():
        def predict(batch):
            return batch.sum(axis=1)

        return predict

    vectors = random_vectors(spark, 50, dim=4)
    scored = batch_infer(vectors, "vector", make_summing_model, DoubleType(), [4], out="score", batch_size=8)
    check = scored.select("score", F.aggregate("vector", F.lit(0.0), lambda acc, v: acc + v).alias("expected"))
    assert check.count() == 50
    assert check.where(F.abs(F.col("score") - F.col("expected")) > 1e-5).count() == 0
