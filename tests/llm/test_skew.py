"""A frequent key does not keep a join in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.llm.skew import by_key

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_frequent_key_are_split(spark, small_partitions, tmp_path, how):
    spark.range(1_000_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50_000).alias("key")).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    joined = rows.join(by_key(rows, "key", F.count("*").alias("n")), "key", how).agg(F.count("*"), F.max("n"), F.max(F.xxhash64("id", "n")))
    hot = rows.where("key = 7").count()
    assert joined.collect()[0][:2] == (1_000_000, hot)
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_null_keys_are_one_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (3, 4)], "key long, value long")
    assert {tuple(row) for row in by_key(rows, "key", F.sum("value")).collect()} == {(None, 3), (3, 4)}
