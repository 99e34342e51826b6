"""Where jobs write: the lake root follows the session's settings."""

from __future__ import annotations

import posixpath

from lakeworks.session import LAKE_ROOT_CONF, checkpoint_root, lake_root, ship_package, zone_path


def test_lake_root_prefers_the_explicit_setting(spark):
    before = spark.conf.get(LAKE_ROOT_CONF, None)
    try:
        spark.conf.set(LAKE_ROOT_CONF, "/shared/lake")
        assert lake_root(spark) == "/shared/lake"
        assert zone_path(spark, "raw", "statements") == "/shared/lake/raw/statements"
        spark.conf.unset(LAKE_ROOT_CONF)
        assert lake_root(spark) == posixpath.join(checkpoint_root(spark), "lake")
    finally:
        if before is not None:
            spark.conf.set(LAKE_ROOT_CONF, before)


def test_zone_path_with_an_explicit_lake(spark):
    assert zone_path(spark, "production", "summary", lake="/x") == "/x/production/summary"


def test_shipping_the_package_is_idempotent(spark):
    ship_package(spark)
    ship_package(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
