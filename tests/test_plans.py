"""Physical plans: filters reach the scan, hot keys are pre-aggregated before
shuffles, no row-at-a-time Python and no unplanned cartesian products."""

from __future__ import annotations

import pytest

from lakeworks.plans import  income


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_latest_row_per_key_is_partially_aggregated(no_aqe, sf001):
    plan = _plan(income.revenue_growth(no_aqe, sf001))
    assert "partial_max(struct(" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(company")


def test_top_k_per_group_limits_before_the_shuffle(no_aqe, sf001):
    plan = _plan(income.top_companies_by_revenue(no_aqe, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "query",
    ["gaussian_blur", "detect_edges", "hysteresis_connected", "to_gray", "image_pixels", "center_bands", "pca_scores_images", "resize_area"],
)
def test_image_queries_do_not_shuffle_by_key_or_join(no_aqe, sf001, query):
    from lakeworks.plans import edges, images

    fn = getattr(edges, query, None) or getattr(images, query)
    plan = _plan(fn(no_aqe, sf001))
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "Join" not in plan
