"""Physical plans of the catalog jobs: JVM only (no Python evaluation), no cartesian products
or nested-loop joins, and filters pushed into the Parquet scan."""

import contextlib
import io
import os

import pytest

from bloomcart.plans import catalog_jobs

CATALOG_JOBS = ["product_view", "return_policy", "rank_catalog", "visible_categories", "category_counts",
                "type_usage", "type_tree", "quick_filters", "resolve_addons", "facets", "related_products",
                "newest_per_category", "dashboard_stats", "product_pages"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_catalog_plans_stay_on_the_jvm(spark, data_dir, name):
    text = plan_text(getattr(catalog_jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_listing_filters_reach_the_scan(spark, data_dir):
    df = catalog_jobs.catalog_search_page(spark, os.path.join(data_dir, "sf0.001"), category="baloane", q="roșu",
                                          min_price=20, max_price=120, in_stock=True)
    text = plan_text(df)
    assert "GreaterThanOrEqual(price_cents,2000)" in text and "GreaterThan(stock,0)" in text
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["newest_per_category", "related_products"])
def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_dir, name):
    text = plan_text(getattr(catalog_jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
