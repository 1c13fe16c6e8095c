"""Physical plans: pushed filters and pruned scans, map-side combining, no stray Python."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.plans import feed_jobs, scoring_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_prunes_pushes_and_combines(spark):
    plan = plan_of(scoring_jobs.best_per_title(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(available), IsNotNull(grams), GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<title:string,vendor:string,variant_id:bigint,available:boolean,price:double,grams:bigint>" in plan
    assert "partial_max_by" in plan
    assert "EvalPython" not in plan


def test_top_k_takes_ordered_without_full_sort(spark):
    plan = plan_of(scoring_jobs.top_k_products(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject(limit=10" in plan


def test_python_only_for_html_and_tag_text(spark):
    tables = data_dir("sf0.01")
    for job in (feed_jobs.parse_catalog_pages, feed_jobs.domain_stop_reasons, feed_jobs.parse_prices,
                feed_jobs.normalize_timestamps, feed_jobs.image_fields):
        assert "EvalPython" not in plan_of(job(spark, tables)), job.__name__
    plan = plan_of(feed_jobs.flatten_variants(spark, tables))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
