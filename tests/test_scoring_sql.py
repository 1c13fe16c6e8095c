"""The scoring-step jobs agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from vitrine.plans import scoring_jobs as jobs
from vitrine.plans import scoring_sql as sql

CASES = [
    (jobs.scan_variants, sql.SCAN_VARIANTS_SQL),
    (jobs.drop_incomplete, sql.DROP_INCOMPLETE_SQL),
    (jobs.positive_price, sql.POSITIVE_PRICE_SQL),
    (jobs.minmax_scale, sql.MINMAX_SCALE_SQL),
    (jobs.scaler_bounds, sql.SCALER_BOUNDS_SQL),
    (jobs.weighted_score, sql.WEIGHTED_SCORE_SQL),
    (jobs.best_per_title, sql.BEST_PER_TITLE_SQL),
    (jobs.score_catalog, sql.SCORE_CATALOG_SQL),
    (jobs.rank_by_score, sql.RANK_BY_SCORE_SQL),
    (jobs.top_k_products, sql.TOP_K_PRODUCTS_SQL),
    (jobs.record_funnel, sql.RECORD_FUNNEL_SQL),
    (jobs.average_score, sql.AVERAGE_SCORE_SQL),
    (jobs.price_stats, sql.PRICE_STATS_SQL),
    (jobs.vendor_count, sql.VENDOR_COUNT_SQL),
    (jobs.vendor_distribution, sql.VENDOR_DISTRIBUTION_SQL),
    (jobs.top_vendors, sql.TOP_VENDORS_SQL),
    (jobs.top_k_price_summary, sql.TOP_K_PRICE_SUMMARY_SQL),
    (jobs.modal_vendor, sql.MODAL_VENDOR_SQL),
    (jobs.score_quantile, sql.SCORE_QUANTILE_SQL),
    (jobs.quantile_filter, sql.QUANTILE_FILTER_SQL),
    (jobs.optimal_price_range, sql.OPTIMAL_PRICE_RANGE_SQL),
    (jobs.stage_tables, sql.STAGE_TABLES_SQL),
    (jobs.write_variants_job, sql.WRITE_VARIANTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, query):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), query)
