"""Command line: run one job over a folder of catalog tables.

    spark-submit --py-files vitrine.zip -m vitrine catalog_run /data/catalog --out /data/out/top_k
    python -m vitrine catalog_run /data/catalog --n-clusters 4 --k 20
    python -m vitrine score_catalog /data/catalog --show 20

``--n-clusters`` and ``--k`` go to jobs that take them; left out, the job's own values
hold. The job's result is written as Parquet to ``--out`` when given, else shown.
"""

from __future__ import annotations

import argparse
import inspect

from vitrine.plans import feed_jobs, history_jobs, ingest_jobs, model_jobs, pipeline, scoring_jobs

JOBS = {
    **{name: getattr(scoring_jobs, name) for name in (
        "scan_variants", "drop_incomplete", "positive_price", "minmax_scale", "scaler_bounds",
        "weighted_score", "best_per_title", "rank_by_score", "top_k_products", "score_catalog",
        "stage_tables", "record_funnel", "average_score", "price_stats", "vendor_count",
        "vendor_distribution", "top_vendors", "catalog_report", "top_k_price_summary", "modal_vendor",
        "score_quantile", "quantile_filter", "optimal_price_range")},
    **{name: getattr(feed_jobs, name) for name in (
        "domain_table", "parse_catalog_pages", "page_cutoff", "domain_stop_reasons",
        "quarantine_bad_pages", "rejected_variants", "explode_variants", "flatten_variants",
        "variant_arrivals", "ingest_counts", "ingest_report", "html_to_text", "normalize_timestamps",
        "parse_prices", "image_fields", "main_image", "tags_json", "option_aliases")},
    **{name: getattr(ingest_jobs, name) for name in (
        "ingest_storefronts", "backfill_variant_table", "upsert_variants", "restart_ingest",
        "ingest_into_buckets", "refresh_top_products", "price_changes")},
    **{name: getattr(history_jobs, name) for name in (
        "price_history", "vendor_price_index", "top_k_stability", "delisted_variants")},
    **{name: getattr(model_jobs, name) for name in (
        "rescale_products", "kmeans_segments", "train_test_split", "train_forest", "predict_scores",
        "feature_importance", "training_report", "train_catalog_models", "select_top_k",
        "persist_models", "choose_cluster_count")},
    **{name: getattr(pipeline, name) for name in (
        "catalog_run", "fetch_catalog_pages", "fetch_and_select_top_k", "score_new_arrivals")},
    "write_variants": scoring_jobs.write_variants_job,
}


def parse(arguments: list[str] | None = None) -> tuple[argparse.Namespace, dict[str, int]]:
    """The command line and the parameters it gives to the job."""
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding crawl_runs, landed_pages and stored_variants")
    parser.add_argument("--n-clusters", type=int, help="number of product segments")
    parser.add_argument("--k", type=int, help="number of top products")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(arguments)
    given = {name: value for name in ("n_clusters", "k") if (value := getattr(args, name)) is not None}
    for name, value in given.items():
        if name not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
        if value < 1:
            parser.error(f"--{name.replace('_', '-')} must be positive")
    return args, given


def main() -> None:
    from pyspark.sql import SparkSession

    args, given = parse()
    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
