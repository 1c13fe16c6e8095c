"""The whole catalog job: ingest, score, train, select and report, as one Spark application.

Parameters (cluster count and k) come from the latest crawl request unless
given. Every table, model and report is written below one run folder in the
session's shared work area; the top-k table is returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import feeds, metrics, models, scoring, stats, upsert
from vitrine.plans.feed_jobs import crawl_state_of, load_landed, load_runs
from vitrine.plans.ingest_jobs import ingest_storefronts
from vitrine.plans.model_jobs import run_training, select_from
from vitrine.plans.scoring_jobs import load_variants
from vitrine.session import new_work_path
from vitrine.sources import fetch
from vitrine.sources.tables import stage_table, write_table, write_variants


@dataclass
class RunFolders:
    root: str

    def __getitem__(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_report(report: DataFrame, path: str) -> None:
    """A one-row report as JSON text (undefined numbers as null)."""
    report.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json")) \
        .coalesce(1).write.text(path)


def latest_parameters(runs: DataFrame) -> tuple[int, int]:
    """(n_clusters, top_k) of the latest crawl request by (started_at, run_id)."""
    row = runs.agg(F.max_by(F.struct("n_clusters", "top_k"), F.struct("started_at", "run_id"))
                   .alias("p")).first()["p"]
    return int(row["n_clusters"]), int(row["top_k"])


def run_catalog(stored: DataFrame, runs: DataFrame, landed: DataFrame, n_clusters: int, k: int) -> DataFrame:
    """Ingest the landed pages, score, train and select; return the top-k products.

    The merged table, stage tables, models and all reports are saved on the way.
    """
    spark = stored.sparkSession
    out = RunFolders(new_work_path(spark, "catalog-run"))
    runs, landed, pages, stops = crawl_state_of(runs, landed)

    # Ingest: cut crawls at their stop page, quarantine the rest, merge arrivals.
    flat = stage_table(feeds.flatten_variants(feeds.kept_documents(landed, stops, pages)), out["arrivals"])
    write_table(feeds.quarantine_pages(pages, stops), out["quarantined_pages"])
    write_table(feeds.rejected_of(flat), out["rejected_variants"])
    ingest_report = feeds.ingest_report(runs, stops, feeds.ingest_counts(flat, stops))
    write_table(ingest_report, out["ingest_report"])
    batch = feeds.with_arrival_seq(flat, runs)
    merged = write_variants(upsert.upsert_staged(stored, batch), out["variants"])

    # Score: clean, scale, weight, keep the best row per title.
    cleaned = scoring.positive_price(merged)
    bounds = scoring.scaler_bounds(cleaned)
    write_table(scoring.bounds_by_feature(bounds), out["scaler_bounds"])
    scored = scoring.weighted_score(scoring.minmax_scale(cleaned, bounds))
    products = stage_table(scoring.best_per_title(scored), out["products"])
    write_report(stats.catalog_report(merged, products), out["catalog_report"])

    # Train, then select with the saved forest.
    fit, saved = run_training(products, n_clusters)
    write_report(spark.read.parquet(saved.report_path), out["training_report"])
    selected = stage_table(select_from(fit.clustered, saved.forest_path, k), out["top_k"])
    write_report(metrics.top_k_report(selected, k), out["top_k_report"])
    write_report(metrics.evaluation_report(selected), out["evaluation_report"])
    return selected


def catalog_run(spark: SparkSession, tables_dir: str, n_clusters: int | None = None,
                k: int | None = None) -> DataFrame:
    """Run every step on the tables in ``tables_dir``; return the selected top-k products."""
    runs = load_runs(spark, tables_dir)
    if n_clusters is None or k is None:
        requested_clusters, requested_k = latest_parameters(runs)
        n_clusters = n_clusters or requested_clusters
        k = k or requested_k
    return run_catalog(load_variants(spark, tables_dir), runs, load_landed(spark, tables_dir), n_clusters, k)


def listed_crawls(runs: DataFrame) -> DataFrame:
    """Every listed storefront position with its run's page bound."""
    return feeds.domain_table(runs).join(runs.select("run_id", "max_pages"), "run_id")


def fetch_and_select_top_k(spark: SparkSession, tables_dir: str, respond: fetch.Responder | None = None,
                           n_clusters: int = 3, k: int = 10) -> DataFrame:
    """Fetch the listed storefronts, then run every step on what was landed; return the top k.

    No page is requested past the one that ends its crawl. ``respond`` turns crawls
    into their landed pages (by default over HTTPS).
    """
    runs = load_runs(spark, tables_dir)
    landed = stage_table((respond or fetch.fetch_catalog_pages)(listed_crawls(runs)),
                         new_work_path(spark, "landed-pages"))
    selected = run_catalog(load_variants(spark, tables_dir), runs, landed, n_clusters, k)
    return selected.drop("score_difference")


def score_new_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, segment and predict newly arrived variants with the models of the stored catalog.

    The scaler bounds, segments and forest are fitted on the stored table, saved
    and loaded again; nothing is fitted on the new rows, so each row's result
    depends on that row and the saved models alone.
    """
    stored = load_variants(spark, tables_dir)
    catalog_bounds, product_bounds = (new_work_path(spark, f"{x}-bounds") for x in ("catalog", "product"))
    write_table(scoring.bounds_by_feature(scoring.scaler_bounds(scoring.positive_price(stored))), catalog_bounds)
    fit, saved = run_training(scoring.products(stored))
    write_table(scoring.bounds_by_feature(scoring.scaler_bounds(fit.products)), product_bounds)

    merged = ingest_storefronts(spark, tables_dir)
    new = scoring.positive_price(merged).join(stored.select("variant_id"), "variant_id", "left_anti")
    scored = scoring.weighted_score(
        scoring.minmax_scale(new, scoring.bounds_of_features(spark.read.parquet(catalog_bounds))))
    rescaled = scoring.minmax_scale(scored.drop(*models.SCALED),
                                    scoring.bounds_of_features(spark.read.parquet(product_bounds)))
    centers = [list(map(float, c)) for c in models.load_kmeans(saved.kmeans_path).clusterCenters]
    clustered = rescaled.withColumn("cluster", models.nearest_center(centers))
    return models.predict(models.load_forest(saved.forest_path), clustered).select(
        "variant_id", "title", "vendor", "price", "score", "cluster", "predicted_score")


def fetch_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every listed storefront's pages over HTTPS, up to the end of its crawl, into a landing table."""
    crawls = listed_crawls(load_runs(spark, tables_dir))
    return stage_table(fetch.fetch_catalog_pages(crawls), new_work_path(spark, "landed-pages"))
