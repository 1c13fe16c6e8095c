"""Scoring-step jobs over a folder of catalog tables.

Each function takes a SparkSession and the folder holding the tables, and
returns a DataFrame; the steps that persist something (stage tables, scaler
bounds, the catalog report) write below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import scoring, stats
from vitrine.schema import FEATURES
from vitrine.session import new_work_path
from vitrine.sources.tables import read_variants, stage_table, table_path, write_table, write_variants


def load_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored variant table of ``tables_dir`` with its declared schema."""
    return read_variants(spark, table_path(tables_dir, "stored_variants"))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table (best scored row per title) of ``tables_dir``."""
    return scoring.products(load_variants(spark, tables_dir))


def scan_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored variant row with the declared 32-column schema."""
    return load_variants(spark, tables_dir)


def write_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the variant table at a new location and read it back."""
    return write_variants(load_variants(spark, tables_dir), new_work_path(spark, "variants"))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows with price, available and grams present."""
    return scoring.drop_incomplete(load_variants(spark, tables_dir))


def positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned variant rows: complete, with a finite price above zero."""
    return scoring.positive_price(load_variants(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned row's features scaled to [0, 1] over all cleaned rows."""
    cleaned = scoring.positive_price(load_variants(spark, tables_dir))
    return scoring.minmax_scale(cleaned).select(
        "variant_id", *[f"{f}_scaled" for f in FEATURES])


def scaler_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min and max of each scoring feature over the cleaned rows."""
    cleaned = scoring.positive_price(load_variants(spark, tables_dir))
    return scoring.bounds_by_feature(scoring.scaler_bounds(cleaned))


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned row's weighted score."""
    return scoring.score_variants(load_variants(spark, tables_dir)).select("variant_id", "score")


def best_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-scoring row of each title."""
    return load_products(spark, tables_dir)


def rank_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's rank by score."""
    return scoring.rank_by_score(load_products(spark, tables_dir)).select("variant_id", "rank")


def top_k_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best products."""
    top = scoring.top_k_products(load_products(spark, tables_dir), k)
    return top.select("rank", "variant_id", "title", "vendor", "price", "score")


def score_catalog(spark: SparkSession, tables_dir: str, weights: dict[str, float] | None = None,
                  key: str = "title") -> DataFrame:
    """Clean, score and deduplicate the variant table; return the ranked products.

    Writes the product stage table, the scaler bounds and the catalog report
    below the work folder, and returns the ranked products read from the stage.
    """
    variants = load_variants(spark, tables_dir)
    cleaned = scoring.positive_price(variants)
    bounds = scoring.scaler_bounds(cleaned)
    write_table(scoring.bounds_by_feature(bounds), new_work_path(spark, "scaler-bounds"))
    scored = scoring.weighted_score(scoring.minmax_scale(cleaned, bounds), weights)
    staged = stage_table(scoring.best_per_title(scored, key), new_work_path(spark, "products"))
    report = stats.catalog_report(variants, staged)
    report.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("report")).write.text(
        new_work_path(spark, "catalog-report"))
    return scoring.rank_by_score(staged).select(
        "variant_id", "title", "vendor", "price", "available", "grams", "score", "rank")


def stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product table to a new stage location and read it back."""
    return stage_table(load_products(spark, tables_dir), new_work_path(spark, "products"))


def record_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows left after cleaning, and unique products after deduplication."""
    variants = load_variants(spark, tables_dir)
    return stats.record_funnel(variants, scoring.products(variants))


def _products_and_top(spark: SparkSession, tables_dir: str, k: int):
    prods = load_products(spark, tables_dir)
    return prods, scoring.top_k_products(prods, k)


def average_score(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Mean score of all products and of the k best."""
    return stats.average_score(*_products_and_top(spark, tables_dir, k))


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum, maximum and sample standard deviation of product prices."""
    return stats.price_stats(load_products(spark, tables_dir))


def vendor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct vendors among products."""
    return stats.vendor_count(load_products(spark, tables_dir))


def vendor_distribution(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Products per vendor, for all products and for the k best."""
    return stats.vendor_distribution(*_products_and_top(spark, tables_dir, k))


def top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vendors with the most products."""
    return stats.top_vendors(load_products(spark, tables_dir))


def catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row statistics report of the scoring step."""
    variants = load_variants(spark, tables_dir)
    return stats.catalog_report(variants, scoring.products(variants))


def _top(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    return scoring.top_k_products(load_products(spark, tables_dir), k)


def top_k_price_summary(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Mean price and price range of the k best products."""
    return stats.top_k_price_summary(_top(spark, tables_dir, k))


def modal_vendor(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The vendor with the most products among the k best."""
    return stats.modal_vendor(_top(spark, tables_dir, k))


def score_quantile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The interpolated 0.8 quantile of the k best scores."""
    return stats.score_quantile(_top(spark, tables_dir, k))


def quantile_filter(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best products scoring at or above their 0.8 score quantile."""
    return stats.quantile_filter(_top(spark, tables_dir, k)).select(
        "rank", "variant_id", "price", "score")


def optimal_price_range(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Price range of the k best products at or above their 0.8 score quantile."""
    return stats.optimal_price_range(_top(spark, tables_dir, k))
