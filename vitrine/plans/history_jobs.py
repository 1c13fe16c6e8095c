"""Jobs that follow the catalog over the crawl runs: prices, the top products, and what disappeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import feeds, history
from vitrine.plans.feed_jobs import crawl_state, load_runs
from vitrine.plans.ingest_jobs import arrivals, crawl_sequence
from vitrine.plans.scoring_jobs import load_variants
from vitrine.session import checkpointed


def _periods(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The variants' stretches of unchanged price and availability, and the numbered runs."""
    runs = history.numbered_runs(load_runs(spark, tables_dir))
    periods = history.variant_periods(load_variants(spark, tables_dir), arrivals(spark, tables_dir), runs)
    return checkpointed(periods), runs


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price and availability a variant has had, as dated periods."""
    return history.price_history(*_periods(spark, tables_dir))


def vendor_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price of each vendor's available variants after every crawl run."""
    return history.vendor_price_index(*_periods(spark, tables_dir))


def top_k_stability(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How many of the k best products stay among the k best from one crawl run to the next."""
    return history.top_k_stability(*_periods(spark, tables_dir), k)


def delisted_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants that their storefront stopped listing, which the merge keeps and may still recommend."""
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    elements = feeds.explode_variants(feeds.kept_documents(landed, stops, pages))
    return history.delisted_variants(feeds.with_arrival_seq(elements, runs), stops, crawl_sequence(runs))
