"""Feed jobs: from crawl requests and landed pages to classified pages and variant rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import feeds
from vitrine.operators.ranking import with_row_number
from vitrine.schema import ELEMENT_KEY, PAGE_KEY, PRODUCT_KEY, VARIANT_COLUMNS
from vitrine.session import checkpointed, new_work_path
from vitrine.sources.tables import read_crawl_runs, read_landed_pages, stage_table, table_path


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl requests of ``tables_dir`` with their declared schema."""
    return read_crawl_runs(spark, table_path(tables_dir, "crawl_runs"))


def load_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed pages of ``tables_dir`` with their declared schema."""
    return read_landed_pages(spark, table_path(tables_dir, "landed_pages"))


def crawl_state(spark: SparkSession, tables_dir: str):
    """(runs, landed, distinct pages, per-crawl stops) for one folder of tables."""
    return crawl_state_of(load_runs(spark, tables_dir), load_landed(spark, tables_dir))


def crawl_state_of(runs: DataFrame, landed: DataFrame):
    """(runs, landed, distinct pages, per-crawl stops) for given crawl requests and landed pages."""
    # Both tables are small (one row per page, one per crawl) and are read several
    # times; materialising them keeps every landed body from being parsed again.
    pages = checkpointed(feeds.page_table(landed))
    return runs, landed, pages, checkpointed(feeds.crawl_stops(pages, runs))


def kept_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed copy of every kept page."""
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    return feeds.kept_documents(landed, stops, pages)


def domain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed host position of every crawl run."""
    return feeds.domain_table(load_runs(spark, tables_dir))


def parse_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed page's state and product count."""
    return feeds.page_table(load_landed(spark, tables_dir)).select(
        *PAGE_KEY, "state", "n_products")


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept pages of every crawl."""
    _, _, pages, stops = crawl_state(spark, tables_dir)
    return feeds.kept_pages(pages, stops)


def domain_stop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed crawl position: pages kept, stop reason and ok/fail status."""
    _, _, _, stops = crawl_state(spark, tables_dir)
    return stops.select("run_id", "domain_pos", "domain", "pages_kept", "stop_reason", "status")


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages the ingest does not use, written to a quarantine table."""
    _, _, pages, stops = crawl_state(spark, tables_dir)
    return stage_table(feeds.quarantine_pages(pages, stops), new_work_path(spark, "quarantined-pages"))


def rejected_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant elements on kept pages without a variant id, written to a quarantine table."""
    rejected = feeds.rejected_variants(kept_documents(spark, tables_dir))
    return stage_table(rejected, new_work_path(spark, "rejected-variants"))


def explode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and ids of every variant element on kept pages."""
    return feeds.explode_variants(kept_documents(spark, tables_dir))


def flatten_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 stored columns of every variant element on kept pages."""
    return feeds.flatten_variants(kept_documents(spark, tables_dir))


def variant_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storable arrivals of all runs numbered in arrival order, written as a batch."""
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    flat = feeds.flatten_variants(feeds.kept_documents(landed, stops, pages))
    rows = feeds.with_arrival_seq(flat, runs).drop("seq")
    numbered = with_row_number(rows, feeds.arrival_order(), "arrival_seq")
    batch = numbered.select("arrival_seq", *VARIANT_COLUMNS)
    return stage_table(batch, new_work_path(spark, "variant-arrivals"))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant rows written per listed crawl position."""
    _, landed, pages, stops = crawl_state(spark, tables_dir)
    return feeds.ingest_counts(feeds.explode_variants(feeds.kept_documents(landed, stops, pages)), stops)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: status, clean and failed hosts, and variant rows written."""
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    elements = feeds.explode_variants(feeds.kept_documents(landed, stops, pages))
    return feeds.ingest_report(runs, stops, feeds.ingest_counts(elements, stops))


def _product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = feeds.product_documents(load_landed(spark, tables_dir))
    return feeds.product_elements(docs)


def _variant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.variant_elements(_product_rows(spark, tables_dir))


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text description of every product on pages with products."""
    from vitrine.functions.feed_values import json_value
    from vitrine.functions.html_text import html_to_text as to_text
    rows = _product_rows(spark, tables_dir)
    return rows.select(*PRODUCT_KEY, to_text(json_value(F.col("product"), "$.body_html", "string"))
                       .alias("description"))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock product timestamps of every product on pages with products."""
    from vitrine.functions.feed_values import json_value, normalize_timestamp
    rows = _product_rows(spark, tables_dir)
    p = F.col("product")
    return rows.select(*PRODUCT_KEY, *[
        normalize_timestamp(json_value(p, f"$.{c}", "string")).alias(c)
        for c in ["published_at", "created_at", "updated_at"]])


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and compare-at price of every variant on pages with products."""
    from vitrine.functions.feed_values import parse_price
    rows = _variant_rows(spark, tables_dir)
    v = F.col("variant")
    return rows.select(*ELEMENT_KEY,
                       parse_price(F.try_variant_get(v, "$.price", "variant")).alias("price"),
                       parse_price(F.try_variant_get(v, "$.compare_at_price", "variant"))
                       .alias("compare_at_price"))


def image_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featured image address and size of every variant on pages with products."""
    from vitrine.functions.feed_values import image_fields as fields
    rows = _variant_rows(spark, tables_dir)
    return rows.select(*ELEMENT_KEY, *fields(F.col("variant"), "$.featured_image",
                                             "variant_featured_image"))


def main_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First image of every product on pages with products."""
    from vitrine.functions.feed_values import image_fields as fields
    rows = _product_rows(spark, tables_dir)
    return rows.select(*PRODUCT_KEY, *fields(F.col("product"), "$.images[0]", "product_main_image"))


def tags_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag list as JSON text of every product on pages with products."""
    from vitrine.functions.feed_values import tags_json as tags
    rows = _product_rows(spark, tables_dir)
    return rows.select(*PRODUCT_KEY, tags(F.col("product")).alias("tags"))


def option_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour and size aliases (option1, option2) of every variant on pages with products."""
    from vitrine.functions.feed_values import json_value
    rows = _variant_rows(spark, tables_dir)
    v = F.col("variant")
    return rows.select(*ELEMENT_KEY, json_value(v, "$.option1", "string").alias("option_color"),
                       json_value(v, "$.option2", "string").alias("option_size"))
