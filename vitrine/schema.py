"""Declared schemas of the catalog tables and the column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 columns of the variant table, in stored order.
VARIANT_COLUMNS: list[str] = [
    "product_id", "title", "handle", "description", "vendor", "product_type", "tags",
    "published_at", "created_at", "updated_at",
    "variant_id", "variant_title", "option1", "option2", "option3", "sku",
    "requires_shipping", "taxable", "available", "price", "compare_at_price", "grams",
    "variant_created_at", "variant_updated_at",
    "variant_featured_image_url", "variant_featured_image_width", "variant_featured_image_height",
    "product_main_image_url", "product_main_image_width", "product_main_image_height",
    "option_color", "option_size",
]

# Columns an upsert overwrites on a known variant id; the other 29 keep their first value.
MUTABLE_COLUMNS: list[str] = ["variant_updated_at", "price", "available"]

VARIANT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("variant_id", T.LongType()),
    T.StructField("variant_title", T.StringType()),
    T.StructField("option1", T.StringType()),
    T.StructField("option2", T.StringType()),
    T.StructField("option3", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("requires_shipping", T.BooleanType()),
    T.StructField("taxable", T.BooleanType()),
    T.StructField("available", T.BooleanType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("compare_at_price", T.DoubleType()),
    T.StructField("grams", T.LongType()),
    T.StructField("variant_created_at", T.TimestampNTZType()),
    T.StructField("variant_updated_at", T.TimestampNTZType()),
    T.StructField("variant_featured_image_url", T.StringType()),
    T.StructField("variant_featured_image_width", T.IntegerType()),
    T.StructField("variant_featured_image_height", T.IntegerType()),
    T.StructField("product_main_image_url", T.StringType()),
    T.StructField("product_main_image_width", T.IntegerType()),
    T.StructField("product_main_image_height", T.IntegerType()),
    T.StructField("option_color", T.StringType()),
    T.StructField("option_size", T.StringType()),
])

CRAWL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("domains_json", T.StringType()),
    T.StructField("n_clusters", T.IntegerType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("max_pages", T.IntegerType()),
])

LANDED_PAGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("domain_pos", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Identity of a crawl (one listed storefront position of one run) and of a landed page.
CRAWL_KEY: list[str] = ["run_id", "domain_pos"]
PAGE_KEY: list[str] = ["run_id", "domain_pos", "page"]
PRODUCT_KEY: list[str] = PAGE_KEY + ["product_pos"]
ELEMENT_KEY: list[str] = PRODUCT_KEY + ["variant_pos"]

# Columns of the product table (one scored, deduplicated row per title).
PRODUCT_COLUMNS: list[str] = ["variant_id", "title", "vendor", "price", "available", "grams", "score"]

# Scoring features and their default weights (price, availability, weight in grams).
FEATURES: list[str] = ["price", "available", "grams"]
DEFAULT_WEIGHTS: dict[str, float] = {"price": 0.4, "available": 0.3, "grams": 0.3}
