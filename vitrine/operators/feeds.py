"""From landed catalog pages to variant arrivals.

A crawl is one listed storefront position of one run, (run_id, domain_pos).
Its pages count from 1, and page p is kept while pages 1..p were all landed
with status 200 and a JSON object body holding a non-empty products array, and
p is within the run's max_pages. Copies of a landed page count once.

The per-page work (parsing, classifying, counting ids) is narrow; only small
per-page and per-crawl rows are shuffled to find each crawl's stop page, and
the first missing page is found with an anti-join on the full page key rather
than a window over a crawl, so one huge storefront does not land on one task.
Bodies are not shuffled, but for the few pages that were landed more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.feed_values import (
    image_fields, json_array, json_value, normalize_timestamp, parse_price, strict_json, tags_json,
)
from vitrine.functions.html_text import html_to_text
from vitrine.schema import CRAWL_KEY, ELEMENT_KEY, PAGE_KEY, PRODUCT_KEY, VARIANT_COLUMNS
from vitrine.session import broadcast_if_small

GOOD = "products"


def host_list() -> Column:
    """The run's host names in order; NULL when ``domains_json`` is not a JSON array."""
    return F.try_variant_get(strict_json(F.col("domains_json")), "$", "array<string>")


def domain_table(runs: DataFrame) -> DataFrame:
    """One row per listed host position of each run: run_id, domain_pos, domain.

    Order and repeats are kept and the host text is unchanged; a run whose
    host list is not a readable JSON array gives no rows.
    """
    hosts = host_list()
    return runs.select("run_id", F.posexplode(hosts).alias("domain_pos", "domain")).select(
        "run_id", F.col("domain_pos").cast("int"), "domain")


def parsed_body() -> Column:
    """The body parsed once into a VARIANT; NULL when it is not valid JSON."""
    return strict_json(F.col("body"))


def page_state(doc: Column, items: Column) -> Column:
    """'error', 'status', 'unreadable', 'empty' or 'products' for one landed page.

    ``items`` is the products array of ``doc`` (NULL when it is not an array);
    the products value itself is looked at only when it is not an array.
    """
    is_object = doc.isNotNull() & F.coalesce(F.col("body").rlike(r"^\s*\{"), F.lit(False))
    products = F.try_variant_get(doc, "$.products", "variant")
    return (
        F.when(F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") != 200, F.lit("status"))
        .when(~is_object, F.lit("unreadable"))
        .when(items.isNull() & (products.isNull() | F.is_variant_null(products)), F.lit("empty"))
        .when(items.isNull(), F.lit("unreadable"))
        .when(F.size(items) == 0, F.lit("empty"))
        .otherwise(F.lit(GOOD))
    )


def with_products(parsed: DataFrame) -> DataFrame:
    """Add ``items`` (the products array, extracted once) and the page ``state``."""
    with_items = parsed.select("*", json_array(F.col("doc"), "$.products").alias("items"))
    return with_items.withColumn("state", page_state(F.col("doc"), F.col("items")))


def page_states(landed: DataFrame, *carried: str) -> DataFrame:
    """Each landed row (copies included) with its state and product count, and the ``carried`` columns."""
    parsed = landed.select(*PAGE_KEY, "domain", "status", "body", parsed_body().alias("doc"), *carried)
    return with_products(parsed).select(
        *PAGE_KEY, "domain", "state",
        F.when(F.col("state") == GOOD, F.size("items")).otherwise(0).cast("int").alias("n_products"), *carried,
    )


def page_table(landed: DataFrame) -> DataFrame:
    """One row per distinct landed page with its state, product count and number of copies.

    Copies of a page are identical, so any copy's values stand for the page;
    the aggregate is combined map-side before the shuffle.
    """
    return page_states(landed).groupBy(*PAGE_KEY).agg(
        F.any_value("domain").alias("domain"),
        F.any_value("state").alias("state"),
        F.any_value("n_products").alias("n_products"),
        F.count(F.lit(1)).alias("copies"),
    )


def crawl_stops(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per listed crawl position: its stop page and why the crawl stopped there.

    ``stop`` is the first page not kept; ``pages_kept`` = stop - 1. The reason
    is 'max_pages' when the bound ended the crawl, 'missing' when page ``stop``
    was never landed, else that page's state; only 'empty' ends a crawl cleanly.
    """
    good = pages.where((F.col("state") == GOOD) & (F.col("page") >= 1)).select(*PAGE_KEY)
    after = good.select(*CRAWL_KEY, (F.col("page") + 1).alias("page"))
    gaps = after.join(good, PAGE_KEY, "left_anti")
    first_gap = gaps.groupBy(*CRAWL_KEY).agg(F.min("page").alias("gap"))
    starts = good.where(F.col("page") == 1).select(*CRAWL_KEY, F.lit(True).alias("has_first"))

    positions = domain_table(runs).join(runs.select("run_id", "max_pages"), "run_id")
    crawls = (positions.join(first_gap, CRAWL_KEY, "left").join(starts, CRAWL_KEY, "left"))
    first_bad = F.when(F.col("has_first").isNull(), F.lit(1)).otherwise(F.col("gap"))
    bound = F.col("max_pages") + 1
    stop = F.when(F.col("max_pages").isNotNull(), F.least(first_bad, bound)).otherwise(first_bad)
    crawls = crawls.select(*CRAWL_KEY, "domain", "max_pages", stop.alias("stop"))

    at_stop = pages.select(*CRAWL_KEY, F.col("page").alias("stop"), F.col("state").alias("stop_state"))
    reason = (
        F.when(F.col("max_pages").isNotNull() & (F.col("stop") == F.col("max_pages") + 1),
               F.lit("max_pages"))
        .when(F.col("stop_state").isNull(), F.lit("missing"))
        .otherwise(F.col("stop_state"))
    )
    return crawls.join(at_stop, CRAWL_KEY + ["stop"], "left").select(
        *CRAWL_KEY, "domain", "max_pages", "stop",
        F.greatest(F.col("stop") - 1, F.lit(0)).cast("int").alias("pages_kept"),
        reason.alias("stop_reason"),
        F.when(reason == "empty", F.lit("ok")).otherwise(F.lit("fail")).alias("status"),
    )


def kept_page_rows(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """The page-table rows of every kept page."""
    return pages.join(stops.select(*CRAWL_KEY, "stop"), CRAWL_KEY).where(
        (F.col("page") >= 1) & (F.col("page") < F.col("stop"))).drop("stop")


def kept_pages(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """(run_id, domain_pos, page) of every kept page."""
    return kept_page_rows(pages, stops).select(*PAGE_KEY)


def kept_documents(landed: DataFrame, stops: DataFrame, pages: DataFrame) -> DataFrame:
    """The parsed body of each kept page, one copy per page.

    Landed rows past their crawl's stop are dropped where they are read. Bodies
    stay in place too: the page table tells which pages were landed more than
    once, and only their rows are shuffled to leave one copy. The small tables
    are broadcast only when a count shows them small; otherwise the joins
    shuffle, and adaptive execution splits a storefront that holds an outsized
    share of pages.
    """
    cut = broadcast_if_small(stops.select(*CRAWL_KEY, "stop"))
    rows = landed.join(cut, CRAWL_KEY).where(
        (F.col("page") >= 1) & (F.col("page") < F.col("stop")))
    repeated = broadcast_if_small(pages.where(F.col("copies") > 1).select(*PAGE_KEY))
    once = rows.join(repeated, PAGE_KEY, "left_anti")
    one_copy = once.unionByName(rows.join(repeated, PAGE_KEY, "left_semi").dropDuplicates(PAGE_KEY))
    return one_copy.select(*PAGE_KEY, "domain", parsed_body().alias("doc"))


def product_documents(landed: DataFrame) -> DataFrame:
    """Every distinct landed page whose body holds a non-empty products array, parsed."""
    parsed = landed.select(*PAGE_KEY, "domain", "status", "body", parsed_body().alias("doc"))
    good = with_products(parsed).where(F.col("state") == GOOD).select(*PAGE_KEY, "domain", "doc")
    return good.dropDuplicates(PAGE_KEY)


def product_elements(docs: DataFrame) -> DataFrame:
    """One row per product element: its 0-based position and the element."""
    return docs.select(*PAGE_KEY, F.posexplode(json_array(F.col("doc"), "$.products"))
                       .alias("product_pos", "product"))


def variant_elements(products: DataFrame) -> DataFrame:
    """One row per variant element of each product; no row for a product without variants."""
    return products.select("*", F.posexplode(json_array(F.col("product"), "$.variants"))
                           .alias("variant_pos", "variant"))


def explode_variants(docs: DataFrame) -> DataFrame:
    """Positions and ids of every variant element of every product."""
    rows = variant_elements(product_elements(docs))
    return rows.select(
        *PRODUCT_KEY, "variant_pos",
        json_value(F.col("product"), "$.id", "bigint").alias("product_id"),
        json_value(F.col("variant"), "$.id", "bigint").alias("variant_id"),
    )


def product_columns(product: Column) -> list[Column]:
    """The product-level stored columns of one product element.

    Computed once per product, before variants are exploded, so the HTML of a
    product is converted once however many variants it has.
    """
    return [
        json_value(product, "$.id", "bigint").alias("product_id"),
        json_value(product, "$.title", "string").alias("title"),
        json_value(product, "$.handle", "string").alias("handle"),
        html_to_text(json_value(product, "$.body_html", "string")).alias("description"),
        json_value(product, "$.vendor", "string").alias("vendor"),
        json_value(product, "$.product_type", "string").alias("product_type"),
        tags_json(product).alias("tags"),
        normalize_timestamp(json_value(product, "$.published_at", "string")).alias("published_at"),
        normalize_timestamp(json_value(product, "$.created_at", "string")).alias("created_at"),
        normalize_timestamp(json_value(product, "$.updated_at", "string")).alias("updated_at"),
        *image_fields(product, "$.images[0]", "product_main_image"),
    ]


def variant_columns(variant: Column) -> list[Column]:
    """The variant-level stored columns of one variant element."""
    return [
        json_value(variant, "$.id", "bigint").alias("variant_id"),
        json_value(variant, "$.title", "string").alias("variant_title"),
        json_value(variant, "$.option1", "string").alias("option1"),
        json_value(variant, "$.option2", "string").alias("option2"),
        json_value(variant, "$.option3", "string").alias("option3"),
        json_value(variant, "$.sku", "string").alias("sku"),
        json_value(variant, "$.requires_shipping", "boolean").alias("requires_shipping"),
        json_value(variant, "$.taxable", "boolean").alias("taxable"),
        json_value(variant, "$.available", "boolean").alias("available"),
        parse_price(F.try_variant_get(variant, "$.price", "variant")).alias("price"),
        parse_price(F.try_variant_get(variant, "$.compare_at_price", "variant"))
        .alias("compare_at_price"),
        json_value(variant, "$.grams", "bigint").alias("grams"),
        normalize_timestamp(json_value(variant, "$.created_at", "string")).alias("variant_created_at"),
        normalize_timestamp(json_value(variant, "$.updated_at", "string")).alias("variant_updated_at"),
        *image_fields(variant, "$.featured_image", "variant_featured_image"),
        json_value(variant, "$.option1", "string").alias("option_color"),
        json_value(variant, "$.option2", "string").alias("option_size"),
    ]


def flatten_variants(docs: DataFrame) -> DataFrame:
    """The 32 stored columns for every variant element, with its positions."""
    products = product_elements(docs).select(*PRODUCT_KEY, "product", *product_columns(F.col("product")))
    rows = variant_elements(products).select("*", *variant_columns(F.col("variant")))
    return rows.select(*ELEMENT_KEY, *VARIANT_COLUMNS)


def arrival_order() -> list[Column]:
    """Arrival order: run (started_at, run_id), domain_pos, page, product, variant."""
    return [F.col(c).asc() for c in ["started_at", "run_id", "domain_pos", "page",
                                     "product_pos", "variant_pos"]]


def with_arrival_seq(flat: DataFrame, runs: DataFrame) -> DataFrame:
    """Storable arrivals (variant id present) with the run start used for ordering.

    Adds ``seq``, a struct that sorts in arrival order, and ``started_at``.
    """
    started = broadcast_if_small(runs.select("run_id", "started_at"))
    rows = flat.where(F.col("variant_id").isNotNull()).join(started, "run_id")
    seq = F.struct(*[F.col(c) for c in ["started_at", "run_id", "domain_pos", "page",
                                        "product_pos", "variant_pos"]])
    return rows.withColumn("seq", seq)


def rejected_variants(docs: DataFrame) -> DataFrame:
    """Variant elements of kept pages whose variant id is missing."""
    return rejected_of(explode_variants(docs))


def rejected_of(elements: DataFrame) -> DataFrame:
    """The id-less rows of exploded or flattened variant elements."""
    return elements.where(F.col("variant_id").isNull()).select(*ELEMENT_KEY, "product_id")


def quarantine_pages(pages: DataFrame, stops: DataFrame) -> DataFrame:
    """Every distinct landed page the ingest does not use, with the reason.

    Clean end pages (the stop page of a crawl that ended on an empty page) are
    not quarantined. Pages of positions absent from a readable host list are
    'unknown_crawl'; pages past a max_pages bound 'over_max_pages'; pages past
    the stop 'after_stop'; the stop page itself carries its own state.
    """
    joined = pages.join(stops.select(*CRAWL_KEY, "stop", "max_pages", "stop_reason"),
                        CRAWL_KEY, "left")
    known = F.col("stop").isNotNull()
    kept = known & (F.col("page") >= 1) & (F.col("page") < F.col("stop"))
    clean_end = known & (F.col("stop_reason") == "empty") & (F.col("page") == F.col("stop"))
    reason = (
        F.when(~known, F.lit("unknown_crawl"))
        .when(F.col("max_pages").isNotNull() & (F.col("page") > F.col("max_pages")),
              F.lit("over_max_pages"))
        .when(F.col("page") > F.col("stop"), F.lit("after_stop"))
        .otherwise(F.col("state"))
    )
    return joined.where(~kept & ~clean_end).select(
        *PAGE_KEY, "domain", reason.alias("reason"), "copies")


def written_by_crawl(elements: DataFrame) -> DataFrame:
    """Per crawl, the number of variant elements with an id among ``elements``."""
    return elements.where(F.col("variant_id").isNotNull()).groupBy(*CRAWL_KEY).agg(
        F.count(F.lit(1)).alias("variants_written"))


def with_zero_counts(written: DataFrame, stops: DataFrame) -> DataFrame:
    """Per-crawl counts for every listed crawl position, 0 where nothing was written."""
    return stops.select(*CRAWL_KEY, "domain").join(written, CRAWL_KEY, "left").select(
        *CRAWL_KEY, "domain", F.coalesce("variants_written", F.lit(0)).cast("bigint")
        .alias("variants_written"))


def ingest_counts(elements: DataFrame, stops: DataFrame) -> DataFrame:
    """Variant rows with an id written by each listed crawl position (zeros kept).

    ``elements`` are the exploded or flattened variant elements of kept pages.
    """
    return with_zero_counts(written_by_crawl(elements), stops)


def ingest_report(runs: DataFrame, stops: DataFrame, counts: DataFrame) -> DataFrame:
    """Per run: status, hosts that ended cleanly, hosts that failed, rows written."""
    per_pos = stops.join(counts.select(*CRAWL_KEY, "variants_written"), CRAWL_KEY)
    entry = F.struct("domain_pos", "domain")
    grouped = per_pos.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("stop_reason") == "empty", entry))).alias("ok_pos"),
        F.array_sort(F.collect_list(F.when(F.col("stop_reason") != "empty", entry))).alias("fail_pos"),
        F.sum("variants_written").alias("written"),
    )
    readable = host_list().isNotNull()
    joined = runs.select("run_id", readable.alias("readable")).join(grouped, "run_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        "run_id",
        F.when(F.col("readable"), F.lit("done")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("readable"), F.coalesce(F.transform("ok_pos", lambda e: e["domain"]), empty))
        .otherwise(empty).alias("ok"),
        F.when(F.col("readable"), F.coalesce(F.transform("fail_pos", lambda e: e["domain"]), empty))
        .otherwise(empty).alias("fail"),
        F.when(F.col("readable"), F.coalesce("written", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("products_scraped"),
    )
