"""Ingest jobs: merge the variants of every kept catalog page into the variant table.

Merged tables are always written to a new location below the work folder,
never over the table they were read from, and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import feeds, scoring, upsert
from vitrine.operators.ranking import with_row_number
from vitrine.plans.feed_jobs import crawl_state
from vitrine.plans.scoring_jobs import load_variants
from vitrine.schema import CRAWL_KEY
from vitrine.session import broadcast_if_small, new_work_path
from vitrine.sources.tables import read_variants, stage_table, write_bucketed_variants, write_table, write_variants

ROWS_PER_BUCKET = 100_000
LEAST_BUCKETS = 8


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All storable arrivals of all runs (32 columns, positions and ``seq``)."""
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    flat = feeds.flatten_variants(feeds.kept_documents(landed, stops, pages))
    return feeds.with_arrival_seq(flat, runs)


def ingest_storefronts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every kept arrival of every run into the stored table; write the new table.

    Also writes the quarantined pages, the rejected (id-less) arrivals and the
    per-run ingest report next to the merged table.
    """
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    # Kept pages are parsed and flattened once; the flat rows feed both the
    # quarantine of id-less arrivals and the upsert.
    flat = stage_table(feeds.flatten_variants(feeds.kept_documents(landed, stops, pages)),
                       new_work_path(spark, "flat-arrivals"))
    write_table(feeds.quarantine_pages(pages, stops), new_work_path(spark, "quarantined-pages"))
    write_table(feeds.rejected_of(flat), new_work_path(spark, "rejected-variants"))
    report = feeds.ingest_report(runs, stops, feeds.ingest_counts(flat, stops))
    write_table(report, new_work_path(spark, "ingest-report"))
    batch = feeds.with_arrival_seq(flat, runs)
    merged = upsert.upsert_staged(load_variants(spark, tables_dir), batch)
    return write_variants(merged, new_work_path(spark, "variants"))


def ingest_into_buckets(spark: SparkSession, tables_dir: str, buckets: int | None = None,
                        broadcast_rows: int = 1_000_000) -> DataFrame:
    """Merge all runs' arrivals into a variant table that is kept in buckets by variant_id; write the new one.

    For catalogs whose batches are too large to broadcast: once the table lies in buckets,
    a merge moves only the batch, and its result lies in the same buckets for the next one.
    By default there is a bucket for every ``ROWS_PER_BUCKET`` stored rows.
    """
    stored = load_variants(spark, tables_dir)
    buckets = buckets or max(LEAST_BUCKETS, -(-stored.count() // ROWS_PER_BUCKET))
    placed = write_bucketed_variants(stored, new_work_path(spark, "bucketed-variants"), buckets)
    merged = upsert.upsert(placed, arrivals(spark, tables_dir), broadcast_rows=broadcast_rows, buckets=buckets)
    return write_bucketed_variants(merged, new_work_path(spark, "bucketed-variants"), buckets, in_place=True)


def backfill_variant_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the variant table from the kept arrivals of every run alone."""
    rebuilt = upsert.rebuild(arrivals(spark, tables_dir))
    return write_variants(rebuilt, new_work_path(spark, "variants"))


def upsert_variants(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Upsert one run's arrivals into the stored table (by default the earliest run)."""
    batch = arrivals(spark, tables_dir)
    if run_id is None:
        first = feeds_first_run(spark, tables_dir)
        batch = batch.join(first, "run_id")
    else:
        batch = batch.where(F.col("run_id") == F.lit(run_id))
    merged = upsert.upsert(load_variants(spark, tables_dir), batch)
    return write_variants(merged, new_work_path(spark, "variants"))


def feeds_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row table holding the run_id of the earliest run by (started_at, run_id)."""
    from vitrine.plans.feed_jobs import load_runs
    runs = load_runs(spark, tables_dir)
    return runs.agg(F.min_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))


def crawl_sequence(runs: DataFrame) -> DataFrame:
    """Every listed crawl numbered 1, 2, 3 ... in arrival order (run start, run_id, position)."""
    positions = feeds.domain_table(runs).join(runs.select("run_id", "started_at"), "run_id")
    order = [F.col("started_at").asc(), F.col("run_id").asc(), F.col("domain_pos").asc()]
    return with_row_number(positions.select(*CRAWL_KEY, "started_at"), order, "crawl_seq")


def commit_crawls(state: DataFrame, committed: DataFrame, state_path: str, log_path: str) -> None:
    """Durably record a table state and the crawls it includes.

    The state is written before the log, so a stop between the two leaves the
    crawls unrecorded and they are simply applied again on resume.
    """
    write_table(state, state_path)
    write_table(committed.select(*CRAWL_KEY), log_path)


def resume_ingest(spark: SparkSession, batch: DataFrame, state_path: str, log_path: str) -> DataFrame:
    """Continue an ingest from its last committed state with the crawls not yet logged."""
    state = read_variants(spark, state_path)
    done = spark.read.parquet(log_path)
    remaining = batch.join(broadcast_if_small(done), CRAWL_KEY, "left_anti")
    return upsert.upsert_staged(state, remaining)


def restart_ingest(spark: SparkSession, tables_dir: str, committed_crawls: int | None = None) -> DataFrame:
    """Stop an ingest after ``committed_crawls`` crawls, then resume it to the end.

    The stopped state (stored table merged with the first crawls in arrival
    order) and its commit log are written first; the job then resumes from
    them with the remaining crawls and writes the final table to a new
    location. The result equals one uninterrupted ingest for every stop point.
    By default the stop falls after half of the crawls.
    """
    runs, landed, pages, stops = crawl_state(spark, tables_dir)
    batch = feeds.with_arrival_seq(feeds.flatten_variants(feeds.kept_documents(landed, stops, pages)), runs)
    batch = stage_table(batch, new_work_path(spark, "arrivals"))
    order = crawl_sequence(runs)
    if committed_crawls is None:
        committed_crawls = order.count() // 2
    done = order.where(F.col("crawl_seq") <= committed_crawls)
    first_part = batch.join(broadcast_if_small(done.select(*CRAWL_KEY)), CRAWL_KEY, "left_semi")
    stopped = upsert.upsert_staged(load_variants(spark, tables_dir), first_part)
    state_path = new_work_path(spark, "ingest-state")
    log_path = new_work_path(spark, "ingest-log")
    commit_crawls(stopped, done, state_path, log_path)
    final = resume_ingest(spark, batch, state_path, log_path)
    return write_variants(final, new_work_path(spark, "variants"))


def refresh_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best products of the variant table after merging all runs."""
    merged = ingest_storefronts(spark, tables_dir)
    top = scoring.top_k_products(scoring.products(merged), k)
    return top.select("rank", "variant_id", "title", "vendor", "price", "score")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and availability of every stored variant before and after merging all runs.

    One row per stored variant id that arrived again: the stored price and
    availability, the values its last arrival sets, and the price change
    (NULL when either price is NULL). A catalog team uses it to review what a
    refresh changed before publishing the new table.
    """
    stored = load_variants(spark, tables_dir).dropDuplicates(["variant_id"])
    last = upsert.reduce_arrivals(arrivals(spark, tables_dir)).select(
        "variant_id", F.col("last.price").alias("price_after"),
        F.col("last.available").alias("available_after"))
    return stored.join(last, "variant_id").select(
        "variant_id", F.col("price").alias("price_before"), "price_after",
        (F.col("price_after") - F.col("price")).alias("price_change"),
        F.col("available").alias("available_before"), "available_after")
