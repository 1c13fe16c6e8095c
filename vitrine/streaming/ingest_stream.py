"""Keep the variant table, crawl status and ingest counts current while pages stream in.

Landed pages may arrive in any order, repeated and late. Two streams follow them:

* The page stream keeps one small state per crawl (``CrawlTracker``) that tells
  which pages become kept. Their bodies are then read from the landing files,
  flattened once and appended to the arrivals.
* The variant stream reduces the arrivals per variant. Each variant's first
  arrival and last values are chosen by arrival order, not by stream order, so
  late pages change the result as if they had come in time. Its state holds where
  the first arrival's row lies, not the row. Every batch writes the present rows
  of the variants it changed.

State and tables grow by what a batch changes; nothing is rewritten whole. A
batch that is repeated after a fault appends rows that are already there, which
changes no result: every table is read by its latest row per key.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import feeds, upsert
from vitrine.schema import CRAWL_KEY, LANDED_PAGES_SCHEMA, MUTABLE_COLUMNS, PAGE_KEY, VARIANT_COLUMNS, VARIANT_SCHEMA
from vitrine.session import broadcast_if_small, checkpointed, join_in_place
from vitrine.sources.tables import read_variants
from vitrine.streaming.crawl_tracker import MISSING, track_crawls

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BATCH_BYTES = 512 << 20  # of arrivals, read at a time

_VARIANT_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VARIANT_SCHEMA)
_TABLES = {
    "status": "run_id bigint, domain_pos int, pages_kept int, stop_reason string, batch_id bigint",
    "written": "run_id bigint, domain_pos int, page int, variants_written bigint",
    "arrivals": f"run_id bigint, domain_pos int, page int, product_pos int, variant_pos int, {_VARIANT_TYPES}",
    "variants": f"{_VARIANT_TYPES}, batch_id bigint",
}


def _place() -> list[Column]:
    """Where a row of a table lies: the name of its file and its number there."""
    return [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]


class StreamingIngest:
    """The two streams and their tables, all below ``state_dir``, a folder shared by the cluster.

    ``runs`` lists the crawls that count; pages of others are ignored. A new request
    is taken up when the streams are started again.
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, runs: DataFrame, state_dir: str):
        self.spark, self.stored, self.runs = spark, stored, runs
        self.state_dir = state_dir.rstrip("/")
        for name, schema in _TABLES.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_TABLES[name]).parquet(self._path(name))

    def _append(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").parquet(self._path(name))

    def _start(self, rows: DataFrame, name: str, each_batch, available_now: bool) -> StreamingQuery:
        writer = (rows.writeStream.queryName(f"{name}-{self.state_dir.rsplit('/', 1)[-1]}").outputMode("update")
                  .foreachBatch(each_batch).option("checkpointLocation", self._path(f"checkpoint-{name}")))
        before = self.spark.conf.get(STATE_PROVIDER)
        self.spark.conf.set(STATE_PROVIDER, ROCKSDB)  # a query keeps the settings it was started with
        try:
            return (writer.trigger(availableNow=True) if available_now else writer).start()
        finally:
            self.spark.conf.set(STATE_PROVIDER, before)

    # -- pages ----------------------------------------------------------------------

    def start_pages(self, landed: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Follow ``landed``, a stream over Parquet files of landed pages, which must stay in place."""
        crawls = feeds.domain_table(self.runs).join(self.runs.select("run_id", "max_pages"), "run_id")
        place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
        pages = feeds.page_states(landed.select("*", *place), "file", "row").where("page >= 1")
        listed = pages.join(broadcast_if_small(crawls.select(*CRAWL_KEY, "max_pages")), CRAWL_KEY)
        events = track_crawls(listed.select(*CRAWL_KEY, "page", "state", "max_pages", "file", "row"))
        return self._start(events, "pages", self._keep_pages, available_now)

    def _keep_pages(self, events: DataFrame, batch_id: int) -> None:
        events = events.persist()
        kept = events.where("file is not null").select(*PAGE_KEY, "file", "row")
        files = [unquote(r[0]) for r in kept.select("file").distinct().collect()]
        if files:
            places = broadcast_if_small(kept.select("file", "row"))
            docs = (self.spark.read.schema(LANDED_PAGES_SCHEMA).parquet(*files)
                    .select(*PAGE_KEY, "domain", "body", F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.row_index").alias("row"))
                    .join(places, ["file", "row"]).select(*PAGE_KEY, "domain", feeds.parsed_body().alias("doc")))
            flat = feeds.flatten_variants(docs).where("variant_id is not null").persist()
            self._append(flat, "arrivals")
            self._append(flat.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("variants_written")), "written")
            flat.unpersist()
        self._append(events.where("stop_reason is not null").select(
            *CRAWL_KEY, F.col("page").alias("pages_kept"), "stop_reason", F.lit(batch_id).alias("batch_id")), "status")
        events.unpersist()

    # -- variants -------------------------------------------------------------------

    def start_variants(self, available_now: bool = False) -> StreamingQuery:
        """Follow the arrivals that the page stream writes."""
        arrivals = self.spark.readStream.schema(_TABLES["arrivals"]).option(
            "maxBytesPerTrigger", BATCH_BYTES).parquet(self._path("arrivals"))
        ordered = feeds.with_arrival_seq(arrivals.select("*", *_place()), self.runs)
        changed = ordered.groupBy("variant_id").agg(
            F.min_by(F.struct("file", "row"), "seq").alias("first"),
            F.max_by(F.struct(*MUTABLE_COLUMNS), "seq").alias("last"))
        return self._start(changed, "variants", self._write_variants, available_now)

    def _write_variants(self, changed: DataFrame, batch_id: int) -> None:
        changed = checkpointed(changed.select("variant_id", "first.*", "last"))
        known = join_in_place(self.stored, changed.select("variant_id", "last"), ["variant_id"])
        new = checkpointed(changed.join(self.stored.select("variant_id"), "variant_id", "left_anti"))
        written = upsert.with_last_values(known)
        files = [self._path(f"arrivals/{r[0]}") for r in new.select("file").distinct().collect()]
        if files:
            arrivals = self.spark.read.schema(_TABLES["arrivals"]).parquet(*files).select(*VARIANT_COLUMNS, *_place())
            first = join_in_place(arrivals, new.select("file", "row", "last"), ["file", "row"])
            written = written.unionByName(upsert.with_last_values(first))
        self._append(written.select("*", F.lit(batch_id).alias("batch_id")), "variants")

    # -- results --------------------------------------------------------------------

    def catch_up(self, landed: DataFrame) -> None:
        """Take in all that has landed so far, then stop."""
        self.start_pages(landed, available_now=True).awaitTermination()
        self.start_variants(available_now=True).awaitTermination()

    def variant_table(self) -> DataFrame:
        """The stored table with every change written so far."""
        written = self._table("variants").select("*", *_place())
        latest = checkpointed(written.groupBy("variant_id").agg(
            F.max_by(F.struct("file", "row"), "batch_id").alias("place")).select("variant_id", "place.*"))
        changed = join_in_place(written, latest.select("file", "row"), ["file", "row"], "left_semi")
        kept = join_in_place(self.stored, latest.select("variant_id"), ["variant_id"], "left_anti")
        return kept.select(*VARIANT_COLUMNS).unionByName(changed.select(*VARIANT_COLUMNS))

    def domain_status(self) -> DataFrame:
        """Per listed crawl its kept pages so far and why it stopped; 'missing' while it waits for a page."""
        latest = self._table("status").groupBy(*CRAWL_KEY).agg(
            F.max_by(F.struct("pages_kept", "stop_reason"), "batch_id").alias("s"))
        crawls = feeds.domain_table(self.runs).join(self.runs.select("run_id", "max_pages"), "run_id")
        unseen = F.when(F.col("max_pages") <= 0, "max_pages").otherwise(MISSING)
        reason = F.coalesce("s.stop_reason", unseen)
        return crawls.join(latest, CRAWL_KEY, "left").select(
            *CRAWL_KEY, "domain", F.coalesce("s.pages_kept", F.lit(0)).alias("pages_kept"), reason.alias("stop_reason"),
            F.when(reason == "empty", "ok").otherwise("fail").alias("status"))

    def ingest_counts(self) -> DataFrame:
        """Variant rows written so far by every listed crawl."""
        pages = self._table("written").dropDuplicates(PAGE_KEY)
        counts = pages.groupBy(*CRAWL_KEY).agg(F.sum("variants_written").alias("variants_written"))
        return feeds.with_zero_counts(counts, feeds.domain_table(self.runs))


def stream_state(spark: SparkSession, stored_path: str, runs: DataFrame, state_dir: str) -> StreamingIngest:
    return StreamingIngest(spark, read_variants(spark, stored_path), runs, state_dir)
