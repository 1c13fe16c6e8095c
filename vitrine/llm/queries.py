"""The operators applied to whole tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    decontaminate, exact_dedup, language, main_text, near_dedup, packing, personal_data, quality, repeated_passages,
    secret_scan, shards,
)
from vitrine.sources.tables import table_path

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when equal texts are reduced to one."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontaminate.contaminated_words(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail addresses, network addresses, card and phone numbers in every document."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each document to be of good quality."""
    return quality.classify_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences mixed from all sources."""
    return packing.packed_pieces(_table(spark, tables_dir, "documents"), packing.default_vocabulary())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(_table(spark, tables_dir, "documents"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return repeated_passages.removed_passages(_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document; shards hold nearly equal bytes."""
    placed = shards.kd_shards(_table(spark, tables_dir, "documents"), n_shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and other credentials in every document."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
