"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, as a stored table, and drops whole
documents; the last one packs the rest. Every row is a document of its own, also
if its doc_id is missing or another row has it too. Columns beside doc_id, text,
lang and source may have any names and are kept until the last stage. A null text
counts as empty. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, exact_dedup, language, near_dedup, packing
from vitrine.llm.samples import held_out
from vitrine.session import broadcast_if_small, checkpointed, new_work_path
from vitrine.sources.tables import stage_table, table_path


FILE_ROWS = 1 << 36  # more than a file can hold


def _keyed(docs: DataFrame) -> DataFrame:
    """row_key, a number that a stored row keeps however often it is read, and ``doc``, the row itself.

    Rows that don't come straight from files are stored first.
    """
    row = F.struct("*").alias("doc")  # its columns may have any names
    place = [row, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")]
    try:
        placed = docs.select(*place)
    except AnalysisException:
        placed = stage_table(docs, new_work_path(docs.sparkSession, "rows")).select(*place)
    files = sorted(r[0] for r in placed.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number bigint, file string")
    return placed.join(F.broadcast(numbers), "file").select(
        (F.col("number") * FILE_ROWS + F.col("index")).alias("row_key"), "doc")


def _texts(keyed: DataFrame) -> DataFrame:
    """The texts under their row keys, for operators that tell documents apart by doc_id."""
    return keyed.select(F.col("row_key").alias("doc_id"), "doc.text")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows less the given row keys; texts are shuffled only if those are very many."""
    return keyed.join(broadcast_if_small(checkpointed(dropped)), "row_key", "left_anti").select("doc.*")


def _first_of_each(keyed: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Keep one row of each group (row_key, group): the first by ``order``, then by doc_id, then as stored."""
    doc_id = F.col("doc.doc_id").cast("bigint")
    rank = F.struct(*order, doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row_key")
    members = checkpointed(keyed.select("row_key", rank.alias("rank")).join(groups, "row_key"))
    first = members.groupBy("group").agg(F.min("rank").alias("first")).select("first.row_key")
    return _without(keyed, members.select("row_key").join(first, "row_key", "left_anti"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as of empty texts and those without letters."""
    return language.keep_identified(docs, language.train(docs.where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest, then the one with the smallest doc_id."""
    keyed = _keyed(docs)
    copies = exact_dedup.exact_duplicates(_texts(keyed)).where("group_size > 1")
    return _first_of_each(keyed, copies.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")),
                          (-F.coalesce(F.length("doc.text"), F.lit(0))).alias("longest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = near_dedup.near_duplicates(_texts(keyed))
    return _first_of_each(keyed, groups.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontaminate.contaminated_words(_texts(keyed), benchmark).where("contaminated")
    return _without(keyed, leaks.select(F.col("doc_id").alias("row_key")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the remaining documents' tokens into sequences mixed from all sources; an empty text is its end token."""
    return packing.packed_pieces(docs, packing.default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), new_work_path(spark, name.replace(" ", "-")))
    return docs
