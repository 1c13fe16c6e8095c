"""Exact deduplication by chunk recipes.

A text's normal form (white space deleted) is cut into chunks where its own
content says so. Chunks are named by short identifiers, which are checked
against SHA-256 digests over the whole corpus; a text is then the ordered list
of its chunks' identifiers, and texts are equal when the lists are. Only
identifiers move between machines, never the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import byte_codes, range_hashes
from vitrine.session import broadcast_if_small, checkpointed

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MEAN_CHUNK = 4096  # bytes, a power of two
LEAST_CHUNK = 1024
CUT_CONTEXT = 32  # bytes before a cut that decide on it

_CODES = byte_codes(fold_case=False)
_RECIPES = ("doc_id bigint, n_chars bigint, text_sha256 string, "
            "ids array<bigint>, digests array<binary>")


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end: at bytes whose preceding context hashes to a cut."""
    if len(data) <= LEAST_CHUNK:
        return [len(data)] if data else []
    values = _CODES[np.frombuffer(data, np.uint8)]
    end = np.arange(CUT_CONTEXT, len(data))
    cuts = end[range_hashes(values, end - CUT_CONTEXT, end) % np.uint64(MEAN_CHUNK) == 0]
    ends, last = [], 0
    while True:
        at = np.searchsorted(cuts, last + LEAST_CHUNK)
        if at == len(cuts):
            return [*ends, len(data)]
        last = int(cuts[at])
        ends.append(last)


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, digests, whole = [], [], []
        for text in batch.column("text").cast(pa.large_binary()):
            data = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(None, WHITE_SPACE)
            whole.append(hashlib.sha256(data).hexdigest())
            ends = chunk_ends(data)
            chunks = [data[a:b] for a, b in zip([0, *ends], ends)]
            ids.append([xxhash.xxh3_64_intdigest(c) - (1 << 63) for c in chunks])
            digests.append([hashlib.sha256(c).digest() for c in chunks])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64()),
             pa.array(whole, pa.string()), pa.array(ids, pa.list_(pa.int64())),
             pa.array(digests, pa.list_(pa.binary()))],
            names=["doc_id", "n_chars", "text_sha256", "ids", "digests"])


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Each document's list of verified chunk identifiers.

    An identifier that stands for two different chunks anywhere in the corpus is
    not trusted: documents holding it carry their chunks' digests in ``strict``.
    """
    recipes = checkpointed(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_recipes, _RECIPES))
    chunks = recipes.select("doc_id", F.explode(F.arrays_zip("ids", "digests")).alias("c")).select(
        "doc_id", "c.ids", "c.digests")
    clashing = chunks.groupBy("ids").agg(F.min("digests").alias("a"), F.max("digests").alias("b")).where("a <> b")
    clashing = broadcast_if_small(checkpointed(clashing.select("ids")))  # next to none at 64 bits
    unsafe = chunks.join(clashing, "ids", "left_semi").select("doc_id").distinct().withColumn("unsafe", F.lit(True))
    return recipes.join(unsafe, "doc_id", "left").select(
        "doc_id", "n_chars", "text_sha256", "ids",
        F.when(F.col("unsafe"), F.col("digests")).otherwise(F.array().cast("array<binary>")).alias("strict"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when identical without white space; a null text counts as
    empty, and all empty texts form one group. The longest original text stays
    (in code points), then the smallest doc_id. Rows that share a doc_id share
    their fate; a row without doc_id stays only if no other row of its group
    has one. Other columns of ``docs`` are ignored, an empty table gives none.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    recipes = checkpointed(chunk_recipes(docs).withColumn("key", F.xxhash64("ids", "strict")))
    key = ["key", "ids", "strict"]
    best = F.max(F.struct("n_chars", F.col("doc_id").isNotNull().alias("named"), -F.col("doc_id")))
    # Groups are small rows, combined before the shuffle; single documents need no partner.
    groups = checkpointed(recipes.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), best.alias("best"))
                          .where("n > 1").select(*key, "n", (-F.col("best.col3")).alias("best_id")))
    joined = recipes.join(groups, key, "left")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
