"""Benchmark decontamination by winnowed fingerprints.

Of every ten consecutive words, the smallest hash of five consecutive words is
a fingerprint. Two texts that share ten words therefore share a fingerprint
inside them. Training fingerprints are joined with those of the benchmark, and
each hit is extended word by word in both directions to see whether a whole
window is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import (
    byte_codes, gram_hashes, joined_bytes, listed, range_hashes, slices, sliding_min, word_bounds,
)
from vitrine.session import broadcast_if_small, checkpointed

WINDOW = 10  # words that must be shared
GRAM = 5  # words of a fingerprint
SLOTS = 1 << 20  # size of the filter that marks which fingerprints the benchmark has

_CODES = byte_codes(fold_case=True)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
_BEFORE = WINDOW - GRAM  # words kept on the left of a fingerprint


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts = joined_bytes(texts)
    begin, end, first = word_bounds(data, starts, _IN_WORD)
    return range_hashes(_CODES[data], begin, end), first


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the five-word runs that are smallest in some window."""
    grams, width = gram_hashes(words, GRAM), WINDOW - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), grams[:0]
    least = sliding_min(grams, width)
    pad = np.zeros(width - 1, np.uint64)
    highest = ~sliding_min(~np.concatenate((pad, least, pad)), width)
    at = np.flatnonzero(grams == highest)
    return at, grams[at]


def _contexts(words: np.ndarray, at: np.ndarray, outside: int) -> pa.Array:
    """The words around each position: some before it, a window from it on.

    ``outside`` stands for missing words; documents and items use different
    values, so the edges of two texts never count as a shared word.
    """
    padded = np.pad(words, (_BEFORE, WINDOW), constant_values=outside)
    taken = padded[at[:, None] + np.arange(_BEFORE + WINDOW)].view(np.int64)
    return listed(pa.array(taken.ravel()), np.full(len(at), _BEFORE + WINDOW))


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An item's fingerprints; an item shorter than a window is one fingerprint of its own length."""
    for batch in batches:
        for row in range(len(batch)):
            words = _words(batch.column("text").slice(row, 1))[0][:-1]
            size = min(len(words), WINDOW)
            if not size:
                continue
            at, prints = winnowed(words) if size == WINDOW else (np.zeros(1, np.int64), gram_hashes(words, size))
            n = len(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").slice(row, 1).take(pa.array(np.zeros(n, np.int64))),
                 pa.array(np.full(n, size, np.int32)), pa.array(prints.view(np.int64)), _contexts(words, at, outside=0)],
                names=["item", "size", "print", "theirs"])


def _document_prints(marked: dict[int, np.ndarray]):
    """Per document its word count and those fingerprints that the benchmark may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                words, first = _words(part.column("text"))
                found = []
                for size, slots in marked.items():
                    at, prints = winnowed(words) if size == WINDOW else (None, gram_hashes(words, size))
                    hit = np.flatnonzero(slots[prints % np.uint64(SLOTS)])
                    found.append((hit if at is None else at[hit], prints[hit], np.full(len(hit), size, np.int32)))
                at, prints, sizes = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in
                                     (zip(*found) if found else ((), (), ())))
                order = np.argsort(at, kind="stable")
                at, prints, sizes = at[order], prints[order], sizes[order]
                doc = np.searchsorted(first, at, side="right") - 1
                hits = pa.StructArray.from_arrays(
                    [pa.array(sizes.astype(np.int32)), pa.array(prints.astype(np.uint64).view(np.int64)),
                     pa.array((at - first[doc]).astype(np.int32)), _contexts(words, at, outside=1)],
                    names=["size", "print", "at", "ours"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(np.diff(first) - 1),
                     listed(hits, np.bincount(doc, minlength=len(part)))],
                    names=["row", "doc_id", "n_words", "hits"])

    return run


def _equal_run(low: int, high: int, step: int) -> F.Column:
    """How many words agree from context position ``low`` towards ``high``."""
    agree = F.lit(0)
    for i in range(high - step, low - step, -step):
        agree = F.when(F.col("ours")[i] == F.col("theirs")[i], agree + 1).otherwise(0)
    return agree


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words lie in passages of the benchmark.

    Words are runs of letters and digits, A-Z read as a-z. A word is hit when it
    lies in ten consecutive words that an item has too; an item with fewer words
    must occur whole. Null or empty texts have no words, on either side. Items
    with equal text are searched once, and each item_id counts once; rows of
    ``docs`` are independent, whatever their doc_id. Other columns are ignored.

    Columns: doc_id, n_words, n_hit, items (ids as strings, sorted), contaminated.
    """
    spark = docs.sparkSession
    texts = benchmark.where(F.length("text") > 0).groupBy("text").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    texts = checkpointed(texts.withColumn("item", F.monotonically_increasing_id()))
    prints = checkpointed(texts.select("item", "text").mapInArrow(
        _item_prints, "item bigint, size int, print bigint, theirs array<bigint>"))
    # At most SLOTS numbers for each of ten sizes, however large the benchmark.
    slots = prints.select("size", F.expr(
        f"cast((print & {SLOTS - 1}) as int)").alias("slot")).distinct().toPandas()
    marked = {int(size): np.bincount(group, minlength=SLOTS).astype(bool)
              for size, group in slots.groupby("size")["slot"]}
    shared = spark.sparkContext.broadcast(marked)

    def document_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _document_prints(shared.value)(batches)

    rows = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                                    "text").mapInArrow(
        document_prints, "row bigint, doc_id bigint, n_words bigint, "
                         "hits array<struct<size:int, print:bigint, at:int, ours:array<bigint>>>"))
    met = rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(
        broadcast_if_small(prints, 200_000), ["size", "print"])
    spans = met.select(
        "row", "item", "size", "at", _equal_run(_BEFORE - 1, -1, -1).alias("left"),
        _equal_run(_BEFORE, _BEFORE + WINDOW, 1).alias("right")).where("left + right >= size")
    hit_words = spans.select("row", (F.col("at") - F.col("left")).alias("begin"),
                             (F.col("at") + F.col("right")).alias("end")).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, s: F.struct(F.greatest(a["upto"], s["end"]).alias("upto"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["begin"]))).alias("n")),
        lambda a: a["n"])
    items = spans.select("row", "item").distinct().join(texts.select("item", "item_ids"), "item").groupBy("row").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items"))
    none = F.array().cast("array<string>")
    return (rows.select("row", "doc_id", "n_words").join(hit_words.select("row", covered.alias("n_hit")), "row", "left")
            .join(items, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.col("n_hit").isNotNull().alias("contaminated")))
