"""Removal of passages that an earlier document has too.

Two equal windows of fifty words have the same smallest eight-word hash, their
anchor. Consecutive windows with one anchor form a region of a document. Only
anchors found in two documents matter; their distinct regions are dealt to
shards by anchor, so equal windows always meet. Each shard builds a compressed
FM-index of its regions and streams them through backward search, which tells
for every window the earliest document that holds it. Copies of a region are
taken together beforehand and share its answer. An anchor with more regions than
a shard can hold (a notice that countless documents carry, each in surroundings
of its own) is split further: the windows that several of its regions hold are
dealt to shards by a hash of their own, and searched there in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.fm_index import WINDOW, FmIndex
from vitrine.llm.text_arrays import (
    byte_codes, gram_hashes, joined_bytes, listed, range_hashes, slices, sliding_min, word_bounds,
)
from vitrine.session import broadcast_if_small, checkpointed

ANCHOR = 8  # words whose hash names a window
REGION_WINDOWS = 64  # a longer region (repetitive text) is cut
SHARD_WORDS = 400_000

_CODES = byte_codes(fold_case=False)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[*b" \t\n\x0b\x0c\r"]] = False


def _sha(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _regions(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words per text; then text, anchor, content hash, first window and windows of each region."""
    data, starts = joined_bytes(texts)
    begin, end, first = word_bounds(data, starts, _IN_WORD)
    words, n_words = range_hashes(_CODES[data], begin, end), np.diff(first) - 1
    if len(words) < WINDOW:
        return n_words, *(np.zeros(0, np.int64),) * 5
    anchors = sliding_min(gram_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))[:len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + WINDOW <= first[doc + 1] - 1)
    if not len(inside):
        return n_words, *(np.zeros(0, np.int64),) * 5
    own, of = anchors[inside], doc[inside]
    start = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (of[1:] != of[:-1]))))
    size = np.diff(np.append(start, len(inside)))
    pieces = -(-size // REGION_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + nth * REGION_WINDOWS
    size = np.minimum(np.repeat(size, pieces) - nth * REGION_WINDOWS, REGION_WINDOWS)
    at = inside[start]
    content = range_hashes(words, at, at + size + WINDOW - 1)
    return n_words, of[start], own[start].view(np.int64), content.view(np.int64), at - first[of[start]], size


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            n_words, doc, anchor, content, start, size = _regions(part.column("text"))
            regions = pa.StructArray.from_arrays(
                [pa.array(anchor), pa.array(content), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))],
                names=["anchor", "content", "start", "size"])
            whole = [_sha(t.as_buffer().to_pybytes().split() if t.is_valid else [])
                     for t in part.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(n_words), pa.array(whole),
                 listed(regions, np.bincount(doc, minlength=len(part)))],
                names=["doc_id", "text_key", "n_words", "whole_sha256", "regions"])


def _region_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the regions asked for, joined by a space."""
    for batch in batches:
        for row in range(len(batch)):
            words = batch.column("text")[row].as_py().encode().split()
            asked = batch.column("asked").slice(row, 1).flatten()
            anchor, content, start, size = (asked.field(i) for i in range(4))
            texts = [b" ".join(words[a:a + n + WINDOW - 1]) for a, n in zip(start.to_pylist(), size.to_pylist())]
            owner = batch.column("doc_id").slice(row, 1).take(pa.array(np.zeros(len(texts), np.int64)))
            yield pa.RecordBatch.from_arrays([anchor, content, owner, pa.array(texts, pa.binary())],
                                             names=["anchor", "content", "doc_id", "words"])


def _search_shard(shard: pa.Table) -> pa.Table:
    """For every region of a shard, the earliest document of its windows, as runs of windows."""
    shard = shard.combine_chunks()
    data, starts = joined_bytes(shard.column("words").chunk(0))
    begin, end, first = word_bounds(data, starts, _IN_WORD)
    text = np.unique(range_hashes(_CODES[data], begin, end), return_inverse=True)[1] + 1
    text[first[1:] - 1] = 0  # borders end the passages
    region = np.repeat(np.arange(len(shard)), np.diff(first))
    owner = shard.column("doc_id").to_numpy()
    found = FmIndex(text).earliest(first[:-1], np.diff(first) - 1, text, owner[region])
    at = np.flatnonzero(found >= 0)
    new = np.concatenate(([True], (found[at][1:] != found[at][:-1]) | (region[at][1:] != region[at][:-1])))
    run = np.flatnonzero(new)
    low, size, of = at[run], np.diff(np.append(run, len(at))), region[at[run]]
    low = low - first[of]
    parts = pa.StructArray.from_arrays(
        [pa.array(low.astype(np.int32)), pa.array((low + size).astype(np.int32)), pa.array(found[at[run]])],
        names=["low", "high", "earliest"])
    return pa.table({"anchor": shard.column("anchor"), "content": shard.column("content"),
                     "parts": listed(parts, np.bincount(of, minlength=len(shard)))})


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the regions given, by its hash and its place in the region."""
    for batch in batches:
        data, starts = joined_bytes(batch.column("words"))
        begin, end, first = word_bounds(data, starts, _IN_WORD)
        count = np.diff(first) - WINDOW
        region = np.repeat(np.arange(len(batch)), count)
        low = np.arange(len(region)) - np.repeat(np.cumsum(count) - count, count)
        at = first[region] + low
        windows = range_hashes(range_hashes(_CODES[data], begin, end), at, at + WINDOW)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(region)) for c in ("anchor", "content", "doc_id")),
             pa.array(low.astype(np.int32)), pa.array(windows.view(np.int64))],
            names=["anchor", "content", "doc_id", "low", "window"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in the given spans and digest the rest."""
    for batch in batches:
        removed, digests = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words, kept, upto = text.encode().split(), [], 0
            for span in spans:
                kept += words[upto:span["begin"]]
                upto = max(upto, span["end"])
            kept += words[upto:]
            removed.append(len(words) - len(kept))
            digests.append(_sha(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(digests)],
            names=["doc_id", "text_key", "n_removed", "kept_sha256"])


def _with_texts(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Join ``rows`` with their documents' texts; texts that no row asks for stay where they are."""
    key, rows = ["doc_id", "text_key"], checkpointed(rows)
    return source.join(broadcast_if_small(rows.select(key)), key, "left_semi").join(rows, key)


def removed_passages(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per document: how many words go because an earlier document has them.

    Words are what white space separates, unchanged. A word goes when it lies in
    fifty consecutive words of its document that a document with a smaller doc_id
    holds too; all comparisons are made on the texts as given. A null text has no
    words, a text under fifty words loses none, and rows without doc_id neither
    lose words nor cost others any. Repeated rows fare alike. Other columns are
    ignored. ``shard_words`` is about what one task indexes; it doesn't change results.

    Columns: doc_id, n_words, n_removed, kept_sha256 (of the kept words, joined by a space).
    """
    source = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"))
    scanned = checkpointed(source.mapInArrow(
        _scan, "doc_id bigint, text_key bigint, n_words bigint, whole_sha256 string, "
               "regions array<struct<anchor:bigint, content:bigint, start:int, size:int>>"))
    spots = scanned.where("doc_id is not null").select("doc_id", "text_key", F.explode("regions").alias("r")).select(
        "doc_id", "text_key", "r.*")
    # Most anchors occur in one document; the rest is all that moves from here on.
    repeated = spots.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    spots = checkpointed(spots.join(checkpointed(repeated.select("anchor")), "anchor", "left_semi"))
    wanted = checkpointed(spots.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "text_key", "start", "size")).alias("first")).select("anchor", "content", "first.*"))
    words = F.sum(F.col("size") + WINDOW)
    crowded = checkpointed(wanted.groupBy("anchor").agg(words.alias("n")).where(F.col("n") > shard_words).select("anchor"))

    def texts_of(some: DataFrame) -> DataFrame:
        asked = some.groupBy("doc_id", "text_key").agg(
            F.collect_list(F.struct("anchor", "content", "start", "size")).alias("asked"))
        return _with_texts(source, asked).mapInArrow(
            _region_words, "anchor bigint, content bigint, doc_id bigint, words binary")

    def search(some: DataFrame) -> DataFrame:
        shards = max(1, -(-(some.agg(words).first()[0] or 0) // shard_words))
        return checkpointed(texts_of(some).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
            _search_shard, "anchor bigint, content bigint, parts array<struct<low:int, high:int, earliest:bigint>>"))

    found = search(wanted.join(broadcast_if_small(crowded), "anchor", "left_anti"))
    if not crowded.isEmpty():
        rest = checkpointed(wanted.join(broadcast_if_small(crowded), "anchor", "left_semi"))
        windows = checkpointed(texts_of(rest).mapInArrow(
            _single_windows, "anchor bigint, content bigint, doc_id bigint, low int, window bigint"))
        # Equal windows are combined before they move; one that only one region holds needs no search.
        shared = windows.groupBy("window").agg(
            F.min(F.struct("doc_id", "anchor", "content", "low")).alias("w"), F.count(F.lit(1)).alias("n")).where("n > 1")
        alone = checkpointed(shared.select("window", "w.anchor", "w.content", "w.low").join(rest, ["anchor", "content"]).select(
            F.col("window").alias("anchor"), F.col("window").alias("content"), "doc_id", "text_key",
            (F.col("start") + F.col("low")).alias("start"), F.lit(1).alias("size")))
        earliest = search(alone).select(F.col("anchor").alias("window"), F.col("parts")[0]["earliest"].alias("earliest"))
        part = F.struct("low", (F.col("low") + 1).alias("high"), F.coalesce("earliest", "doc_id").alias("earliest"))
        found = found.union(checkpointed(windows.join(broadcast_if_small(earliest), "window", "left").groupBy(
            "anchor", "content").agg(F.collect_list(part).alias("parts"))))
    spans = spots.join(found, ["anchor", "content"]).select(
        "doc_id", "text_key", "start", F.explode("parts").alias("p")).where("p.earliest < doc_id").groupBy(
        "doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct(
            (F.col("start") + F.col("p.low")).alias("begin"),
            (F.col("start") + F.col("p.high") + (WINDOW - 1)).alias("end")))).alias("spans"))
    cut = _with_texts(source, spans).mapInArrow(
        _without, "doc_id bigint, text_key bigint, n_removed bigint, kept_sha256 string").dropDuplicates(
        ["doc_id", "text_key"])
    return scanned.join(cut, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
