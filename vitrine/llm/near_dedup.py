"""Near-duplicate groups by SimHash, searched through an index of positional bytes.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most
three bits share at least five bytes at the same positions. The fourteen sets
of four positions whose numbers XOR to zero hold every set of three positions
exactly once, so whichever three bytes differ, one of the sets avoids them:
such a pair meets in the index under four equal positional bytes. Pairs that
meet are tallied (shared positional bytes), kept from five on, and verified by
their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.session import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
LEAST_SHARED_BYTES = 8 - MAX_DISTANCE
BLOCK = 2048  # fingerprints compared at once; larger lists are split into blocks
SEED = 42

_BYTE_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


_MASKS = [_signed(sum(0xFF << (8 * p) for p in s)) for s in _BYTE_SETS]


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text's lower-cased word shingles (0 without words)."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest, seed = xxhash.xxh64_digest, SEED
    hashes = b"".join([digest(line[a:b], seed) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(rows), 16_384):
        counts += np.unpackbits(rows[at:at + 16_384], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint ``fp`` as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_signed(simhash(t.as_buffer().to_pybytes() if t.is_valid else None, width))
                      for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())],
                                             names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fp bigint")


def spanning_links(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near pairs among ``members``: each to the first of its component."""
    near = np.zeros((len(members), len(members)), bool)
    for at in range(0, len(members), 256):
        differ = members[at:at + 256, None] ^ members[None, :]
        shared = (differ[..., None].view(np.uint8) == 0).sum(axis=-1, dtype=np.uint8)
        near[at:at + 256] = (shared >= LEAST_SHARED_BYTES) & (np.bitwise_count(differ) <= MAX_DISTANCE)
    left, right, free = [], [], np.ones(len(members), bool)
    for root in range(len(members)):
        if not free[root]:
            continue
        free[root] = False
        edge = np.flatnonzero(near[root] & free)
        while len(edge):
            free[edge] = False
            left.append(edge)
            right.append(np.full(len(edge), root))
            edge = np.flatnonzero(near[edge].any(axis=0) & free)
    if not left:
        return members[:0], members[:0]
    return members[np.concatenate(left)], members[np.concatenate(right)]


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [spanning_links(np.asarray(row.values, dtype=np.int64)) for row in batch.column("members")]
        u, v = (np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (u, v) that connect every two of the distinct fingerprints ``fp`` within the distance.

    A list with more than ``BLOCK`` members is dealt into blocks and every two
    blocks are compared in a task of their own, so no list is too long for one
    task and no pair is left out. A list yields fewer links than it has members.
    """
    masks = F.array(*[F.lit(m) for m in _MASKS])
    postings = distinct.select("fp", F.posexplode(masks).alias("set", "mask")).select(
        "set", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes"), "fp")
    lists = checkpointed(postings.groupBy("set", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK)
    shared = postings.join(lists, ["set", "bytes"]).select(
        "set", "bytes", "fp", F.pmod(F.xxhash64("fp"), blocks).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    members = shared.groupBy("set", "bytes", F.least("own", "other").alias("i"),
                             F.greatest("own", "other").alias("j")).agg(F.collect_list("fp").alias("members"))
    return members.select("members").mapInArrow(_link_lists, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its fingerprint and the smallest doc_id of its component.

    Documents are linked when their fingerprints differ in at most three bits; a
    component is all that links reach. A text without words (null or empty too)
    has fingerprint zero and is linked like any other. Equal fingerprints are
    taken together first, so copies cost one row however many there are. Rows
    with equal doc_id each give a row; a null doc_id is never a component's name
    unless all its members lack one. Other columns are ignored.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    marked = checkpointed(fingerprints(docs, width))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    links = connected_components(fingerprint_links(distinct.select("fp")))
    rooted = distinct.join(links.select(F.col("u").alias("fp"), F.col("v").alias("root")), "fp", "left")
    rooted = checkpointed(rooted.withColumn("root", F.coalesce("root", "fp")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = checkpointed(rooted.join(names, "root").select("fp", "component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
