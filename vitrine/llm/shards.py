"""Sharding by a k-d tree over document metadata.

The tree splits all documents at weighted medians (weight: stored bytes) along
the dimension in which a node is widest, until each leaf holds its share of the
bytes. Medians are found by summing bytes in ever finer ranges, for all nodes
of a level at once: the documents stay where they are, and only a bounded number
of sums per node reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.layout import running_total
from vitrine.session import checkpointed

ROW_OVERHEAD = 8  # bytes a row takes besides its text
BINS = 4096  # ranges per node and pass
TOLERANCE = 250  # a split may miss its weight by this fraction of a leaf
AXES = ["k0", "k1", "k2", "k3"]  # length, id, source, language
_SPAN = 31  # bits of a coordinate; a key's low 32 bits order rows with equal coordinates


@dataclass
class Node:
    """A leaf (``cut`` is None) or a split of its shards at ``cut`` along ``axis``."""

    shards: int
    axis: int = 0
    cut: int | None = None
    low: Node | None = None
    high: Node | None = None

    def leaves(self) -> list[Node]:
        return [self] if self.cut is None else self.low.leaves() + self.high.leaves()

    def place(self, keys: np.ndarray) -> np.ndarray:
        """The number of the leaf that each row of ``keys`` falls into, from the left."""
        if self.cut is None:
            return np.zeros(len(keys), np.int64)
        low, leaf = keys[:, self.axis] < self.cut, np.empty(len(keys), np.int64)
        leaf[low] = self.low.place(keys[low])
        leaf[~low] = self.high.place(keys[~low]) + len(self.low.leaves())
        return leaf


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(k).to_numpy() for k in AXES])


def _with_keys(rows: DataFrame) -> DataFrame:
    """Add a key per dimension: its value on a common scale, then a hash of the row."""
    values = [F.ln("size"), F.coalesce("doc_id", F.lit(0)).cast("double"),
              *[F.crc32(F.coalesce(c, F.lit("")).cast("binary")).cast("double") for c in ("source", "lang")]]
    rows = rows.select("*", *[v.alias(f"v{i}") for i, v in enumerate(values)])
    ends = rows.agg(*[f(f"v{i}") for i in range(len(values)) for f in (F.min, F.max)]).first()
    tie, keys = F.xxhash64("row").bitwiseAND(0xFFFFFFFF), []
    for i, name in enumerate(AXES):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        scaled = (F.col(f"v{i}") - low) / F.lit((high - low) or 1.0) * F.lit(float((1 << _SPAN) - 1))
        keys.append((F.shiftleft(scaled.cast("bigint"), 32) + tie).alias(name))
    return rows.select("row", "doc_id", "size", "text_crc32", *keys)


def _node_extents(rows: DataFrame, root: Node) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Bytes, and the least and greatest key of each dimension, for every leaf with rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, size = _keys(batch), batch.column("size").to_numpy()
            leaf = root.place(keys)
            found = [(i, int(size[leaf == i].sum()), keys[leaf == i].min(axis=0), keys[leaf == i].max(axis=0))
                     for i in np.unique(leaf)]
            yield pa.RecordBatch.from_pydict(
                {"leaf": [int(f[0]) for f in found], "size": [f[1] for f in found],
                 "low": [f[2].tolist() for f in found], "high": [f[3].tolist() for f in found]},
                schema=pa.schema([("leaf", pa.int64()), ("size", pa.int64()),
                                  ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))

    ends = rows.select("size", *AXES).mapInArrow(run, "leaf bigint, size bigint, low array<bigint>, high array<bigint>")
    sides = [f(F.col(side)[i]) for side, f in (("low", F.min), ("high", F.max)) for i in range(len(AXES))]
    return {r[0]: (r[1], np.array(r[2:2 + len(AXES)]), np.array(r[2 + len(AXES):]))
            for r in ends.groupBy("leaf").agg(F.sum("size"), *sides).collect()}


def _range_sums(rows: DataFrame, root: Node, ranges: dict[int, tuple[int, int, int, int]]) -> dict[int, np.ndarray]:
    """Bytes in each of the equal ranges that (axis, low, high, step) cuts a leaf into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((max(ranges) + 1) * BINS, np.int64)
        for batch in batches:
            keys, size = _keys(batch), batch.column("size").to_numpy()
            leaf = root.place(keys)
            for i, (axis, low, high, step) in ranges.items():
                own = (leaf == i) & (keys[:, axis] >= low) & (keys[:, axis] < high)
                np.add.at(sums, i * BINS + (keys[own, axis] - low) // step, size[own])
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], names=["bin", "size"])

    found = rows.select("size", *AXES).mapInArrow(run, "bin bigint, size bigint").groupBy("bin").agg(
        F.sum("size").alias("size")).collect()
    sums = np.zeros((max(ranges) + 1, BINS), np.int64)
    for r in found:
        sums[r["bin"] // BINS, r["bin"] % BINS] = r["size"]
    return {i: sums[i] for i in ranges}


def _split_leaves(rows: DataFrame, root: Node) -> None:
    """Split every leaf that stands for several shards at its weighted median."""
    extents, leaves = _node_extents(rows, root), root.leaves()
    want, ranges, cuts = {}, {}, {i: (0, 0) for i, leaf in enumerate(leaves) if leaf.shards > 1}
    for i, (size, low, high) in extents.items():
        if leaves[i].shards > 1:
            axis = int(np.argmax(high - low))
            want[i] = size * (leaves[i].shards // 2) // leaves[i].shards
            ranges[i] = (axis, int(low[axis]), int(high[axis]) + 1, -(-int(high[axis] + 1 - low[axis]) // BINS))
    while ranges:
        for i, sums in _range_sums(rows, root, ranges).items():
            axis, low, _, step = ranges.pop(i)
            upto = np.cumsum(sums)
            at = int(np.searchsorted(upto, want[i], side="right"))
            want[i] -= int(upto[at - 1]) if at else 0
            low += at * step
            if step == 1 and at < BINS and 2 * want[i] > sums[at]:
                low += 1  # the row at the median is nearer to the lower side
            cuts[i] = (axis, low)
            if step > 1 and want[i] > extents[i][0] // leaves[i].shards // TOLERANCE:
                ranges[i] = (axis, low, low + step, -(-step // BINS))
    for i, (axis, cut) in cuts.items():
        left = leaves[i].shards // 2
        leaves[i].low, leaves[i].high = Node(left), Node(leaves[i].shards - left)
        leaves[i].axis, leaves[i].cut = axis, cut


def kd_shards(docs: DataFrame, n_shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, alike documents together.

    Give the number of shards or the bytes each should hold. A row's size is its
    text's UTF-8 length (a null text has none) plus 8. Rows with equal metadata,
    copies and a source of any size are split by a hash of the row, so no group
    is too large for a shard. An empty table gives no rows. Missing ``source``
    or ``lang`` values count as one value of their own.

    Columns: doc_id, size, text_crc32 (of the UTF-8 bytes), shard, slot (0, 1, ... in each shard).
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       (F.octet_length(data) + ROW_OVERHEAD).cast("bigint").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    rows = checkpointed(_with_keys(checkpointed(rows)))
    if n_shards is None:
        n_shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    root = Node(n_shards)
    while any(leaf.shards > 1 for leaf in root.leaves()):
        _split_leaves(rows, root)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array(root.place(_keys(batch)).astype(np.int32))
            kept = [batch.column(c) for c in ("row", "doc_id", "size", "text_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, shard, pa.array(np.ones(len(batch), np.int64))],
                                             names=["row", "doc_id", "size", "text_crc32", "shard", "one"])

    placed = rows.mapInArrow(place, "row bigint, doc_id bigint, size bigint, text_crc32 bigint, shard int, one bigint")
    counted = running_total(placed, [F.col("shard"), F.col("row")], "one", "position")
    first = counted.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return counted.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
