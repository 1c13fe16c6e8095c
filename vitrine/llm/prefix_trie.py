"""The trie of conversation beginnings, built in sorted shards.

Conversations are range-partitioned and sorted by their path, the sequence of
their turns' keys. Only the beginnings shared by neighbouring shards, the
skeleton, can have members in several shards; their trie is broadcast. Every
other node is finished by the one shard that holds it, in a single pass over
sorted paths. Skeleton nodes leave partial sums per shard, which are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.turns import ORDER, keyed_turns
from vitrine.session import checkpointed

KEY = 20  # bytes a turn takes in a path: a 16-byte digest of role and text, 4 bytes of text length
ROWS = 20_000  # rows per output batch

_PARTS = ("shard int, node int, parent int, conv_id bigint, depth bigint, parent_conv_id bigint, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint, ends array<bigint>")
_NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]


class PrefixTrie(NamedTuple):
    """``nodes``: one row per distinct beginning. ``ends``: which conversations end there.

    A node is named by its smallest member and its depth. ``ends`` lists members
    in ascending order; a list that spans shards is split into rows numbered by ``part``.
    """

    nodes: DataFrame  # conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars
    ends: DataFrame  # conv_id, depth, part, conv_ids


class Skeleton:
    """The trie of the beginnings that cross a border between shards.

    It holds at most one shared path per border, so it is bounded by the number of shards.
    """

    def __init__(self, edges: list[tuple[bytes, bytes]]) -> None:
        """``edges``: the first and last path of every shard, in order."""
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents: list[int | None] = []
        self.lengths: list[int] = []
        for (_, last), (first, _) in zip(edges, edges[1:]):
            if not self.parents:
                self._add(None, 0)
            node = 0
            for at in range(0, shared_bytes(last, first), KEY):
                turn = first[at:at + KEY]
                known = self.children.get((node, turn))
                if known is None:
                    known = self.children[node, turn] = self._add(node, text_length(turn))
                node = known

    def _add(self, parent: int | None, length: int) -> int:
        self.parents.append(parent)
        self.lengths.append(length)
        return len(self.parents) - 1

    def combine(self, sums: dict[int, tuple[int, int, int, int, int]]) -> list[tuple]:
        """Finish all skeleton nodes from (smallest id, members, children, leaves, saved) outside the skeleton."""
        total = {n: list(s) for n, s in sums.items()}
        depth = []
        for parent in self.parents:
            depth.append(0 if parent is None else depth[parent] + 1)
        for node in reversed(range(len(self.parents))):  # children come after their parents
            own, parent = total[node], self.parents[node]
            own[3] = own[3] if own[2] else 1
            own[4] += (own[1] - 1) * self.lengths[node]
            if parent is not None:
                above = total[parent]
                above[2:] = above[2] + 1, above[3] + own[3], above[4] + own[4]
        return [(node, total[node][0], depth[node], None if parent is None else total[parent][0], *total[node][1:])
                for node, parent in enumerate(self.parents)]


def shared_bytes(a: bytes, b: bytes) -> int:
    """The length of the longest common beginning of two paths, in whole turns."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * KEY:middle * KEY] == b[low * KEY:middle * KEY]:
            low = middle
        else:
            high = middle - 1
    return low * KEY


def text_length(turn: bytes) -> int:
    return int.from_bytes(turn[-4:], "big")


class _Open:
    """A node on the current path, with what is known of its subtree so far."""

    __slots__ = ("node", "length", "least", "members", "children", "leaves", "saved", "ends", "finished")

    def __init__(self, node: int | None, length: int) -> None:
        self.node, self.length = node, length
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[int] = []
        self.finished: list[tuple] = []  # children that wait for this node's smallest member


def _close(path: list[_Open], shard: int) -> list[tuple]:
    """Take the deepest node off the path; returns the rows that are now complete."""
    done = path.pop()
    depth, parent = len(path), path[-1] if path else None
    rows = [(shard, None, done.node, *row[:2], None if done.node is not None else done.least, *row[2:])
            for row in done.finished]
    if parent and (parent.least is None or done.least < parent.least):
        parent.least = done.least
    if parent:
        parent.members += done.members
    if done.node is not None:  # a skeleton node: other shards may add to it
        rows.append((shard, done.node, None, done.least, depth, None, done.members,
                     done.children, done.leaves, done.saved, done.ends))
        return rows
    done.leaves = done.leaves or 1
    done.saved += (done.members - 1) * done.length
    row = (done.least, depth, done.members, done.children, done.leaves, done.saved, done.ends)
    if parent is None:
        return [*rows, (shard, None, None, *row[:2], None, *row[2:])]
    parent.children += 1
    parent.leaves += done.leaves
    parent.saved += done.saved
    parent.finished.append(row)
    return rows


def _shard_nodes(children: dict[tuple[int, bytes], int], rooted: bool):
    """A pass over one shard's sorted paths that keeps only the current path's nodes open."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, before, out, shard = [], b"", [], 0
        for batch in batches:
            for shard, conv, turns in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path"))):
                if not path:
                    path.append(_Open(0 if rooted else None, 0))
                shared = shared_bytes(before, turns)
                while len(path) - 1 > shared // KEY:
                    out += _close(path, shard)
                for at in range(shared, len(turns), KEY):
                    turn, above = turns[at:at + KEY], path[-1].node
                    path.append(_Open(None if above is None else children.get((above, turn)), text_length(turn)))
                top, before = path[-1], turns
                top.ends.append(conv)
                top.members += 1
                top.least = conv if top.least is None else min(top.least, conv)
                if len(out) >= ROWS:
                    yield _part(out)
                    out = []
        while path:
            out += _close(path, shard)
        yield _part(out)

    return nodes


_ARROW = pa.schema([(name, {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.list_(pa.int64())))
                    for name, kind in (column.split() for column in _PARTS.split(", "))])


def _part(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _ARROW]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path: its turns' keys in order, 20 bytes each; texts do not move between machines."""
    length = F.lpad(F.hex(F.length("text")), 8, "0")
    rows = keyed_turns(turns).select("conv_id", F.struct(*ORDER[:-1], F.concat("key", length).alias("key")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["key"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """All distinct beginnings of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for one sequence of d turns; conversations starting with
    it are its members. The root has depth 0 and no parent. ``n_leaves`` counts the
    childless nodes of its subtree, itself included; ``saved_chars`` the characters
    that need not be processed again there when each node's last text is read once.

    Turns are ordered by number, null first (ties: see ``keyed_turns``); repeated rows
    are turns of their own, a null role or text counts as empty, other columns are
    ignored. ``conversations`` may name further ids (conv_id): those without turns are
    members of the root. No conversations give no nodes.

    A task holds one conversation's path and one shard's finished siblings; a
    beginning shared by most conversations spreads over many shards.
    """
    shards = checkpointed(
        conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id()))
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard")
    skeleton = Skeleton([(bytes(r["first"]), bytes(r["last"])) for r in edges.collect()])
    shared = shards.sparkSession.sparkContext.broadcast(skeleton.children)
    rooted = bool(skeleton.parents)
    parts = checkpointed(shards.mapInArrow(
        lambda batches: _shard_nodes(shared.value, rooted)(batches), _PARTS))

    sums = parts.where("node is not null").groupBy("node").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]).collect()
    finished = shards.sparkSession.createDataFrame(
        skeleton.combine({r[0]: tuple(r)[1:] for r in sums}), "node int, " + ", ".join(f"{c} bigint" for c in _NODES))
    names = F.broadcast(finished.select(F.col("node").alias("shared"), F.col("conv_id").alias("shared_id")))
    local = parts.where("node is null").join(names, F.col("parent") == F.col("shared"), "left").withColumn(
        "parent_conv_id", F.coalesce("shared_id", "parent_conv_id"))
    ends = parts.where(F.size("ends") > 0).join(names, F.col("node") == F.col("shared"), "left").select(
        F.coalesce("shared_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("part"),
        F.col("ends").alias("conv_ids"))
    return PrefixTrie(local.select(*_NODES).unionByName(finished.select(*_NODES)), ends)
