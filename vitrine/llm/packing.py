"""Packing of tokenised documents into fixed-length training sequences by mixture.

Each source is a queue of tokens, its documents end to end. Every sequence takes
each source's share from its queue, to within a token; documents are cut there.
What a share lacks of a whole token is carried on to later sequences: a queue's
running total after any number of sequences is a rounded product, so each
document's pieces are placed on their own and no loop runs over sequences. When
a source runs out, the others share its part.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.layout import running_total
from vitrine.llm.text_arrays import slices
from vitrine.session import checkpointed, new_work_path

LENGTH = 2048
LEAST_TOKENS = 2  # of a sequence, for a source to have its own queue
END_OF_DOCUMENT = 1
#: The byte-level vocabulary's rule for cutting text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The vocabulary's only special token: in a text, its string stands for this one id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
CACHED_WORDS = 200_000
TEXT_BYTES = 1 << 21  # tokenised at a time; a single longer text is taken alone
_LONGER_GAP = re.compile(r" (?:\s|\Z)")


class _Vocabulary:
    """Token ids of texts, as bytes, by a byte-level BPE rank file.

    Ids take two bytes each if the vocabulary allows it, else four. The ids of space-led words are
    remembered; when they are too many, those of words that only one call of ``ids`` has met go first.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        most = max(SPECIAL_ID, *ranks.values())
        self.type = np.dtype("<u2" if most < 1 << 16 else "<u4")
        self.n_bytes = np.zeros(most + 1, np.int64)  # of each token
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.words: dict[str, bytes] = {}
        self.met_once: set[str] = set()

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def encoded(self, text: str) -> bytes:
        return self.packed(self.encoding.encode_ordinary(text))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; what lies between special tokens is encoded on its own."""
        parts = [text.split(SPECIAL) for text in texts]
        ids = iter(self._plain_ids([plain for text in parts for plain in text]))
        special = self.packed([SPECIAL_ID])
        return [special.join([next(ids) for _ in text]) for text in parts]

    def _plain_ids(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens. A space before a visible character always starts a new
        piece of the split pattern, so words between single spaces are encoded alone."""
        split = [[text] if _LONGER_GAP.search(text) else text.split(" ") for text in texts]
        firsts = [self.encoded(words.pop(0)) for words in split]
        self._learn(set().union(*split))
        ids = [first + b"".join(map(self.words.__getitem__, words)) for first, words in zip(firsts, split)]
        if len(self.words) > CACHED_WORDS:
            for word in self.met_once:
                del self.words[word]
            self.met_once = set()
            if len(self.words) > CACHED_WORDS * 3 // 4:
                self.words = {}
        return ids

    def _learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet, all in one text."""
        new = list(words - self.words.keys())
        self.met_once -= words
        self.met_once.update(new)
        if new:
            tokens = self.encoding.encode_to_numpy(" " + " ".join(new), disallowed_special=())
            ends = np.cumsum([len(word.encode()) + 1 for word in new])
            cuts = (np.searchsorted(np.cumsum(self.n_bytes[tokens]), ends) + 1) * self.type.itemsize
            packed = tokens.astype(self.type).tobytes()
            self.words.update(zip(new, map(packed.__getitem__, map(slice, [0, *cuts[:-1].tolist()], cuts.tolist()))))


_VOCABULARIES: dict[str, _Vocabulary] = {}  # one per Python worker


def tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    """row, doc_id, source, ids and n_tokens of every document, its end token included.

    ``vocabulary`` is the path of a byte-level BPE rank file that every machine
    holds. The string of its special token becomes that token, as its tokenizer does it.
    ``ids`` are unsigned little-endian numbers of equal width, two bytes or four.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _VOCABULARIES:
            _VOCABULARIES[vocabulary] = _Vocabulary(vocabulary)
        known = _VOCABULARIES[vocabulary]
        end = known.packed([END_OF_DOCUMENT])
        for batch in batches:
            for start, stop in slices(batch.column("text"), TEXT_BYTES):
                part = batch.slice(start, stop - start)
                ids = [x + end for x in known.ids([t or "" for t in part.column("text").to_pylist()])]
                lengths = pa.array([len(x) // known.type.itemsize for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("source"), pa.array(ids, pa.binary()), lengths],
                    names=["row", "doc_id", "source", "ids", "n_tokens"])
        pa.default_memory_pool().release_unused()  # idle workers stay next to those of later stages

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                       F.col("source").cast("string"), "text")
    return rows.mapInArrow(run, "row bigint, doc_id bigint, source string, ids binary, n_tokens bigint")


def round_robin_order(length: int) -> list[Column]:
    """The order in which deficit round-robin serves whole documents of sources that share a queue.

    A source earns its share of a sequence per round, saves it, and sends a document
    in the first round that its savings cover it.
    """
    earned = F.col("share") * length
    return [F.ceil((F.col("queued") + F.col("n_tokens")) / earned), F.col("source"), F.col("queued")]


class Schedule:
    """How many tokens each queue has given when a sequence starts.

    Queues are in ascending order of weight. While none runs out, sequences follow
    one rule: the tokens of the first queues together are a fixed-point number a
    sequence, rounded down in total. Sequences in which a queue runs out have a
    rule of their own, so the rules are at most a few per queue.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray, length: int) -> None:
        left = totals.astype(np.int64)
        self.bits = 61 - (int(left.sum()) + 2 * length).bit_length()  # products stay below 2^63
        one, at, first, taken, edges = 1 << self.bits, 0, [], [], []
        while left.any():
            open_ = np.flatnonzero(left)
            share = weights[open_] / weights[open_].sum()
            widths = np.zeros(len(left), np.int64)
            widths[open_] = np.maximum((share * length * one).astype(np.int64), one)
            widths[open_[-1]] += length * one - widths.sum()
            n = int((((left[open_] - 1) << self.bits) // widths[open_]).min())
            if n < 1 or widths.min() < 0:
                widths, n = self._one_sequence(left, weights, length) << self.bits, 1
            edge = np.concatenate(([0], np.cumsum(widths)))
            first.append(at)
            taken.append(totals - left)
            edges.append(edge)
            left = left - np.diff(n * edge >> self.bits)
            at += n
        self.sequences = at
        self.first = np.array([*first, at], np.int64)
        self.taken = np.array([*taken, totals], np.int64)
        self.edges = np.array([*edges, np.zeros(len(totals) + 1)], np.int64)

    @staticmethod
    def _one_sequence(left: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
        """What each queue gives to one sequence if some have less than their share left."""
        given = np.zeros(len(left), np.int64)
        while short := min(length, int(left.sum())) - int(given.sum()):
            upto = np.cumsum(np.where(given < left, weights, 0.0))
            given = np.minimum(left, given + np.diff(np.floor(upto / upto[-1] * short).astype(np.int64), prepend=0))
        return given

    def given(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Tokens that the queue gives to all sequences before this one."""
        rule = np.searchsorted(self.first, sequence, side="right") - 1
        n = sequence - self.first[rule]
        return self.taken[rule, queue] + (n * self.edges[rule, queue + 1] >> self.bits) - (
            n * self.edges[rule, queue] >> self.bits)

    def offset(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Where the queue's tokens start in the sequence."""
        rule = np.searchsorted(self.first, sequence, side="right") - 1
        n, edge = sequence - self.first[rule], self.edges[rule, queue]
        return ((n + 1) * edge >> self.bits) - (n * edge >> self.bits)

    def sequence(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The sequence that takes the queue's token of this number."""
        low, high = np.zeros(len(token), np.int64), np.full(len(token), self.sequences)
        while (high - low > 1).any():
            middle = (low + high) // 2
            reached = self.given(queue, middle) <= token
            low, high = np.where(reached, middle, low), np.where(reached, high, middle)
        return low


def _cut(shared: Broadcast):
    """A function that cuts each document, at ``place`` in its queue, into its sequences' pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, schedule = shared.value
        number = {name: i for i, name in enumerate(names)}
        for batch in batches:
            if not len(batch):
                continue
            ids = b"".join(batch.column("ids").to_pylist())
            begin, size = batch.column("place").to_numpy(), batch.column("n_tokens").to_numpy()
            bounds = np.concatenate(([0], np.cumsum(size)))
            values = np.frombuffer(ids, f"<u{len(ids) // bounds[-1]}").astype("<u4")
            queue = np.array([number[name] for name in batch.column("queue").to_pylist()], np.int64)
            first = schedule.sequence(queue, begin)
            pieces = schedule.sequence(queue, begin + size - 1) - first + 1
            doc = np.repeat(np.arange(len(batch)), pieces)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            given = schedule.given(queue[doc], sequence)
            low = np.maximum(given, begin[doc])
            high = np.minimum(schedule.given(queue[doc], sequence + 1), begin[doc] + size[doc])
            offset = schedule.offset(queue[doc], sequence) + low - given
            some = high > low
            doc, sequence, low, high, offset = (x[some] for x in (doc, sequence, low, high, offset))
            start, end = low - begin[doc], high - begin[doc]
            data = memoryview(values).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in
                    zip((bounds[doc] + start).tolist(), (bounds[doc] + end).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(high - low),
                 pa.array(sums, pa.int64()), pa.array(size[doc]), pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return run


def packed_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH,
                  weights: dict[str, float] | None = None) -> DataFrame:
    """Pack every document's tokens into sequences of ``length`` tokens.

    ``weights`` are the sources' target proportions of tokens; unset, they are the
    corpus's own, so all sources last to the end. When weights are given, sources
    they don't name weigh 1, and once a source runs out the others share its part.
    Sources with a share of less than ``LEAST_TOKENS`` can't be in every sequence:
    they have one queue together, in which their whole documents take turns by weight.
    Every token lies in one piece, and only the last sequence may be short. A null
    or empty text is its end token alone; a null source counts as an empty name.
    An empty table gives no rows.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "tokens")
    tokenised(docs, vocabulary).write.parquet(path)
    tokens = spark.read.parquet(path)
    rows = tokens.select("row", F.coalesce("source", F.lit("")).alias("source"), "n_tokens")
    laid = running_total(rows, [F.col("source"), F.col("row")], "n_tokens", "queued")
    share = F.col("total").cast("double") if weights is None else F.coalesce(
        F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")], F.lit(1.0))
    totals = laid.groupBy("source").agg(F.min("queued").alias("first"), F.sum("n_tokens").alias("total"))
    totals = checkpointed(totals.withColumn("weight", share))
    whole = totals.agg(F.sum("weight")).first()[0] or 1.0
    totals = totals.withColumn("share", F.col("weight") / whole)
    own = F.col("share") * length >= LEAST_TOKENS
    queues = [tuple(r) for r in totals.where(own).select("weight", "source", "total").collect()]  # at most length / 2
    queued = laid.join(totals, "source").select(
        "row", "source", "n_tokens", (F.col("queued") - F.col("first")).alias("queued"), "share")
    placed = queued.where(own).select("row", F.col("source").alias("queue"), F.col("queued").alias("place"))
    weight, total = totals.where(~own).agg(F.sum("weight"), F.sum("total")).first()
    if total:
        queues.append((weight, None, total))
        turns = running_total(queued.where(~own), round_robin_order(length), "n_tokens", "place")
        placed = placed.union(turns.select("row", F.lit(None).cast("string"), "place"))
    queues.sort(key=lambda q: (q[0], q[1] or ""))
    schedule = Schedule(np.array([q[2] for q in queues], np.int64), np.array([q[0] for q in queues], float), length)
    shared = spark.sparkContext.broadcast(([q[1] for q in queues], schedule))
    return tokens.select("row", "doc_id", "ids", "n_tokens").join(placed, "row").drop("row").mapInArrow(
        _cut(shared), "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                      "sequence_id bigint, offset bigint")


def default_vocabulary() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
