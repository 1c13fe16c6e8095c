"""Conversation turns as rows: their order, their keys, and digests of texts that span many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ["turn", "role", "head", "key"]  # ascending, so turns without a number come first
HEAD_CHARS = 32


def keyed_turns(turns: DataFrame) -> DataFrame:
    """Each turn with a short key of its role and text, and what its order within the conversation needs.

    A null role or text counts as empty. Turns of the same number are ordered by role,
    then by the text's first characters, then by key, so the order never depends on how
    rows are stored. Rows without conv_id belong to no conversation and are left out.

    Columns: conv_id, turn, role, text, head, key (32 hexadecimal digits).
    """
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.select("*", F.substring("text", 1, HEAD_CHARS).alias("head"),
                         F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")).alias("key"))


def joined_sha256(rows: DataFrame, keys: list[str], text: str, separator: str) -> DataFrame:
    """SHA-256 of each key's texts joined by ``separator``, hashed row by row as they stream past.

    The rows of a key must follow each other within one partition, in their order.
    No task holds more than one row batch, however many rows a key has.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema) + ", sha256 string"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*(batch.column(c).to_pylist() for c in [*keys, text])):
                if key == current:
                    digest.update((separator + value).encode())
                    continue
                if digest:
                    done.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(value.encode())
            yield _batch(done, batch, keys)
        if digest:
            yield _batch([(*current, digest.hexdigest())], batch, keys)

    return rows.select(*keys, text).mapInArrow(hashed, schema)


def _batch(rows: list[tuple], like: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in range(len(keys) + 1)]
    types = [*(like.schema.field(k).type for k in keys), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*keys, "sha256"])
