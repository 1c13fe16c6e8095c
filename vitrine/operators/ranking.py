"""Ordering operators: dense global row numbers, per-group winners and top-k.

A global row number over a whole table must not funnel every row through one
task (an unpartitioned window does). ``with_row_number`` range-sorts the table
across all partitions, checkpoints it so partition positions stay fixed, counts
rows per partition (one small row each), and adds the running partition offset
to each row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpointed

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order``, which must be a total order."""
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    ordered = checkpointed(ordered)
    ordered = ordered.select(
        "*",
        F.shiftright("_rid", _POS_BITS).alias("_part"),
        F.col("_rid").bitwiseAND((1 << _POS_BITS) - 1).alias("_pos"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    starts = (
        ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_start"))
    )
    return (
        ordered.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_pos") + 1).cast("bigint"))
        .drop("_rid", "_part", "_pos", "_start")
    )


def best_per_group(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Keep the whole row that sorts highest by ``order`` in each ``group``.

    Written as a ``max_by`` aggregate, not a ranking window: the aggregate is
    combined map-side before the shuffle, so a group holding a large share of
    the rows (a hot title) costs one partial row per task instead of one task
    holding the whole group. NULL keys form one group.
    """
    cols = [c for c in df.columns]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    return df.groupBy(group).agg(best).select([F.col(f"_best.{c}").alias(c) for c in cols])


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit(k)`` plans as a distributed take-ordered (each task keeps
    its own k best), so only k rows per task move; the numbering window then
    runs over at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
