"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each class, chosen by a hash of doc_id.

    A count per class sets the share of hashes to let through; only that small
    rest is ranked, so a class may hold nearly all rows.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, (2.0 * most + 50) / n)])
    few = rows.withColumn("_draw", draw).where(F.col("_draw") < share[F.col(label)])
    ranked = few.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy("_draw", "doc_id")))
    return ranked.where(F.col("_rank") <= most).drop("_draw", "_rank")
