"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node reachable from it: columns u, v.

    ``links`` has two columns of one orderable type, in either direction. Each
    round points every node's larger neighbours at its smallest one, then its
    smaller neighbours, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain. Only links move, and each round is
    checkpointed, so a lost executor costs one round.
    """
    a, b = links.columns
    now = checkpointed(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, state = None, _fingerprint(now)
    while state != before and state[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        now = checkpointed(smaller.select("e.u", "e.v").where("u <> v").distinct())
        before, state = state, _fingerprint(now)
    return now
