"""Mean Euclidean silhouette of a clustering, exact or estimated, computed in tiles.

For each point, a is its mean distance to the other members of its cluster
and b the smallest mean distance to the members of another cluster; its value
is (b - a) / max(a, b), and 0 in a one-member cluster or when a = b = 0.

Products share prices and weights, so points that are equal in features and
cluster are first counted: one weighted point stands for all of them, which
leaves the value exact. Weighted points are hashed into blocks; for each pair of
blocks, a tile, a task sums distances per cluster with NumPy. No pair of points
becomes a row. Work is quadratic in the number of distinct points.

Estimate: anchors are a seeded hash sample of the points and each cluster is
represented by a seeded hash sample of its members, so the work is bounded by
the two sample sizes whatever the table size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 32_768
LEAST_BLOCKS, LEAST_BLOCK_POINTS = 8, 1_024  # few points still make several tiles
MAX_TASKS = 10_000  # larger tables give each task several tiles
DISTANCES = 4_000_000  # held at a time

_SUMS = "id bigint, ref_cluster int, dist_sum double, ref_count bigint"


def weighted_points(points: DataFrame, *flags: str) -> DataFrame:
    """Equal points counted: id, cluster, x, the flags, and weight (how many points are alike)."""
    counted = points.groupBy("cluster", "x", *flags).agg(F.count(F.lit(1)).alias("weight"))
    return checkpointed(counted.withColumn("id", F.monotonically_increasing_id()))


def _blocks(points: DataFrame, block_points: int, side: str) -> tuple[DataFrame, int]:
    n = points.count()
    blocks = max(-(-n // block_points), min(LEAST_BLOCKS, -(-n // LEAST_BLOCK_POINTS)), 1)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(f"{side}_block")
    return points.groupBy(block).agg(
        *[F.collect_list(c).alias(f"{side}_{c}") for c in ("id", "cluster", "weight", "x")]), blocks


def _values(column: pa.Array) -> np.ndarray:
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False)


def _tile_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            tile = batch.slice(row, 1)
            ids, clusters, weights = (_values(tile.column(c)) for c in ("a_id", "r_cluster", "r_weight"))
            a, r = (_values(tile.column(c)).reshape(n, -1).T for c, n in (("a_x", len(ids)), ("r_x", len(clusters))))
            labels, place = np.unique(clusters, return_inverse=True)
            members = np.zeros((len(clusters), len(labels)))
            members[np.arange(len(clusters)), place] = weights
            step = max(1, DISTANCES // len(clusters))
            for at in range(0, len(ids), step):
                squares = sum((x[at:at + step, None] - y[None, :]) ** 2 for x, y in zip(a, r))
                sums = np.sqrt(squares) @ members
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids[at:at + step], len(labels))),
                    pa.array(np.tile(labels.astype(np.int32), len(sums))), pa.array(sums.reshape(-1)),
                    pa.array(np.tile(members.sum(axis=0).astype(np.int64), len(sums)))],
                    names=["id", "ref_cluster", "dist_sum", "ref_count"])


def distance_sums(anchors: DataFrame, refs: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Per anchor and cluster: the sum of its distances to the references there, and their number.

    Both sides are weighted points. Columns: id (the anchor's), ref_cluster, dist_sum, ref_count.
    """
    a, a_blocks = _blocks(anchors, block_points, "a")
    r, r_blocks = _blocks(refs, block_points, "r")
    # Every block is copied to the tiles it takes part in: as often as the other side has blocks.
    a = a.select("a_id", "a_x", F.explode(F.sequence(F.lit(0), F.lit(r_blocks - 1))).alias("r_block"))
    tiles = a.join(r.drop("r_id"), "r_block").repartition(min(a_blocks * r_blocks, MAX_TASKS))
    return tiles.mapInArrow(_tile_sums, _SUMS).groupBy("id", "ref_cluster").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("ref_count").alias("ref_count"))


def mean_silhouette(anchors: DataFrame, refs: DataFrame, counted: Column, block_points: int = BLOCK_POINTS) -> DataFrame:
    """One row ``silhouette_score``: the mean over the anchors, each weighing as many points as it stands for.

    ``counted`` tells whether an anchor's points are among the references too; then
    each has one reference less in its own cluster.
    """
    others = F.col("ref_count") - F.when(counted, 1).otherwise(0)
    own = F.col("ref_cluster") == F.col("cluster")
    parts = anchors.join(distance_sums(anchors, refs, block_points), "id").groupBy("id", "weight").agg(
        F.max(F.when(own, F.try_divide("dist_sum", others))).alias("a"), F.max(F.when(own, others)).alias("others"),
        F.min(F.when(~own, F.col("dist_sum") / F.col("ref_count"))).alias("b"))
    value = F.when((F.coalesce("others", F.lit(0)) <= 0) | (F.greatest("a", "b") == 0), 0.0).otherwise(
        (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return parts.agg((F.sum(value * F.col("weight")) / F.sum("weight")).alias("silhouette_score"))


def silhouette_score(points: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Exact mean silhouette; one row ``silhouette_score``, NULL unless 2 <= clusters <= n - 1.

    ``points`` has id (long), cluster (int) and x (array<double>).
    """
    alike = weighted_points(points)
    shape = alike.agg(F.sum("weight").alias("n"), F.count_distinct("cluster").alias("k"))
    valid = (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 1)
    return shape.crossJoin(mean_silhouette(alike, alike, F.lit(True), block_points)).select(
        F.when(valid, F.col("silhouette_score")).alias("silhouette_score"))


def silhouette_estimate(points: DataFrame, exact_up_to: int = 20_000, anchors: int = 20_000,
                        refs_per_cluster: int = 5_000, seed: int = 42,
                        block_points: int = BLOCK_POINTS) -> DataFrame:
    """Mean silhouette, exact up to ``exact_up_to`` distinct points, else from seeded samples.

    One row: ``silhouette_score`` and ``estimated`` (false when every pair was used).
    The same data and seed give the same value.
    """
    alike = weighted_points(points)
    sizes = alike.groupBy("cluster").agg(F.sum("weight").alias("size"), F.count(F.lit(1)).alias("distinct"))
    n, k, distinct = sizes.agg(F.sum("size"), F.count(F.lit(1)), F.sum("distinct")).first()
    if not k or not 2 <= k <= n - 1:
        return points.sparkSession.createDataFrame([(None, False)], "silhouette_score double, estimated boolean")
    if distinct <= exact_up_to:
        return mean_silhouette(alike, alike, F.lit(True), block_points).select(
            "silhouette_score", F.lit(False).alias("estimated"))

    def draw(salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed + salt), F.col("id")), F.lit(1 << 30)) / float(1 << 30)

    # One row per cluster; there are fewer clusters than points can be told apart by.
    rows = points.join(sizes, "cluster").select(
        "cluster", "x", (draw(0) < anchors / n).alias("anchor"), (draw(1) < refs_per_cluster / F.col("size")).alias("counted"))
    sampled = weighted_points(rows.where("anchor or counted"), "anchor", "counted")
    return mean_silhouette(sampled.where("anchor"), sampled.where("counted"), F.col("counted"), block_points).select(
        "silhouette_score", F.lit(True).alias("estimated"))
