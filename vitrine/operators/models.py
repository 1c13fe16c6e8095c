"""Product segmentation with k-means and a random forest that models the score.

Results of a fit depend on how its input is partitioned, so each fit first
hash-partitions its rows by their own values into a number of partitions that
follows from their count and sorts within them: the same data and seed then give
the same model whatever the layout of the input files.
"""

from __future__ import annotations

import numpy as np
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.mllib.clustering import KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators import lloyd
from vitrine.operators.scoring import feature_value, minmax_scale, scaler_bounds
from vitrine.schema import FEATURES
from vitrine.session import checkpointed

SCALED = [f"{f}_scaled" for f in FEATURES]
LEAST_PARTITIONS = 8
ROWS_PER_PARTITION = 200_000
START_SAMPLE = 20_000  # distinct feature points that first centers are drawn from
FOREST_FEATURES = ["price", "available", "grams", "cluster"]


def canonical_layout(df: DataFrame, key: str = "variant_id") -> DataFrame:
    """Hash-partition by ``key``, one partition per so many rows, and sort within partitions."""
    partitions = max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def rescale_products(products_df: DataFrame) -> DataFrame:
    """Products with price, availability and grams rescaled over the products alone."""
    return minmax_scale(products_df, scaler_bounds(products_df))


def nearest_center(centers: list[list[float]]) -> Column:
    """Index of the nearest center (ties to the lowest index) for the scaled features."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SCALED, center))
             for center in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")


def feature_points(scaled: DataFrame) -> DataFrame:
    """The distinct feature points of rescaled products with their ``weight``, the number of products.

    They are laid out by their own values, so the same products give the same sums
    whatever the layout of the input.
    """
    counted = checkpointed(scaled.groupBy(*SCALED).agg(F.count(F.lit(1)).alias("weight")))
    partitions = max(LEAST_PARTITIONS, -(-counted.count() // ROWS_PER_PARTITION))
    return checkpointed(counted.repartition(partitions, *SCALED).sortWithinPartitions(*SCALED))


def segment_centers(points: DataFrame, counts: list[int], seed: int = 42, starts: int = 3,
                    polish_rounds: int = 1000) -> dict[int, list[list[float]]]:
    """The best centers found for each cluster count, in ascending order (price, available, grams).

    ``starts`` sets of first centers per count are drawn from a sample of the points.
    All sets of all counts then settle together on all points, one pass per round, and of
    each count the set with the least cost is kept: no start alone would have given a
    better one.
    """
    distinct = points.count()
    if not all(2 <= k <= distinct for k in counts):
        raise ValueError(f"n_clusters must be between 2 and {distinct} distinct feature points")
    sample = np.array(points.orderBy(F.xxhash64(F.lit(seed), *SCALED), *SCALED)
                      .select(*SCALED, "weight").limit(max(START_SAMPLE, *counts, 0)).collect())
    first = [lloyd.first_centers(sample[:, :-1], sample[:, -1], k, seed + start) for k in counts for start in range(starts)]
    settled = lloyd.settle(points, SCALED, first, polish_rounds)
    # Costs are compared without their last digits, which depend on the order of addition.
    return {k: sorted(min(settled[i * starts:(i + 1) * starts], key=lambda s: float(f"{s[0]:.10g}"))[1])
            for i, k in enumerate(counts)}


def kmeans_segments(scaled: DataFrame, k: int = 3, seed: int = 42, starts: int = 3, polish_rounds: int = 1000):
    """Cluster labels 0..k-1 for rescaled products, the model that gives them, and its centers.

    Every product is no farther from its own cluster's mean than from any other.
    Clusters are numbered by ascending centroid. See ``segment_centers``.
    """
    centers = segment_centers(feature_points(scaled), [k], seed, starts, polish_rounds)[k]
    return scaled.select("variant_id", nearest_center(centers).alias("cluster")), KMeansModel(centers), centers


def forest_frame(df: DataFrame) -> DataFrame:
    """Forest inputs: unscaled price, available as 0/1, grams, and the cluster number."""
    return df.select("*", F.array(
        feature_value("price"), feature_value("available"), feature_value("grams"),
        F.col("cluster").cast("double")).alias("_forest_x"))


def _assemble(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return forest_frame(df).withColumn("features", array_to_vector("_forest_x")).drop("_forest_x")


def train_forest(train: DataFrame, seed: int = 42, num_trees: int = 100, max_depth: int = 10,
                 max_bins: int = 128) -> RandomForestRegressionModel:
    """Fit the forest that predicts ``score`` from price, available, grams and cluster."""
    data = _assemble(canonical_layout(train))
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="score", predictionCol="predicted_score",
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        featureSubsetStrategy="all", seed=seed, maxMemoryInMB=1024, cacheNodeIds=True)
    return forest.fit(data)


def predict(model: RandomForestRegressionModel, df: DataFrame) -> DataFrame:
    """``df`` with ``predicted_score`` from the forest."""
    return model.transform(_assemble(df)).drop("features")


def feature_importance(model: RandomForestRegressionModel) -> list[tuple[str, float]]:
    """(feature, impurity importance) for the four forest inputs; they sum to 1."""
    values = model.featureImportances.toArray()
    return [(name, float(values[i])) for i, name in enumerate(FOREST_FEATURES)]


def save_forest(model: RandomForestRegressionModel, path: str) -> None:
    model.write().save(path)


def load_forest(path: str) -> RandomForestRegressionModel:
    return RandomForestRegressionModel.load(path)


def save_kmeans(model: KMeansModel, path: str) -> None:
    """Save the model; ``load_kmeans`` reads it back."""
    model.save(SparkContext.getOrCreate(), path)


def load_kmeans(path: str) -> KMeansModel:
    return KMeansModel.load(SparkContext.getOrCreate(), path)


def feature_vectors(clustered: DataFrame) -> DataFrame:
    """Per product: raw clustering features, forest features (plus cluster) and the label."""
    raw = F.array(feature_value("price"), feature_value("available"), feature_value("grams"))
    return clustered.select(
        "variant_id", raw.alias("features"),
        F.concat(raw, F.array(F.col("cluster").cast("double"))).alias("forest_features"),
        F.col("score").alias("label"))


def silhouette_points(scaled: DataFrame, clusters: DataFrame) -> DataFrame:
    """(id, cluster, x) points for the silhouette from rescaled products and their clusters."""
    return scaled.join(clusters.select("variant_id", "cluster"), "variant_id").select(
        F.col("variant_id").alias("id"), F.col("cluster").cast("int").alias("cluster"),
        F.array(*SCALED).alias("x"))
