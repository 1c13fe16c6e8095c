"""Model jobs: segment products, fit and evaluate the forest, select and report the top k.

``fit_models`` runs the training step once and hands its tables and models to
the report builders, so a job never fits the same model twice. Models and
tables are saved below the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.mllib.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import metrics, models, scoring
from vitrine.operators.silhouette import silhouette_estimate, silhouette_score
from vitrine.operators.stats import counts_map, one_row
from vitrine.plans.scoring_jobs import load_products
from vitrine.schema import PRODUCT_COLUMNS
from vitrine.session import checkpointed, new_work_path
from vitrine.sources.tables import stage_table, write_table


@dataclass
class ModelFit:
    products: DataFrame        # the product table
    scaled: DataFrame          # products with rescaled features
    clustered: DataFrame       # products with their cluster
    split: DataFrame           # variant_id, is_test
    kmeans: KMeansModel
    forest: RandomForestRegressionModel
    n_clusters: int

    def train_rows(self) -> DataFrame:
        return self.clustered.join(self.split.where(~F.col("is_test")), "variant_id")

    def test_rows(self) -> DataFrame:
        return self.clustered.join(self.split.where(F.col("is_test")), "variant_id")

    def test_predictions(self) -> DataFrame:
        return models.predict(self.forest, self.test_rows())


def fit_models(products_df: DataFrame, n_clusters: int = 3, seed: int = 42,
               test_share: float = 0.2) -> ModelFit:
    """Cluster the products, split them, and fit the forest on the training part."""
    prods = checkpointed(products_df.select(*PRODUCT_COLUMNS))
    scaled = checkpointed(models.rescale_products(prods))
    labels, kmeans, _ = models.kmeans_segments(scaled, n_clusters, seed)
    clustered = checkpointed(prods.join(labels, "variant_id"))
    split = checkpointed(metrics.train_test_split(clustered, test_share, seed))
    fit = ModelFit(prods, scaled, clustered, split, kmeans, None, n_clusters)
    fit.forest = models.train_forest(fit.train_rows(), seed)
    return fit


def importance_frame(spark: SparkSession, forest: RandomForestRegressionModel) -> DataFrame:
    """The forest's feature importances as (feature, importance) rows."""
    return spark.createDataFrame(models.feature_importance(forest), "feature string, importance double")


def training_report_of(fit: ModelFit) -> DataFrame:
    """The one-row training report of a fit."""
    spark = fit.products.sparkSession
    points = fit.scaled.join(fit.clustered.select("variant_id", "cluster"), "variant_id").select(
        F.col("variant_id").alias("id"), "cluster", F.array(*models.SCALED).alias("x"))
    sil = silhouette_score(points)  # exact at every size; its work grows with the square of the distinct points
    sizes = metrics.cluster_counts(fit.clustered).agg(counts_map("cluster", "count").alias("cluster_sizes"))
    errors = metrics.hold_out_errors(fit.test_predictions())
    importances = importance_frame(spark, fit.forest).agg(
        counts_map("feature", "importance").alias("feature_importance"))
    split = fit.split.agg(F.count_if(~F.col("is_test")).alias("training_samples"),
                          F.count_if(F.col("is_test")).alias("test_samples"))
    parts = one_row(sil, sizes, errors, importances, split)
    return parts.select(
        F.struct("silhouette_score", F.lit(fit.n_clusters).cast("int").alias("n_clusters"),
                 "cluster_sizes").alias("clustering_metrics"),
        F.struct("mse", "r2_score", "feature_importance").alias("regression_metrics"),
        F.struct("training_samples", "test_samples").alias("data_info"),
    )


def rescale_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products' features rescaled with bounds fitted on the products alone."""
    return models.rescale_products(load_products(spark, tables_dir)).select(
        "variant_id", *models.SCALED)


def kmeans_segments(spark: SparkSession, tables_dir: str, n_clusters: int = 3, seed: int = 42) -> DataFrame:
    """Each product's k-means segment."""
    scaled = checkpointed(models.rescale_products(load_products(spark, tables_dir)))
    labels, _, _ = models.kmeans_segments(scaled, n_clusters, seed)
    return labels


def choose_cluster_count(spark: SparkSession, tables_dir: str, counts: Iterable[int] = range(2, 11),
                         seed: int = 42) -> DataFrame:
    """The mean silhouette of the products' segments at several cluster counts; the best count is chosen.

    Counts that the products cannot fill are left out. All counts are clustered
    together; above 20,000 distinct feature points silhouettes are estimated.
    Columns: n_clusters, silhouette_score, chosen (ties go to the lowest count).
    """
    scaled = checkpointed(models.rescale_products(load_products(spark, tables_dir)))
    points = models.feature_points(scaled)
    most = min(points.count(), scaled.count() - 1)
    possible = sorted({k for k in counts if 2 <= k <= most})
    centers = models.segment_centers(points, possible, seed) if possible else {}

    def score(k: int) -> tuple[int, float]:
        labelled = scaled.select(F.col("variant_id").alias("id"), models.nearest_center(centers[k]).alias("cluster"),
                                 F.array(*models.SCALED).alias("x"))
        return k, silhouette_estimate(labelled, seed=seed).first()["silhouette_score"]

    with ThreadPoolExecutor(len(possible) or 1) as pool:  # the counts' jobs share the cluster
        scores = list(pool.map(score, possible))
    best = max(scores, key=lambda s: (round(s[1], 12), -s[0]), default=None)
    return spark.createDataFrame([(*s, s is best) for s in scores],
                                 "n_clusters int, silhouette_score double, chosen boolean")


def train_test_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Each product's side of the seeded split; the two sizes are written alongside."""
    split = checkpointed(metrics.train_test_split(load_products(spark, tables_dir), test_share, seed))
    sizes = split.agg(F.count_if(~F.col("is_test")).alias("training_samples"),
                      F.count_if(F.col("is_test")).alias("test_samples"))
    write_table(sizes, new_work_path(spark, "split-sizes"))
    return split


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's predictions on the held-out test products (the fit is saved for reuse)."""
    fit = fit_models(load_products(spark, tables_dir))
    models.save_forest(fit.forest, new_work_path(spark, "forest"))
    return fit.test_predictions().select("variant_id", "score", "predicted_score")


def predict_scores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top-k products with their cluster and the forest's prediction."""
    fit = fit_models(load_products(spark, tables_dir))
    top = scoring.top_k_products(fit.clustered, k)
    return models.predict(fit.forest, top).select("rank", "variant_id", "score", "cluster",
                                                  "predicted_score")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each forest input."""
    fit = fit_models(load_products(spark, tables_dir))
    return importance_frame(spark, fit.forest)


def training_report(spark: SparkSession, tables_dir: str, n_clusters: int = 3) -> DataFrame:
    """The one-row training report."""
    return training_report_of(fit_models(load_products(spark, tables_dir), n_clusters))


@dataclass
class TrainingOutputs:
    clustered_path: str
    kmeans_path: str
    forest_path: str
    report_path: str


def run_training(products_df: DataFrame, n_clusters: int = 3) -> tuple[ModelFit, TrainingOutputs]:
    """Fit the models and save the clustered table, both models and the training report."""
    spark = products_df.sparkSession
    fit = fit_models(products_df, n_clusters)
    out = TrainingOutputs(new_work_path(spark, "clustered-products"), new_work_path(spark, "kmeans"),
                          new_work_path(spark, "forest"), new_work_path(spark, "training-report"))
    fit.clustered = stage_table(fit.clustered, out.clustered_path)
    models.save_kmeans(fit.kmeans, out.kmeans_path)
    models.save_forest(fit.forest, out.forest_path)
    write_table(training_report_of(fit), out.report_path)
    return fit, out


def train_catalog_models(spark: SparkSession, tables_dir: str, n_clusters: int = 3) -> DataFrame:
    """Segment, fit and evaluate; save models, clustered table and training report."""
    fit, _ = run_training(load_products(spark, tables_dir), n_clusters)
    return fit.clustered.select(*PRODUCT_COLUMNS, "cluster")


def select_from(clustered: DataFrame, forest_path: str, k: int = 10) -> DataFrame:
    """Top-k of a clustered product table with predictions of the saved forest."""
    forest = models.load_forest(forest_path)
    top = scoring.top_k_products(clustered, k)
    predicted = models.predict(forest, top)
    return predicted.select(
        "rank", "variant_id", "title", "vendor", "price", "score", "cluster", "predicted_score",
        (F.col("score") - F.col("predicted_score")).alias("score_difference"))


def select_top_k(spark: SparkSession, tables_dir: str, k: int = 10, n_clusters: int = 3) -> DataFrame:
    """Select the top k with the saved forest's predictions and write both reports."""
    fit, out = run_training(load_products(spark, tables_dir), n_clusters)
    selected = stage_table(select_from(fit.clustered, out.forest_path, k),
                           new_work_path(spark, "top-k"))
    write_table(metrics.top_k_report(selected, k), new_work_path(spark, "top-k-report"))
    write_table(metrics.evaluation_report(selected), new_work_path(spark, "evaluation-report"))
    return selected


def persist_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save scaler bounds and both models; compare the in-memory and reloaded forest."""
    fit = fit_models(load_products(spark, tables_dir))
    bounds = scoring.bounds_by_feature(scoring.scaler_bounds(fit.products))
    write_table(bounds, new_work_path(spark, "product-scaler-bounds"))
    models.save_kmeans(fit.kmeans, new_work_path(spark, "kmeans"))
    path = new_work_path(spark, "forest")
    models.save_forest(fit.forest, path)
    reloaded = models.load_forest(path)
    before = models.predict(fit.forest, fit.clustered).select("variant_id", F.col("predicted_score").alias("before"))
    after = models.predict(reloaded, fit.clustered).select("variant_id", F.col("predicted_score").alias("after"))
    return before.join(after, "variant_id")
