"""Model-quality metrics and the top-k and evaluation reports.

The functions take DataFrames that already carry ``score``, ``predicted_score``
and ``cluster`` columns, so they measure whatever model produced them. Note
that the score is a linear formula of the model's own inputs, so these metrics
measure how well the forest imitates that formula, not a forecast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.stats import counts_map, one_row, optimal_price_range, modal_vendor


def score_residuals(top: DataFrame) -> DataFrame:
    """rank, variant_id, score, predicted_score and score - predicted_score."""
    return top.select("rank", "variant_id", "score", "predicted_score",
                      (F.col("score") - F.col("predicted_score")).alias("score_difference"))


def cluster_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))


def cluster_distribution(products_df: DataFrame, top: DataFrame) -> DataFrame:
    """Products per cluster in scope 'products' and in scope 'top_k'."""
    return (cluster_counts(products_df).select(F.lit("products").alias("scope"), "cluster", "count")
            .unionByName(cluster_counts(top).select(F.lit("top_k").alias("scope"), "cluster", "count")))


def best_cluster(top: DataFrame) -> DataFrame:
    """The cluster with the highest mean score; ties to the lowest cluster number."""
    means = top.groupBy("cluster").agg(F.avg("score").alias("mean_score"))
    return means.agg(F.max_by("cluster", F.struct(F.col("mean_score"), F.negative("cluster")))
                     .cast("int").alias("best_performing_cluster"))


def correlation(x: str, y: str):
    """Pearson correlation as an aggregate; NULL below two rows or for a constant column."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def score_correlation(top: DataFrame) -> DataFrame:
    return top.agg(correlation("score", "predicted_score").alias("score_correlation"))


def mse(rows: DataFrame) -> DataFrame:
    """Mean squared error of predicted_score against score; NULL for no rows."""
    return rows.agg(F.avg(F.pow(F.col("score") - F.col("predicted_score"), 2)).alias("mse"))


def mae(rows: DataFrame) -> DataFrame:
    """Mean absolute error of predicted_score against score."""
    return rows.agg(F.avg(F.abs(F.col("score") - F.col("predicted_score")))
                    .alias("mean_absolute_error"))


def hold_out_errors(rows: DataFrame) -> DataFrame:
    """``mse`` and ``r2_score`` in one pass, so that predictions are made once.

    r2 is NULL below two rows; for a constant score, it is 1 when every prediction
    is exact and 0 otherwise.
    """
    squares = F.pow(F.col("score") - F.col("predicted_score"), 2)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(squares).alias("mse"), F.sum(squares).alias("ss_res"),
                     (F.var_pop("score") * F.count(F.lit(1))).alias("ss_tot"))
    value = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("ss_tot") == 0, F.when(F.col("ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("ss_res") / F.col("ss_tot"))
    )
    return stats.select("mse", value.alias("r2_score"))


def r2(rows: DataFrame) -> DataFrame:
    """Coefficient of determination of predicted_score for score (see ``hold_out_errors``)."""
    return hold_out_errors(rows).select("r2_score")


def top_k_report(top: DataFrame, k: int) -> DataFrame:
    """The one-row top-k report: requested k, products in rank order, summaries."""
    item = F.struct("title", "vendor", "price", "score", "predicted_score", "cluster")
    selected = top.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", item.alias("p")))),
                                   lambda e: e["p"]).alias("selected_products"))
    summary = top.agg(F.avg("price").alias("average_price"),
                      F.array(F.min("price"), F.max("price")).alias("price_range"),
                      F.avg("score").alias("average_score"))
    vendors = top.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n")).agg(counts_map("vendor", "n").alias("vendor_distribution"))
    clusters = cluster_counts(top).agg(counts_map("cluster", "count").alias("cluster_distribution"))
    return one_row(selected, summary, vendors, clusters).select(
        F.lit(int(k)).cast("int").alias("top_k_count"),
        "selected_products",
        F.struct("average_price", "price_range", "vendor_distribution", "cluster_distribution",
                 "average_score").alias("summary_stats"),
    )


def evaluation_report(top: DataFrame) -> DataFrame:
    """The one-row evaluation report: error, correlation and three recommendations."""
    parts = one_row(mae(top), score_correlation(top), best_cluster(top), modal_vendor(top),
                    optimal_price_range(top))
    return parts.select(
        F.struct("mean_absolute_error", "score_correlation").alias("model_performance"),
        F.struct("best_performing_cluster", "most_represented_vendor", "optimal_price_range")
        .alias("business_recommendations"),
    )


def train_test_split(products_df: DataFrame, test_share: float = 0.2, seed: int = 42,
                     key: str = "variant_id") -> DataFrame:
    """Mark exactly ceil(test_share * n) rows as the test set, chosen by a seeded hash.

    Rows are ordered by a 64-bit hash of (seed, key); the first rows in that
    order form the test set. Instead of a global sort, rows are counted per
    hash bucket (the top 16 bits), whole buckets are taken, and only the one
    boundary bucket is ranked. The split depends only on the data and the
    seed, not on partitioning or row order, and not on feature values.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = products_df.select(key, h.alias("_h")).withColumn(
        "_bucket", (F.shiftright("_h", 48) + 32768).cast("int"))
    total = keyed.agg(F.count(F.lit(1)).alias("_n_all"))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n_bucket"))
    before = F.sum("_n_bucket").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    # At most 65,536 rows: one per hash bucket.
    plan = counts.crossJoin(total).select(
        "_bucket", "_n_bucket",
        (F.ceil(F.col("_n_all") * F.lit(Decimal(str(test_share)))).cast("bigint") -
         F.coalesce(before, F.lit(0))).alias("_need"))
    rows = keyed.join(F.broadcast(plan), "_bucket")
    decided = rows.where((F.col("_need") <= 0) | (F.col("_need") >= F.col("_n_bucket"))).select(
        key, (F.col("_need") > 0).alias("is_test"))
    boundary = rows.where((F.col("_need") > 0) & (F.col("_need") < F.col("_n_bucket")))
    ranked = boundary.select(key, (F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_h", key)) <= F.col("_need")).alias("is_test"))
    return decided.unionByName(ranked)
