"""Catalog statistics and the one-row reports built from them.

Every statistic is a global or grouped aggregate, so Spark combines partial
results map-side; one-row results are joined with a cross join of one-row
tables, which broadcasts a fixed-size side. Undefined numbers are NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.scoring import clean_condition


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row DataFrames side by side."""
    return reduce(lambda a, b: a.crossJoin(F.broadcast(b)), frames)


def record_funnel(variants: DataFrame, products_df: DataFrame) -> DataFrame:
    """Rows read, rows left after cleaning, and products after deduplication.

    Both row counts come from one pass over the variant table.
    """
    counts = variants.agg(F.count(F.lit(1)).alias("initial_records"),
                          F.count_if(clean_condition()).alias("cleaned_records"))
    unique = products_df.agg(F.count(F.lit(1)).alias("unique_products"))
    return one_row(counts, unique)


def mean_score(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.avg("score").alias(name))


def average_score(products_df: DataFrame, top: DataFrame) -> DataFrame:
    """Mean score of all products and of the top-k."""
    return one_row(mean_score(products_df, "products_average_score"),
                   mean_score(top, "top_k_average_score"))


def price_stats(products_df: DataFrame) -> DataFrame:
    """Mean, min, max and sample standard deviation (NULL below two rows) of prices."""
    return products_df.agg(
        F.avg("price").alias("mean"), F.min("price").alias("min"),
        F.max("price").alias("max"), F.stddev_samp("price").alias("std"),
    )


def vendor_count(products_df: DataFrame) -> DataFrame:
    """Number of distinct non-NULL vendors, compared as exact text."""
    return products_df.agg(F.count_distinct("vendor").alias("vendors_count"))


def vendor_counts(df: DataFrame) -> DataFrame:
    """Rows per non-NULL vendor."""
    return df.where(F.col("vendor").isNotNull()).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("count"))


def vendor_distribution(products_df: DataFrame, top: DataFrame) -> DataFrame:
    """Products per vendor, in scope 'products' and in scope 'top_k'."""
    return (vendor_counts(products_df).select(F.lit("products").alias("scope"), "vendor", "count")
            .unionByName(vendor_counts(top).select(F.lit("top_k").alias("scope"), "vendor", "count")))


def top_vendors(products_df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` vendors with the most products; ties to the smaller vendor text."""
    counts = vendor_counts(products_df).withColumnRenamed("count", "product_count")
    order = [F.col("product_count").desc(), F.col("vendor").asc()]
    head = counts.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "vendor", "product_count")


def counts_map(key: str, value: str) -> Column:
    """Aggregate expression: a map from ``key`` to ``value`` over the grouped rows."""
    return F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))


def catalog_report(variants: DataFrame, products_df: DataFrame) -> DataFrame:
    """The one-row statistics report of the scoring step."""
    funnel = record_funnel(variants, products_df)
    stats = products_df.agg(
        F.avg("score").alias("average_score"),
        F.struct(F.avg("price").alias("mean"), F.min("price").alias("min"),
                 F.max("price").alias("max"), F.stddev_samp("price").alias("std")).alias("price_stats"),
        F.count_distinct("vendor").alias("vendors_count"),
    )
    tops = top_vendors(products_df).agg(counts_map("vendor", "product_count").alias("top_vendors"))
    return one_row(funnel, stats, tops).select(
        "initial_records", "cleaned_records", "unique_products", "average_score",
        "price_stats", "vendors_count", "top_vendors")


def top_k_price_summary(top: DataFrame) -> DataFrame:
    """Mean price and [min, max] price of the top-k."""
    return top.agg(F.avg("price").alias("average_price"),
                   F.array(F.min("price"), F.max("price")).alias("price_range"))


def modal_vendor(top: DataFrame) -> DataFrame:
    """The commonest non-NULL vendor; ties to the smaller text; NULL if none."""
    return top.agg(F.mode("vendor", deterministic=True).alias("most_represented_vendor"))


def score_quantile(top: DataFrame, q: float = 0.8) -> DataFrame:
    """The linearly interpolated ``q`` quantile of the scores."""
    return top.agg(F.percentile("score", F.lit(q)).alias("score_threshold"))


def quantile_filter(top: DataFrame, q: float = 0.8) -> DataFrame:
    """Rows whose score reaches the ``q`` quantile of the scores."""
    return top.crossJoin(F.broadcast(score_quantile(top, q))).where(
        F.col("score") >= F.col("score_threshold")).drop("score_threshold")


def optimal_price_range(top: DataFrame, q: float = 0.8) -> DataFrame:
    """[min, max] price of the rows at or above the ``q`` score quantile."""
    best = quantile_filter(top, q)
    return best.agg(F.array(F.min("price"), F.max("price")).alias("optimal_price_range"))
