"""Cleaning, min-max scaling, weighted scoring and per-title deduplication.

The product table is built as: complete rows with a positive finite price,
each feature scaled by the bounds over all cleaned rows (0 when a feature is
constant), a weighted score, then the best-scoring row per title. Each row's
score comes from that row's own values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import best_per_group, top_k, with_row_number
from vitrine.schema import DEFAULT_WEIGHTS, FEATURES, PRODUCT_COLUMNS

def product_order() -> list[Column]:
    """Best first: score descending, ties to the lowest variant_id."""
    return [F.col("score").desc(), F.col("variant_id").asc()]


def feature_value(name: str) -> Column:
    """A scoring feature as a double; availability counts as 1 or 0."""
    if name == "available":
        return F.col("available").cast("int").cast("double")
    return F.col(name).cast("double")


def complete_condition() -> Column:
    """Price, available and grams all present, and price not NaN."""
    return (F.col("price").isNotNull() & ~F.isnan("price")
            & F.col("available").isNotNull() & F.col("grams").isNotNull())


def clean_condition() -> Column:
    """A complete row with a finite price above zero."""
    return complete_condition() & (F.col("price") > 0) & (F.col("price") < float("inf"))


def drop_incomplete(variants: DataFrame) -> DataFrame:
    """Rows whose price, available and grams are all present and price is not NaN."""
    return variants.where(complete_condition())


def positive_price(variants: DataFrame) -> DataFrame:
    """Complete rows with a finite price above zero (the cleaned rows)."""
    return variants.where(clean_condition())


def bound_columns(features: list[str] = FEATURES) -> list[Column]:
    """Aggregates ``<f>_min`` and ``<f>_max`` of each feature."""
    return [how(feature_value(f)).alias(f"{f}_{name}")
            for f in features for how, name in ((F.min, "min"), (F.max, "max"))]


def scaler_bounds(cleaned: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row holding ``<f>_min`` and ``<f>_max`` of each feature over ``cleaned``."""
    return cleaned.agg(*bound_columns(features))


def bounds_by_feature(bounds: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The one-row bounds as rows (feature, min_value, max_value)."""
    stack = ", ".join(f"'{f}', {f}_min, {f}_max" for f in features)
    return bounds.selectExpr(f"stack({len(features)}, {stack}) AS (feature, min_value, max_value)")


def bounds_of_features(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The one-row bounds back from saved rows (feature, min_value, max_value)."""
    return rows.agg(*[F.max(F.when(F.col("feature") == f, F.col(f"{b}_value"))).alias(f"{f}_{b}")
                      for f in features for b in ("min", "max")])


def scaled(name: str) -> Column:
    """(x - min) / (max - min) against the joined bounds; 0 for a constant feature."""
    x = feature_value(name)
    return F.coalesce(
        F.try_divide(x - F.col(f"{name}_min"), F.col(f"{name}_max") - F.col(f"{name}_min")),
        F.lit(0.0),
    )


def minmax_scale(cleaned: DataFrame, bounds: DataFrame | None = None,
                 features: list[str] = FEATURES) -> DataFrame:
    """Add ``<f>_scaled`` for each feature, scaled over the whole of ``cleaned``.

    The bounds are a single row, so the cross join broadcasts a fixed-size table.
    """
    if bounds is None:
        bounds = scaler_bounds(cleaned, features)
    joined = cleaned.crossJoin(F.broadcast(bounds))
    out = joined.select("*", *[scaled(f).alias(f"{f}_scaled") for f in features])
    return out.drop(*[f"{f}_{b}" for f in features for b in ("min", "max")])


def weighted_sum(value: Callable[[str], Column], weights: dict[str, float] | None = None) -> Column:
    """The weighted sum of ``value`` of each feature, added in feature order."""
    w = dict(DEFAULT_WEIGHTS if weights is None else weights)
    total = None
    for f in FEATURES:
        term = value(f) * F.lit(float(w[f]))
        total = term if total is None else total + term
    return total


def weighted_score(scaled_rows: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``score``: the weighted sum of the scaled features."""
    return scaled_rows.withColumn("score", weighted_sum(lambda f: F.col(f"{f}_scaled"), weights))


def score_variants(variants: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Cleaned rows with their scaled features and score."""
    return weighted_score(minmax_scale(positive_price(variants)), weights)


def best_per_title(scored: DataFrame, key: str = "title",
                   columns: list[str] = PRODUCT_COLUMNS) -> DataFrame:
    """The highest-scoring row of each ``key`` group; ties go to the lowest variant_id."""
    keep = list(dict.fromkeys([key] + columns))
    best = best_per_group(scored.select(*keep), key,
                          [F.col("score"), F.negative(F.col("variant_id"))])
    return best.select(*columns)


def products(variants: DataFrame, weights: dict[str, float] | None = None,
             key: str = "title") -> DataFrame:
    """The product table: one scored row per title."""
    return best_per_title(score_variants(variants, weights), key)


def rank_by_score(products_df: DataFrame) -> DataFrame:
    """All products with ``rank`` 1, 2, 3 ... by score descending, ties to the lowest id."""
    return with_row_number(products_df, product_order(), "rank")


def top_k_products(products_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products with their rank; fewer when fewer exist."""
    return top_k(products_df, k, product_order(), "rank")
