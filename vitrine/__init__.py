"""Spark-native analytics for storefront product catalogs.

The package turns paginated storefront catalog pages into a variant table kept
current by upserts, scores and deduplicates the variants, segments products
with k-means, models the score with a random forest and reports on the top
products. Every step is a function over Spark DataFrames; see README.md.
"""

__all__ = ["schema", "session"]
