"""Reference SQL for the scoring jobs, runnable on DuckDB over the stored_variants table.

Used by the test suite to check the Spark jobs against an independent statement
of what they compute. ``PRODUCTS_CTE`` is the product table: cleaned rows,
min-max scaled over all cleaned rows, weighted 0.4/0.3/0.3, best row per title.
"""

CLEANED_CTE = """
cleaned AS (
  SELECT *, CAST(CAST(available AS INT) AS DOUBLE) AS a, CAST(grams AS DOUBLE) AS g
  FROM stored_variants
  WHERE price IS NOT NULL AND available IS NOT NULL AND grams IS NOT NULL
    AND NOT isnan(price) AND isfinite(price) AND price > 0),
bounds AS (
  SELECT min(price) AS p0, max(price) AS p1, min(a) AS a0, max(a) AS a1, min(g) AS g0, max(g) AS g1
  FROM cleaned),
scaled AS (
  SELECT cleaned.*,
         coalesce((price - p0) / nullif(p1 - p0, 0), 0) AS price_scaled,
         coalesce((a - a0) / nullif(a1 - a0, 0), 0) AS available_scaled,
         coalesce((g - g0) / nullif(g1 - g0, 0), 0) AS grams_scaled
  FROM cleaned CROSS JOIN bounds),
scored AS (
  SELECT *, price_scaled * 0.4e0 + available_scaled * 0.3e0 + grams_scaled * 0.3e0 AS score
  FROM scaled)"""

PRODUCTS_CTE = CLEANED_CTE + """,
by_title AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY score DESC, variant_id) AS rn
  FROM scored),
products AS (
  SELECT variant_id, title, vendor, price, available, grams, score FROM by_title WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, variant_id) AS rank FROM products)"""


def top_k_cte(k: int = 10) -> str:
    return PRODUCTS_CTE + f""",
top_k AS (SELECT * FROM ranked WHERE rank <= {int(k)})"""


SCAN_VARIANTS_SQL = "SELECT * FROM stored_variants"

DROP_INCOMPLETE_SQL = """
SELECT * FROM stored_variants
WHERE price IS NOT NULL AND available IS NOT NULL AND grams IS NOT NULL AND NOT isnan(price)"""

POSITIVE_PRICE_SQL = """
SELECT * EXCLUDE (a, g) FROM (WITH """ + CLEANED_CTE + """ SELECT * FROM cleaned)"""

MINMAX_SCALE_SQL = "WITH " + CLEANED_CTE + """
SELECT variant_id, price_scaled, available_scaled, grams_scaled FROM scaled"""

SCALER_BOUNDS_SQL = "WITH " + CLEANED_CTE + """
SELECT 'price' AS feature, p0 AS min_value, p1 AS max_value FROM bounds
UNION ALL SELECT 'available', a0, a1 FROM bounds
UNION ALL SELECT 'grams', g0, g1 FROM bounds"""

WEIGHTED_SCORE_SQL = "WITH " + CLEANED_CTE + " SELECT variant_id, score FROM scored"

BEST_PER_TITLE_SQL = "WITH " + PRODUCTS_CTE + " SELECT * FROM products"

SCORE_CATALOG_SQL = "WITH " + PRODUCTS_CTE + " SELECT * FROM ranked"

RANK_BY_SCORE_SQL = "WITH " + PRODUCTS_CTE + " SELECT variant_id, rank FROM ranked"

TOP_K_PRODUCTS_SQL = "WITH " + top_k_cte() + """
SELECT rank, variant_id, title, vendor, price, score FROM top_k"""

RECORD_FUNNEL_SQL = "WITH " + PRODUCTS_CTE + """
SELECT (SELECT count(*) FROM stored_variants) AS initial_records,
       (SELECT count(*) FROM cleaned) AS cleaned_records,
       (SELECT count(*) FROM products) AS unique_products"""

AVERAGE_SCORE_SQL = "WITH " + top_k_cte() + """
SELECT (SELECT avg(score) FROM products) AS products_average_score,
       (SELECT avg(score) FROM top_k) AS top_k_average_score"""

PRICE_STATS_SQL = "WITH " + PRODUCTS_CTE + """
SELECT avg(price) AS mean, min(price) AS min, max(price) AS max, stddev_samp(price) AS std
FROM products"""

VENDOR_COUNT_SQL = "WITH " + PRODUCTS_CTE + """
SELECT count(DISTINCT vendor) AS vendors_count FROM products"""

VENDOR_DISTRIBUTION_SQL = "WITH " + top_k_cte() + """
SELECT 'products' AS scope, vendor, count(*) AS count FROM products
WHERE vendor IS NOT NULL GROUP BY vendor
UNION ALL
SELECT 'top_k', vendor, count(*) FROM top_k WHERE vendor IS NOT NULL GROUP BY vendor"""

TOP_VENDORS_SQL = "WITH " + PRODUCTS_CTE + """,
counts AS (SELECT vendor, count(*) AS product_count FROM products
           WHERE vendor IS NOT NULL GROUP BY vendor)
SELECT CAST(row_number() OVER (ORDER BY product_count DESC, vendor) AS INT) AS rank,
       vendor, product_count
FROM counts ORDER BY product_count DESC, vendor LIMIT 5"""

TOP_K_PRICE_SUMMARY_SQL = "WITH " + top_k_cte() + """
SELECT avg(price) AS average_price, [min(price), max(price)] AS price_range FROM top_k"""

MODAL_VENDOR_SQL = "WITH " + top_k_cte() + """
SELECT (SELECT vendor FROM top_k WHERE vendor IS NOT NULL
        GROUP BY vendor ORDER BY count(*) DESC, vendor LIMIT 1) AS most_represented_vendor"""

SCORE_QUANTILE_SQL = "WITH " + top_k_cte() + """
SELECT quantile_cont(score, 0.8) AS score_threshold FROM top_k"""

QUANTILE_FILTER_SQL = "WITH " + top_k_cte() + """,
q AS (SELECT quantile_cont(score, 0.8) AS t FROM top_k)
SELECT rank, variant_id, price, score FROM top_k, q WHERE score >= t"""

OPTIMAL_PRICE_RANGE_SQL = "WITH " + top_k_cte() + """,
q AS (SELECT quantile_cont(score, 0.8) AS t FROM top_k)
SELECT [min(price), max(price)] AS optimal_price_range FROM top_k, q WHERE score >= t"""

STAGE_TABLES_SQL = BEST_PER_TITLE_SQL
WRITE_VARIANTS_SQL = SCAN_VARIANTS_SQL
