"""Metrics, reports, the split and the silhouette on small hand-built tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vitrine.operators import metrics
from vitrine.operators.silhouette import silhouette_estimate, silhouette_score

TOP_SCHEMA = ("rank bigint, variant_id bigint, title string, vendor string, price double, "
              "score double, predicted_score double, cluster int")


@pytest.fixture()
def top(spark):
    rows = [
        (1, 11, "A", "Zed", 100.0, 0.9, 0.85, 0),
        (2, 12, "B", "Acme", 40.0, 0.8, 0.80, 1),
        (3, 13, "C", "Zed", 60.0, 0.7, 0.75, 1),
        (4, 14, "D", "Acme", 20.0, 0.6, 0.50, 2),
        (5, 15, "E", None, 30.0, 0.5, 0.55, 0),
    ]
    return spark.createDataFrame(rows, TOP_SCHEMA)


def test_errors_and_correlation(top):
    assert math.isclose(metrics.mae(top).first()[0], 0.05, abs_tol=1e-12)
    assert math.isclose(metrics.mse(top).first()[0], 0.0035, abs_tol=1e-12)
    assert math.isclose(metrics.r2(top).first()[0], 0.825, abs_tol=1e-12)
    assert math.isclose(metrics.score_correlation(top).first()[0], 0.913812, abs_tol=1e-6)
    assert metrics.best_cluster(top).first()[0] == 1


def test_degenerate_statistics(spark, top):
    one = top.where(F.col("rank") == 1)
    assert metrics.score_correlation(one).first()[0] is None
    assert metrics.r2(one).first()[0] is None
    flat = top.withColumn("score", F.lit(0.5))
    assert metrics.score_correlation(flat).first()[0] is None
    assert metrics.r2(flat.withColumn("predicted_score", F.lit(0.5))).first()[0] == 1.0
    assert metrics.r2(flat).first()[0] == 0.0


def test_reports(top):
    report = metrics.top_k_report(top, 5).first()
    assert report["top_k_count"] == 5
    assert [p["title"] for p in report["selected_products"]] == ["A", "B", "C", "D", "E"]
    summary = report["summary_stats"]
    assert summary["average_price"] == 50.0
    assert list(summary["price_range"]) == [20.0, 100.0]
    assert summary["vendor_distribution"] == {"Zed": 2, "Acme": 2}
    assert summary["cluster_distribution"] == {0: 2, 1: 2, 2: 1}
    assert math.isclose(summary["average_score"], 0.7)
    evaluation = metrics.evaluation_report(top).first()
    recs = evaluation["business_recommendations"]
    assert recs["best_performing_cluster"] == 1
    assert recs["most_represented_vendor"] == "Acme"
    assert list(recs["optimal_price_range"]) == [100.0, 100.0]


@pytest.mark.parametrize("n,expected", [(5, 1), (10, 2), (11, 3), (15, 3), (197, 40)])
def test_split_has_exact_size(spark, n, expected):
    df = spark.range(1, n + 1).withColumnRenamed("id", "variant_id")
    split = metrics.train_test_split(df)
    assert split.count() == n
    assert split.where("is_test").count() == expected


def test_split_ignores_partitioning(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "variant_id")
    a = {r[0]: r[1] for r in metrics.train_test_split(df.repartition(1)).collect()}
    b = {r[0]: r[1] for r in metrics.train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    other = {r[0]: r[1] for r in metrics.train_test_split(df, seed=7).collect()}
    assert other != a


def points(spark, rows):
    return spark.createDataFrame(rows, "id long, cluster int, x array<double>")


def test_silhouette_small_cases(spark):
    line = points(spark, [(1, 0, [0.0]), (2, 0, [1.0]), (3, 1, [4.0]), (4, 1, [5.0])])
    assert math.isclose(silhouette_score(line).first()[0], (7 / 9 + 5 / 7) / 2, abs_tol=1e-12)
    single = points(spark, [(1, 0, [0.0]), (2, 1, [1.0]), (3, 1, [3.0])])
    # a one-member cluster scores 0; the other two points: a = 2, b = 1 and 3
    want = (0 + (1 - 2) / 2 + (3 - 2) / 3) / 3
    assert math.isclose(silhouette_score(single).first()[0], want, abs_tol=1e-12)
    one_cluster = points(spark, [(1, 0, [0.0]), (2, 0, [1.0])])
    assert silhouette_score(one_cluster).first()[0] is None


def brute_silhouette(rows):
    values = []
    for i, ci, xi in rows:
        own = [math.dist(xi, xj) for j, cj, xj in rows if cj == ci and j != i]
        if not own:
            values.append(0.0)
            continue
        a = sum(own) / len(own)
        others = {}
        for j, cj, xj in rows:
            if cj != ci:
                others.setdefault(cj, []).append(math.dist(xi, xj))
        b = min(sum(d) / len(d) for d in others.values())
        values.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return sum(values) / len(values)


def test_silhouette_tiles_match_brute_force(spark):
    import random
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.random(), float(rng.randrange(2)), rng.random()])
            for i in range(700)]
    got = silhouette_score(points(spark, rows), block_points=128).first()[0]
    assert math.isclose(got, brute_silhouette(rows), abs_tol=1e-9)


def test_silhouette_estimate(spark):
    import random
    rng = random.Random(9)
    rows = [(i, i % 2, [rng.random() + (i % 2), rng.random(), 0.0]) for i in range(3000)]
    df = points(spark, rows)
    exact = silhouette_estimate(df).first()
    assert exact["estimated"] is False
    approx = silhouette_estimate(df, exact_up_to=1000, anchors=800, refs_per_cluster=400).first()
    again = silhouette_estimate(df, exact_up_to=1000, anchors=800, refs_per_cluster=400).first()
    assert approx["estimated"] is True
    assert approx["silhouette_score"] == again["silhouette_score"]
    assert abs(approx["silhouette_score"] - exact["silhouette_score"]) <= 0.05 * abs(exact["silhouette_score"])
