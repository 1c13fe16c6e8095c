"""Model laws: k-means labels, the forest's range and fit, importances, save and reload."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import models
from vitrine.plans import model_jobs
from vitrine.plans.scoring_jobs import load_products
from vitrine.session import new_work_path


def test_kmeans_laws(spark):
    prods = load_products(spark, data_dir("sf0.01"))
    scaled = models.rescale_products(prods)
    labels, _, centers = models.kmeans_segments(scaled, 3)
    rows = scaled.join(labels, "variant_id").collect()
    pts = {r["variant_id"]: ([r[c] for c in models.SCALED], r["cluster"]) for r in rows}
    assert sorted({c for _, c in pts.values()}) == [0, 1, 2]
    means = {}
    for x, c in pts.values():
        means.setdefault(c, []).append(x)
    means = {c: [sum(v[i] for v in xs) / len(xs) for i in range(3)] for c, xs in means.items()}
    assert [means[c] for c in range(3)] == sorted(means.values())
    for x, c in pts.values():
        own = math.dist(x, means[c])
        assert all(own <= math.dist(x, means[o]) + 1e-9 for o in means)
    shuffled = scaled.repartition(5).orderBy(F.rand(11))
    again, _, _ = models.kmeans_segments(shuffled, 3)
    assert dict(again.collect()) == dict(labels.collect())


def test_kmeans_rejects_bad_k(spark):
    scaled = models.rescale_products(load_products(spark, data_dir("sf0.01")))
    for k in (1, 10_000):
        try:
            models.kmeans_segments(scaled, k)
        except ValueError:
            continue
        raise AssertionError(f"k={k} accepted")


def test_forest_laws(spark):
    fit = model_jobs.fit_models(load_products(spark, data_dir("sf0.1")))
    train = fit.train_rows().agg(F.min("score"), F.max("score"), F.count(F.lit(1))).first()
    test = fit.test_predictions()
    bounds = test.agg(F.min("predicted_score"), F.max("predicted_score")).first()
    assert train[0] <= bounds[0] and bounds[1] <= train[1]
    n = fit.products.count()
    if n >= 1000:
        from vitrine.operators import metrics
        assert metrics.r2(test).first()[0] >= 0.95
    importances = dict(models.feature_importance(fit.forest))
    assert set(importances) == {"price", "available", "grams", "cluster"}
    assert all(v >= 0 for v in importances.values())
    assert math.isclose(sum(importances.values()), 1.0, abs_tol=1e-9)
    path = new_work_path(spark, "forest-test")
    models.save_forest(fit.forest, path)
    reloaded = models.load_forest(path)
    a = dict(models.predict(fit.forest, fit.clustered).select("variant_id", "predicted_score").collect())
    b = dict(models.predict(reloaded, fit.clustered).select("variant_id", "predicted_score").collect())
    assert a == b
