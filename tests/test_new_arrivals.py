"""New variants are scored with what the stored catalog taught, by hand-worked formulas."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from vitrine.operators import scoring
from vitrine.plans import ingest_jobs, pipeline
from vitrine.plans.scoring_jobs import load_variants


def test_new_variants_use_the_stored_bounds(spark):
    folder = data_dir("sf0.001")
    stored = load_variants(spark, folder).toPandas()
    merged = ingest_jobs.ingest_storefronts(spark, folder)
    clean = scoring.positive_price(load_variants(spark, folder)).select("price", "grams").toPandas()
    low, high = clean.min(), clean.max()
    new = {r["variant_id"]: r for r in scoring.positive_price(merged).collect()
           if r["variant_id"] not in set(stored["variant_id"])}
    got = {r["variant_id"]: r for r in pipeline.score_new_arrivals(spark, folder).collect()}
    assert got and got.keys() == new.keys()
    for vid, row in got.items():
        price, grams = ((new[vid][c] - low[c]) / (high[c] - low[c]) for c in ("price", "grams"))
        assert row["score"] == pytest.approx(0.4 * price + 0.3 * new[vid]["available"] + 0.3 * grams)
        assert row["cluster"] in (0, 1, 2) and abs(row["predicted_score"] - row["score"]) < 0.3
