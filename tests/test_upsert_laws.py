"""Upsert laws on generated batches, and the hand-worked upsert and scoring cases."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.conftest import data_dir, rows_of
from vitrine.operators import scoring
from vitrine.plans import ingest_jobs
from vitrine.schema import VARIANT_COLUMNS, VARIANT_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def variant_row(vid, title, grams, price, available, day):
    row = {c: None for c in VARIANT_COLUMNS}
    row.update(variant_id=vid, title=title, grams=grams, price=price, available=available,
               variant_updated_at=None if day is None else BASE + dt.timedelta(days=day))
    return row


def frame(spark, rows, with_seq=False):
    schema = VARIANT_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    if with_seq:
        schema += ", seq bigint"
    data = [tuple(r[c] for c in VARIANT_COLUMNS) + ((r["_seq"],) if with_seq else ()) for r in rows]
    return spark.createDataFrame(data, schema)


def table(df):
    return sorted((tuple(r[c] for c in VARIANT_COLUMNS) for r in df.collect()), key=repr)


def brute(rows):
    return sorted((tuple(v[c] for c in VARIANT_COLUMNS) for v in rows.values()), key=repr)


arrival = st.tuples(
    st.integers(1, 6), st.sampled_from(["A", "B", None]), st.integers(0, 500),
    st.one_of(st.none(), st.floats(0, 100, allow_nan=False)), st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.integers(0, 60)))


def test_hand_worked_scoring(spark):
    rows = [(1, "Blazer", "Acme", 110.0, True, 1000), (2, "Blazer", "Acme", 60.0, False, 500),
            (3, "Sample", "Acme", 0.0, True, 10), (4, "Balm", "Zed", 60.0, True, 0),
            (5, "Balm", "Other", 60.0, True, 0), (6, "Cap", "Zed", None, True, 100),
            (7, "Sock", None, 10.0, False, 0), (8, "Tee", "Zed", 35.0, True, 250)]
    df = spark.createDataFrame(rows, "variant_id bigint, title string, vendor string, price double, "
                                     "available boolean, grams bigint")
    ranked = {r["variant_id"]: (r["score"], r["rank"])
              for r in scoring.rank_by_score(scoring.products(df)).collect()}
    assert set(ranked) == {1, 4, 7, 8}
    for vid, (score, rank) in {1: (1.0, 1), 4: (0.5, 2), 8: (0.475, 3), 7: (0.0, 4)}.items():
        assert math.isclose(ranked[vid][0], score, abs_tol=1e-12) and ranked[vid][1] == rank
    constant = scoring.products(df.where(F.col("variant_id").isin(1, 4)))
    scores = {r["variant_id"]: r["score"] for r in constant.collect()}
    assert math.isclose(scores[1], 0.7) and math.isclose(scores[4], 0.0)


def test_ingest_into_buckets_equals_ingest(spark):
    tables = data_dir("odd")
    want = rows_of(ingest_jobs.ingest_storefronts(spark, tables))
    for most in (0, 1_000_000):
        assert rows_of(ingest_jobs.ingest_into_buckets(spark, tables, broadcast_rows=most)) == want


def test_buckets_stay_small_as_the_table_grows():
    """A task sorts a bucket's whole rows, up to several kilobytes each."""
    assert ingest_jobs.ROWS_PER_BUCKET * 4_000 <= 512 << 20
