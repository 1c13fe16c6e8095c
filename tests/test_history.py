"""The catalog over the runs, against a plain-Python walk that merges run after run."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.brute_ingest import Ingest, apply, stored_table
from tests.conftest import data_dir, rows_of
from vitrine.operators import history
from vitrine.plans import history_jobs


@pytest.fixture(scope="module")
def walked():
    """The runs in order, and the merged table before and after each."""
    ingest = Ingest(data_dir("sf0.001"))
    runs = sorted(ingest.runs.values(), key=lambda r: (r["started_at"], r["run_id"]))
    tables = [stored_table(data_dir("sf0.001"))]
    for run in runs:
        tables.append(apply(tables[-1], [a for a in ingest.arrivals() if a["_crawl"][0] == run["run_id"]]))
    return ingest, runs, tables


def offered(row) -> bool:
    return row["price"] is not None and math.isfinite(row["price"]) and row["price"] > 0


def test_vendor_price_index(spark, walked):
    _, runs, tables = walked
    want = []
    for run, table in zip(runs, tables[1:]):
        prices: dict[str, list[float]] = {}
        for row in table.values():
            if row["available"] and offered(row) and row["vendor"] is not None:
                prices.setdefault(row["vendor"], []).append(row["price"])
        want += [(run["run_id"], vendor, round(median(p), 9)) for vendor, p in prices.items()]
    assert rows_of(history_jobs.vendor_price_index(spark, data_dir("sf0.001"))) == sorted(want, key=repr)


def test_price_history(spark, walked):
    _, runs, tables = walked
    want = []
    for vid in tables[-1]:
        periods = []
        for run, table in zip([None, *runs], tables):
            if vid in table:
                state = (table[vid]["price"], table[vid]["available"])
                if not periods or periods[-1][1] != state:
                    periods.append((run and run["started_at"].replace(tzinfo=None), state))
        ends = [start for start, _ in periods[1:]] + [None]
        want += [(vid, i, start, end, *state) for i, ((start, state), end) in enumerate(zip(periods, ends), 1)]
    got = rows_of(history_jobs.price_history(spark, data_dir("sf0.001")))
    assert got == sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in want], key=repr)


def test_top_k_stability(spark, walked):
    _, runs, tables = walked

    def top(table):
        rows = [r for r in table.values() if offered(r) and r["available"] is not None and r["grams"] is not None]
        bounds = {f: (min(float(r[f]) for r in rows), max(float(r[f]) for r in rows))
                  for f in ("price", "available", "grams")}

        def score(r):
            parts = {f: (float(r[f]) - low) / (high - low) if high > low else 0.0 for f, (low, high) in bounds.items()}
            return 0.4 * parts["price"] + 0.3 * parts["available"] + 0.3 * parts["grams"]

        best: dict = {}
        for r in rows:
            best[r["title"]] = max(best.get(r["title"], (-1.0, 0)), (score(r), -r["variant_id"]))
        return set(sorted(best, key=best.get, reverse=True)[:10])

    tops = [top(t) for t in tables[1:]]
    want = [(b["run_id"], a["run_id"], len(x), len(x & y)) for a, b, x, y in zip(runs, runs[1:], tops, tops[1:])]
    assert rows_of(history_jobs.top_k_stability(spark, data_dir("sf0.001"))) == sorted(want, key=repr)


def test_delisted_variants(spark, walked):
    ingest, _, _ = walked
    order = ingest.crawl_order()
    last = {a["variant_id"]: a["_crawl"] for a in ingest.arrivals()}
    want = []
    for vid, crawl in last.items():
        host = ingest.positions[crawl].lower()
        later = [c for c in order[order.index(crawl) + 1:]
                 if ingest.positions[c].lower() == host and ingest.stops[c][1] == "empty"]
        if later:
            want.append((vid, host, crawl[0], later[0][0]))
    assert rows_of(history_jobs.delisted_variants(spark, data_dir("sf0.001"))) == sorted(want, key=repr)


def test_periods_of_odd_states(spark):
    """Rows made up for the test: NULL and NaN prices that stay, a return to an old price, a new variant."""
    day = dt.datetime(2026, 1, 1)
    runs = history.numbered_runs(spark.createDataFrame(
        [(i, day + dt.timedelta(days=i)) for i in (1, 2, 3)], "run_id long, started_at timestamp"))
    columns = "variant_id long, title string, vendor string, grams long, price double, available boolean"
    stored = spark.createDataFrame([(1, None, "v", 5, None, True), (2, "b", None, 5, float("nan"), True),
                                    (3, "c", "v", 5, 1.0, True)], columns)
    arrived = spark.createDataFrame(
        [(1, "new", "v", 5, None, True, 1, 1), (2, "b", "v", 5, float("nan"), True, 1, 2),
         (3, "c", "v", 5, 2.0, True, 1, 3), (3, "c", "v", 5, 3.0, True, 1, 4), (3, "c", "v", 5, 1.0, True, 3, 9),
         (4, "d", "w", 5, 7.0, False, 2, 5)], columns + ", run_id long, seq int")
    periods = history.variant_periods(stored, arrived, runs)
    got = sorted((r["variant_id"], r["run_no"], r["next_no"], str(r["price"]), r["title"]) for r in periods.collect())
    assert got == [(1, 0, None, "None", None), (2, 0, None, "nan", "b"), (3, 0, 1, "1.0", "c"),
                   (3, 1, 3, "3.0", "c"), (3, 3, None, "1.0", "c"), (4, 2, None, "7.0", "d")]


PERIODS = ("variant_id long, run_no long, next_no long, price double, available boolean, title string, vendor string, "
           "grams long")


def run_table(spark, n):
    return spark.range(1, n + 1).select((F.col("id") + 100).alias("run_id"), F.col("id").alias("run_no"))


def test_every_run_is_ranked_and_priced_on_its_own(spark):
    """Periods made up for the test: changing scales, equal scores, few titles in the first runs, missing titles."""
    rng, n_runs, k, rows = random.Random(5), 21, 4, []
    for vid in range(150):
        at = rng.choice([0, 0, 0, 5, 12, 20]) if vid % 5 else rng.choice([0, 1])
        title = rng.choice([None, "a"]) if at < 5 else rng.choice("bcdefghij")
        while at is not None:
            end = rng.choice([None, at + 1, at + rng.randint(1, 9)])
            end = None if end is None or end > n_runs else end
            price = rng.choice([1.0, 2.0, 2.5, 9.99, 10.0, 10.01, rng.uniform(1, 400)])
            rows.append((vid, at, end, price, rng.random() < 0.7, title, rng.choice("xy"), rng.choice([0, 5, 5000])))
            at = end
    periods, runs = spark.createDataFrame(rows, PERIODS), run_table(spark, n_runs)
    tops, medians = set(), {}
    for run in range(1, n_runs + 1):
        table = [r for r in rows if r[1] <= run and (r[2] is None or r[2] > run)]
        bounds = [(min(float(r[i]) for r in table), max(float(r[i]) for r in table)) for i in (3, 4, 7)]
        best: dict = {}
        for r in table:
            p, a, g = [(float(r[i]) - low) / (high - low) if high > low else 0.0 for i, (low, high) in zip((3, 4, 7), bounds)]
            best[r[5]] = max(best.get(r[5], (-1.0, 0)), (p * 0.4 + a * 0.3 + g * 0.3, -r[0]))
        tops |= {(run, title) for title in sorted(best, key=best.get, reverse=True)[:k]}
        for vendor in {r[6] for r in table if r[4]}:
            medians[run + 100, vendor] = median(r[3] for r in table if r[4] and r[6] == vendor)
    got = history.top_k_by_run(periods, runs, k).collect()
    assert len(got) == len(tops) and {tuple(r) for r in got} == tops
    got = {(r["run_id"], r["vendor"]): r["median_price"] for r in history.vendor_price_index(periods, runs).collect()}
    assert got == pytest.approx(medians, rel=1e-12)


def test_many_runs_cost_no_row_per_variant_and_run(spark):
    """40,000 variants over 20,000 runs, made up for the test."""
    runs = run_table(spark, 20_000)
    periods = spark.range(1, 40_001).selectExpr(
        "id AS variant_id", "0L AS run_no", "CAST(NULL AS bigint) AS next_no", "id / 100D AS price", "true AS available",
        "string(id % 1000) AS title", "'v' AS vendor", "id % 7 AS grams")
    start = time.time()
    stability = history.top_k_stability(periods, runs, 10)
    assert stability.where("previous_count = 10 and stayed = 10").count() == 19_999
    index = history.vendor_price_index(periods, runs)
    assert index.where("median_price = 200.005").count() == 20_000
    assert time.time() - start < 100
