"""Feed and ingest jobs agree with a plain-Python walk over the same landed pages."""

from __future__ import annotations

import pytest

from tests.brute_ingest import Ingest, apply, flatten, stored_table
from tests.conftest import data_dir, normalise
from vitrine.plans import feed_jobs, ingest_jobs
from vitrine.schema import VARIANT_COLUMNS

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    tables = data_dir(request.param)
    return tables, Ingest(tables)


def as_set(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def test_domain_table(spark, case):
    tables, ref = case
    got = as_set(feed_jobs.domain_table(spark, tables).collect())
    want = as_set((r, p, h) for (r, p), h in ref.positions.items())
    assert got == want


def test_parse_catalog_pages(spark, case):
    tables, ref = case
    got = as_set(feed_jobs.parse_catalog_pages(spark, tables).collect())
    want = as_set(k + (s, len(p) if s == "products" else 0) for k, (s, p) in ref.states.items())
    assert got == want


def test_page_cutoff(spark, case):
    tables, ref = case
    assert as_set(feed_jobs.page_cutoff(spark, tables).collect()) == as_set(ref.kept())


def test_domain_stop_reasons(spark, case):
    tables, ref = case
    got = as_set(feed_jobs.domain_stop_reasons(spark, tables).collect())
    want = as_set(c + (ref.positions[c], stop - 1, reason, "ok" if reason == "empty" else "fail")
                  for c, (stop, reason) in ref.stops.items())
    assert got == want


def test_ingest_counts_and_report(spark, case):
    tables, ref = case
    counts = {}
    for key, i, j, product, variant in ref.elements():
        if flatten(product, variant)["variant_id"] is not None:
            counts[key[:2]] = counts.get(key[:2], 0) + 1
    got = as_set(feed_jobs.ingest_counts(spark, tables).collect())
    want = as_set(c + (h, counts.get(c, 0)) for c, h in ref.positions.items())
    assert got == want
    report = {r["run_id"]: r for r in feed_jobs.ingest_report(spark, tables).collect()}
    for run_id in ref.runs:
        listed = sorted(c for c in ref.positions if c[0] == run_id)
        ok = [ref.positions[c] for c in listed if ref.stops[c][1] == "empty"]
        fail = [ref.positions[c] for c in listed if ref.stops[c][1] != "empty"]
        assert list(report[run_id]["ok"]) == ok
        assert list(report[run_id]["fail"]) == fail
        assert report[run_id]["products_scraped"] == sum(counts.get(c, 0) for c in listed)


def test_quarantine(spark, case):
    tables, ref = case
    want = []
    for key, row in ref.pages.items():
        crawl = key[:2]
        if crawl not in ref.stops:
            want.append(key + (row["domain"], "unknown_crawl", ref.copies[key]))
            continue
        stop, reason = ref.stops[crawl]
        max_pages = ref.runs[key[0]]["max_pages"]
        if 1 <= key[2] < stop or (reason == "empty" and key[2] == stop):
            continue
        if max_pages is not None and key[2] > max_pages:
            why = "over_max_pages"
        elif key[2] > stop:
            why = "after_stop"
        else:
            why = ref.states[key][0]
        want.append(key + (row["domain"], why, ref.copies[key]))
    assert as_set(feed_jobs.quarantine_bad_pages(spark, tables).collect()) == as_set(want)


def test_flatten_and_arrivals(spark, case):
    tables, ref = case
    want = as_set(key + (i, j) + tuple(flatten(p, v)[c] for c in VARIANT_COLUMNS)
                  for key, i, j, p, v in ref.elements())
    assert as_set(feed_jobs.flatten_variants(spark, tables).collect()) == want
    arrivals = ref.arrivals()
    got = feed_jobs.variant_arrivals(spark, tables).orderBy("arrival_seq").collect()
    assert [r["arrival_seq"] for r in got] == list(range(1, len(arrivals) + 1))
    assert [normalise(tuple(r[c] for c in VARIANT_COLUMNS)) for r in got] == \
        [normalise(tuple(a[c] for c in VARIANT_COLUMNS)) for a in arrivals]


def test_rejected_variants(spark, case):
    tables, ref = case
    want = as_set(key + (i, j, flatten(p, v)["product_id"]) for key, i, j, p, v in ref.elements()
                  if flatten(p, v)["variant_id"] is None)
    assert as_set(feed_jobs.rejected_variants(spark, tables).collect()) == want


def table_rows(df):
    return as_set(tuple(r[c] for c in VARIANT_COLUMNS) for r in df.collect())


def dict_rows(table):
    return as_set(tuple(v[c] for c in VARIANT_COLUMNS) for v in table.values())


def test_ingest_storefronts(spark, case):
    tables, ref = case
    want = dict_rows(apply(stored_table(tables), ref.arrivals()))
    assert table_rows(ingest_jobs.ingest_storefronts(spark, tables)) == want


def test_backfill(spark, case):
    tables, ref = case
    assert table_rows(ingest_jobs.backfill_variant_table(spark, tables)) == dict_rows(apply({}, ref.arrivals()))


def test_upsert_one_run(spark, case):
    tables, ref = case
    first = min(ref.runs.values(), key=lambda r: (r["started_at"], r["run_id"]))["run_id"]
    batch = [a for a in ref.arrivals() if a["_crawl"][0] == first]
    want = dict_rows(apply(stored_table(tables), batch))
    assert table_rows(ingest_jobs.upsert_variants(spark, tables, first)) == want


def test_restart_matches_uninterrupted(spark, case):
    tables, ref = case
    want = dict_rows(apply(stored_table(tables), ref.arrivals()))
    for c in (0, 1, len(ref.crawl_order())):
        assert table_rows(ingest_jobs.restart_ingest(spark, tables, c)) == want


def test_price_changes(spark, case):
    tables, ref = case
    stored = stored_table(tables)
    last = {}
    for a in ref.arrivals():
        last[a["variant_id"]] = a
    want = as_set((vid, stored[vid]["price"], a["price"],
                   None if stored[vid]["price"] is None or a["price"] is None else a["price"] - stored[vid]["price"],
                   stored[vid]["available"], a["available"])
                  for vid, a in last.items() if vid in stored)
    assert as_set(ingest_jobs.price_changes(spark, tables).collect()) == want
