"""Odd feed rows built by the test: host lists, page states and field values.

All storefront names, pages and products here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.brute_ingest import flatten, hosts, state_of
from vitrine.operators import feeds
from vitrine.schema import ELEMENT_KEY, VARIANT_COLUMNS

RUN_SCHEMA = "run_id long, started_at timestamp, domains_json string, n_clusters int, top_k int, max_pages int"
PAGE_SCHEMA = ("run_id long, domain_pos int, domain string, page int, status int, body string, "
               "error string, fetched_at timestamp")
T0 = dt.datetime(2026, 1, 1)


def test_domain_table_edges(spark):
    lists = ['["a.example", "B.example", "a.example"]', '[\n  "x.example",\n  null\n]',
             '["cut.example", "trunc', '{"hosts": ["a"]}', '"a.example"', '[]', 'not json']
    runs = spark.createDataFrame([(i, T0, j, 3, 10, None) for i, j in enumerate(lists)], RUN_SCHEMA)
    got = sorted(tuple(r) for r in feeds.domain_table(runs).collect())
    want = sorted((i, p, h) for i, j in enumerate(lists) for p, h in enumerate(hosts(j) or []))
    assert got == want
    assert (0, 2, "a.example") in got and (1, 1, None) in got


BODIES = [
    '{"products": [{"id": 1, "variants": [{"id": 10}]}]}', '  {"products": []}  ', "{}", "null", "[]",
    '{"products": null}', '{"products": 5}', '{"products": {"a": 1}}', '{"products": [{"id": 1}',
    "<html>busy</html>", "", '{"products": [5, "x"]}',
]


def test_page_states_match_brute_force(spark):
    rows = [(1, 0, "s.example", i + 1, 200, b, None, T0) for i, b in enumerate(BODIES)]
    rows += [(1, 0, "s.example", 50, None, None, "ReadTimeout", T0), (1, 0, "s.example", 51, 503, "", None, T0)]
    landed = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {r["page"]: (r["state"], r["n_products"]) for r in feeds.page_table(landed).collect()}
    for run_id, pos, domain, page, status, body, error, at in rows:
        state, products = state_of({"status": status, "body": body})
        assert got[page] == (state, len(products) if state == "products" else 0), (page, body)


PRODUCTS = [
    {"id": 1, "title": "  Soft Tee  ", "handle": "t", "body_html": "<p>Soft <b>cotton</b>, navy</p><!-- x -->",
     "vendor": "Zed", "product_type": "Tops", "tags": ["a", "é", "a"],
     "published_at": "2024-03-10T02:30:00-05:00", "created_at": "2024-01-01T10:00:00.987Z",
     "updated_at": "2024-01-01", "images": [{"src": "i.jpg", "width": 10, "height": 20}],
     "variants": [
         {"id": 11, "title": "S", "option1": "Red", "option2": None, "price": "19.99", "compare_at_price": "",
          "available": True, "grams": 100, "created_at": "2024", "updated_at": "2024-02-30T00:00:00Z",
          "featured_image": None, "requires_shipping": True, "taxable": False, "sku": "A1"},
         {"id": None, "price": 0, "available": None, "grams": None},
         {"id": 12, "price": " 12.5 ", "compare_at_price": "1,299.00", "featured_image": {"src": "f.jpg"}},
         {"id": 13, "price": "12d", "compare_at_price": "NaN", "created_at": "2024-1-1"},
         {"id": 14, "price": "0.00", "compare_at_price": 7, "updated_at": "2024-05-05 08:09"},
         {"id": "15", "price": True, "available": "yes", "grams": 2.5},
     ]},
    {"id": 2, "title": None, "body_html": None, "tags": "a, b", "images": [], "variants": []},
    {"id": 3, "tags": None, "images": [5], "variants": [{"id": 31, "price": -4}]},
    {"title": "no id", "variants": [{"id": 41}], "body_html": "A &amp; B&nbsp;<script>x()</script>"},
    "not a product",
]


def test_flatten_matches_brute_force(spark):
    body = json.dumps({"products": PRODUCTS})
    landed = spark.createDataFrame([(1, 0, "s.example", 1, 200, body, None, T0)], PAGE_SCHEMA)
    docs = landed.select("run_id", "domain_pos", "page", "domain", feeds.parsed_body().alias("doc"))
    got = {tuple(r[k] for k in ELEMENT_KEY): tuple(r[c] for c in VARIANT_COLUMNS)
           for r in feeds.flatten_variants(docs).collect()}
    want = {}
    for i, p in enumerate(PRODUCTS):
        variants = p.get("variants") if isinstance(p, dict) else None
        for j, v in enumerate(variants if isinstance(variants, list) else []):
            row = flatten(p, v)
            want[(1, 0, 1, i, j)] = tuple(row[c] for c in VARIANT_COLUMNS)
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == want[key], (key, got[key], want[key])
    first = got[(1, 0, 1, 0, 0)]
    named = dict(zip(VARIANT_COLUMNS, first))
    assert named["description"] == "Soft cotton , navy"
    assert named["published_at"] == dt.datetime(2024, 3, 10, 2, 30)
    assert named["tags"] == '["a","é","a"]'
    assert named["title"] == "  Soft Tee  "


def test_rejected_and_counts(spark):
    body = json.dumps({"products": PRODUCTS})
    landed = spark.createDataFrame([(1, 0, "s.example", 1, 200, body, None, T0),
                                    (1, 0, "s.example", 1, 200, body, None, T0),
                                    (1, 0, "s.example", 2, 200, '{"products": []}', None, T0)], PAGE_SCHEMA)
    runs = spark.createDataFrame([(1, T0, '["s.example"]', 3, 10, None)], RUN_SCHEMA)
    pages = feeds.page_table(landed)
    stops = feeds.crawl_stops(pages, runs)
    docs = feeds.kept_documents(landed, stops, pages)
    counts = feeds.ingest_counts(feeds.explode_variants(docs), stops).first()
    with_ids = sum(1 for p in PRODUCTS if isinstance(p, dict)
                   for v in (p.get("variants") or []) if flatten(p, v)["variant_id"] is not None)
    assert counts["variants_written"] == with_ids
    rejected = feeds.rejected_variants(docs).collect()
    assert sorted((r["product_pos"], r["variant_pos"]) for r in rejected) == [(0, 1), (0, 5)]
    assert pages.where(F.col("page") == 1).first()["copies"] == 2
