"""The page fetcher stops each crawl where the ingest would, using a fake fetcher.

The storefront responses below are made up for the test; no server is contacted.
"""

from __future__ import annotations

import json
import time

from vitrine.operators import feeds
from vitrine.sources.fetch import fetch_catalog_pages, fetch_in_rounds, patient

PRODUCTS = json.dumps({"products": [{"id": 1, "variants": [{"id": 10}]}]})
EMPTY = json.dumps({"products": []})

SITES = {
    "a.example": [(200, PRODUCTS, None), (200, PRODUCTS, None), (200, EMPTY, None), (200, PRODUCTS, None)],
    "b.example": [(200, PRODUCTS, None), (429, "", None), (200, PRODUCTS, None)],
    "c.example": [(200, "<html>oops</html>", None)],
    "d.example": [(None, None, "ReadTimeout: read timed out")],
    "e.example": [(200, "{}", None)],
    "f.example": [(200, PRODUCTS, None), (200, PRODUCTS, None), (200, PRODUCTS, None)],
}


def fake_fetch(url: str):
    domain = url.split("/")[2]
    page = int(url.rsplit("=", 1)[1])
    pages = SITES[domain]
    return pages[page - 1] if page <= len(pages) else (404, "", None)


def test_fetch_stops_like_the_ingest(spark):
    crawls = spark.createDataFrame(
        [(1, i, d, 2 if d == "f.example" else None) for i, d in enumerate(sorted(SITES))],
        "run_id long, domain_pos int, domain string, max_pages int")
    landed = fetch_catalog_pages(crawls, fake_fetch, partitions=3)
    pages = {(r["domain"], r["page"]) for r in landed.collect()}
    assert pages == {("a.example", 1), ("a.example", 2), ("a.example", 3),
                     ("b.example", 1), ("b.example", 2), ("c.example", 1), ("d.example", 1),
                     ("e.example", 1), ("f.example", 1), ("f.example", 2)}
    runs = spark.createDataFrame(
        [(1, None, json.dumps(sorted(SITES)), 3, 10, None)],
        "run_id long, started_at timestamp, domains_json string, n_clusters int, top_k int, max_pages int")
    stops = feeds.crawl_stops(feeds.page_table(landed), runs)
    reasons = {r["domain"]: (r["pages_kept"], r["stop_reason"], r["status"]) for r in stops.collect()}
    assert reasons == {
        "a.example": (2, "empty", "ok"), "b.example": (1, "status", "fail"),
        "c.example": (0, "unreadable", "fail"), "d.example": (0, "error", "fail"),
        "e.example": (0, "empty", "ok"), "f.example": (2, "missing", "fail"),
    }


def test_fetch_in_rounds_lands_every_kept_page(spark, tmp_path):
    crawls = spark.createDataFrame(
        [(1, i, d, 2 if d == "f.example" else None) for i, d in enumerate(sorted(SITES))],
        "run_id long, domain_pos int, domain string, max_pages int")
    landed = fetch_in_rounds(crawls, str(tmp_path / "landing"), fake_fetch, pages_per_round=2)
    runs = spark.createDataFrame(
        [(1, None, json.dumps(sorted(SITES)), 3, 10, None)],
        "run_id long, started_at timestamp, domains_json string, n_clusters int, top_k int, max_pages int")
    stops = feeds.crawl_stops(feeds.page_table(landed), runs)
    reasons = {r["domain"]: (r["pages_kept"], r["stop_reason"]) for r in stops.collect()}
    assert reasons == {"a.example": (2, "empty"), "b.example": (1, "status"), "c.example": (0, "unreadable"),
                       "d.example": (0, "error"), "e.example": (0, "empty"), "f.example": (2, "missing")}
    pages = {(r["domain"], r["page"]) for r in landed.collect()}
    assert ("a.example", 4) in pages and ("f.example", 3) not in pages


def test_a_host_gets_few_requests_at_once(spark, tmp_path):
    def timed(url: str):
        start = time.time()
        time.sleep(0.1)
        return 200, json.dumps({"products": [start, time.time()]}), None

    crawls = spark.createDataFrame([(1, i, "big.example" if i < 3 else f"{i}.example", 8) for i in range(6)],
                                   "run_id long, domain_pos int, domain string, max_pages int")
    landed = fetch_in_rounds(crawls, str(tmp_path / "landing"), timed, partitions=16, per_host=2).collect()
    assert len(landed) == 48
    spans = [json.loads(r["body"])["products"] for r in landed if r["domain"] == "big.example"]
    assert max(sum(s <= start < e for s, e in spans) for start, _ in spans) <= 2


def test_silent_hosts_are_waited_for_together(spark):
    def silent(url: str):
        time.sleep(0.5)
        return None, None, "no response"

    crawls = spark.createDataFrame([(1, i, f"{i}.example", None) for i in range(60)],
                                   "run_id long, domain_pos int, domain string, max_pages int")
    start = time.time()
    landed = fetch_catalog_pages(crawls, silent, partitions=1).collect()
    assert sorted((r["domain_pos"], r["page"], r["error"]) for r in landed) == [(i, 1, "no response") for i in range(60)]
    assert time.time() - start < 15  # one after the other they take 30 seconds


def test_a_silent_host_gets_one_try_until_it_responds():
    asked = []
    answers = [(None, None, "timeout")] * 4 + [(200, "{}", None), (503, "", None), (200, "x", None)]

    def answer(url: str):
        asked.append(url)
        return answers[len(asked) - 1]

    fetch = patient(answer, tries=3, pause=0)
    got = [fetch(f"https://shop.example/{i}")[0] for i in range(4)]
    assert got == [None, None, 200, 200] and [url[-1] for url in asked] == list("0001233")


def test_passing_failures_are_tried_again():
    def answers(*given):
        left = list(given)
        return patient(lambda url: left.pop(0), tries=3, pause=0), left

    for given, want, unused in [
            ([(None, None, "timeout"), (503, "", None), (200, "{}", None)], (200, "{}", None), 0),
            ([(429, "", None), (429, "", None), (500, "x", None), (200, "", None)], (500, "x", None), 1),
            ([(404, "", None), (200, "", None)], (404, "", None), 1)]:
        fetch, left = answers(*given)
        assert fetch("https://shop.example/") == want and len(left) == unused
