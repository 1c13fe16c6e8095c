"""Distributed fetch of storefront catalog pages into a landing table.

Each listed crawl position is requested from page 1 until a non-200 response,
a transport error, a body that is not a JSON object with a non-empty products
array, or the max_pages bound. Every response is landed as a row with its
status, body and error; the landed rows are written once and read from
storage afterwards, because a retried task fetches again.

Two schedules are offered. ``fetch_catalog_pages`` walks each crawl's pages
in order and asks for none past its end; a task follows many hosts at once, so
slow and silent ones don't hold up the others. ``fetch_in_rounds`` fetches a
window of pages of every unfinished crawl per round and can resume from what a
stopped fetch landed; pages past a stop may be landed, and the ingest ignores
them. A host is sent a bounded number of requests at a time, and requests that
fail in passing are tried again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vitrine.operators import feeds
from vitrine.schema import LANDED_PAGES_SCHEMA
from vitrine.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[str], tuple]
Responder = Callable[[DataFrame], DataFrame]

PASSING_STATUSES = {429, 500, 502, 503, 504}  # overload and outages that often end by themselves
HOSTS_AT_ONCE = 32  # hosts that one task follows at a time


def page_url(domain: str, page: int) -> str:
    return f"https://{domain}/products.json?page={page}"


def http_fetcher(timeout: float = 30.0) -> Fetcher:
    """A fetcher returning (status, body, error) for one URL over HTTPS."""

    def fetch(url: str) -> tuple:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else ""
            return exc.code, body, None
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    return fetch


def patient(fetch: Fetcher, tries: int = 3, pause: float = 1.0) -> Fetcher:
    """``fetch``, repeated while there is no response or one of ``PASSING_STATUSES``, at most ``tries`` times.

    The pause before a repeat is ``pause`` seconds and doubles each time. The last answer counts.
    A host that left all tries of a request without response gets one try for each further request,
    until it responds.
    """
    silent: dict[str, bool] = {}

    def fetch_again(url: str) -> tuple:
        host = urlsplit(url).netloc.lower()
        allowed = 1 if silent.get(host) else tries
        for turn in range(allowed):
            answer = fetch(url)
            if answer[0] is not None and answer[0] not in PASSING_STATUSES or turn == allowed - 1:
                silent[host] = answer[0] is None
                return answer
            time.sleep(pause * 2 ** turn)

    return fetch_again


def _has_products(body: str | None) -> bool:
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return False
    return isinstance(doc, dict) and isinstance(doc.get("products"), list) and bool(doc["products"])


def walk(crawl, ask: Callable[[int], tuple]) -> Iterator[tuple]:
    """The landed rows of one crawl, each asked for when it is taken: page 1 and on, up to the page that ends it.

    ``ask`` answers a page number with (status, body, error).
    """
    page = 1
    while pd.isna(crawl.max_pages) or page <= crawl.max_pages:
        status, body, error = ask(page)
        yield (crawl.run_id, crawl.domain_pos, crawl.domain, page, status, body, error, dt.datetime.now(dt.timezone.utc))
        if status != 200 or not _has_products(body):
            return
        page += 1


def _host_pages(fetcher: Fetcher, crawls: list) -> Iterator[tuple]:
    """The landed rows of one host's crawls, one crawl after the other."""
    for crawl in crawls:
        yield from walk(crawl, lambda page: fetcher(page_url(crawl.domain, page)))


def _crawl(fetcher: Fetcher, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hosts: dict[str, list] = {}
    for frame in frames:
        for crawl in frame.itertuples(index=False):
            hosts.setdefault(str(crawl.domain).lower(), []).append(crawl)
    waiting = [_host_pages(fetcher, crawls) for crawls in hosts.values()]
    asked = {}
    with ThreadPoolExecutor(HOSTS_AT_ONCE) as pool:
        while waiting or asked:
            while waiting and len(asked) < HOSTS_AT_ONCE:
                pages = waiting.pop()
                asked[pool.submit(next, pages, None)] = pages
            out = []
            for answer in wait(asked, return_when=FIRST_COMPLETED).done:
                pages = asked.pop(answer)
                if answer.result() is not None:  # None: the host's crawls have ended
                    out.append(answer.result())
                    asked[pool.submit(next, pages, None)] = pages
            yield pd.DataFrame(out, columns=LANDED_PAGES_SCHEMA.fieldNames())


def fetch_catalog_pages(crawls: DataFrame, fetcher: Fetcher | None = None,
                        partitions: int | None = None, per_host: int = 2) -> DataFrame:
    """Landed page rows for every crawl (run_id, domain_pos, domain, max_pages).

    A host's crawls are dealt to ``per_host`` tasks and a task sends it one request
    at a time, so it gets no more at once.
    """
    fetch = fetcher or patient(http_fetcher())
    spread = crawls.repartition(partitions or crawls.sparkSession.sparkContext.defaultParallelism,
                                F.lower("domain"), F.pmod(F.hash("run_id", "domain_pos"), F.lit(per_host)))
    return spread.mapInPandas(lambda frames: _crawl(fetch, frames), LANDED_PAGES_SCHEMA)


def _fetch_rows(fetcher: Fetcher, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            status, body, error = fetcher(page_url(row.domain, int(row.page)))
            out.append((row.run_id, row.domain_pos, row.domain, int(row.page), status, body, error,
                        dt.datetime.now(dt.timezone.utc)))
        yield pd.DataFrame(out, columns=[f.name for f in LANDED_PAGES_SCHEMA.fields])


def responses_over_http(fetcher: Fetcher | None = None) -> Responder:
    """A responder that sends one request per row (run_id, domain_pos, domain, page)."""
    fetch = fetcher or patient(http_fetcher())
    return lambda requests: requests.mapInPandas(lambda frames: _fetch_rows(fetch, frames), LANDED_PAGES_SCHEMA)


def _landed_before(landing_path: str, crawls: DataFrame) -> DataFrame | None:
    """What an earlier, stopped fetch landed, with its round; None when there is nothing."""
    schema = StructType([*LANDED_PAGES_SCHEMA.fields, StructField("round", IntegerType())])
    try:
        return crawls.sparkSession.read.schema(schema).parquet(landing_path)
    except AnalysisException as missing:  # other faults must not restart the fetch
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fetch_in_rounds(crawls: DataFrame, landing_path: str, fetcher: Fetcher | None = None,
                    pages_per_round: int = 8, partitions: int | None = None,
                    respond: Responder | None = None, per_host: int = 2) -> DataFrame:
    """Fetch pages window by window for every crawl still running; land them at ``landing_path``.

    A crawl is running while all of its landed pages so far hold products and
    it is below its max_pages bound. Each round lands its responses in a folder
    of its own and only those are parsed to see which crawls go on; a stopped
    job resumes from what was landed. With ``pages_per_round`` 1 no page past a
    crawl's end is requested. ``respond`` turns requests into landed rows (by
    default over HTTPS with ``fetcher``). A task sends one request at a time and a
    host's requests are dealt to ``per_host`` tasks, so it gets no more at once.
    Returns the landing table.
    """
    respond = respond or responses_over_http(fetcher)
    spark = crawls.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    key = ["run_id", "domain_pos"]

    def go_on(running: DataFrame, landed: DataFrame) -> DataFrame:
        """The running crawls after ``landed``: those with nothing in it, or with products only."""
        seen = feeds.page_states(landed).groupBy(*key).agg(
            F.max("page").alias("last"), F.bool_and(F.col("state") == feeds.GOOD).alias("good"))
        return checkpointed(running.join(seen, key, "left").where(F.coalesce("good", F.lit(True))).select(
            *key, "domain", "max_pages", F.coalesce("last", "done").alias("done")))

    running = crawls.select(*key, "domain", "max_pages", F.lit(0).alias("done"))
    before = _landed_before(landing_path, crawls)
    number = 0
    if before is not None:
        running = go_on(running, before)
        number = (before.agg(F.max("round")).first()[0] or 0) + 1
    while True:
        page = F.explode(F.sequence(F.col("done") + 1, F.col("done") + pages_per_round)).alias("page")
        requests = running.select(*key, "domain", "max_pages", page).where(
            F.col("max_pages").isNull() | (F.col("page") <= F.col("max_pages")))
        if requests.isEmpty():
            break
        folder = f"{landing_path}/round={number}"
        dealt = requests.repartition(n, F.lower("domain"), F.pmod("page", F.lit(per_host)))
        respond(dealt).write.mode("append").parquet(folder)
        asked = running.join(requests.select(*key).distinct(), key, "left_semi")
        running = go_on(asked, spark.read.schema(LANDED_PAGES_SCHEMA).parquet(folder))
        number += 1
    landed = _landed_before(landing_path, crawls)
    return spark.createDataFrame([], LANDED_PAGES_SCHEMA) if landed is None else landed.drop("round")
