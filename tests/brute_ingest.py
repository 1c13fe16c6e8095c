"""A plain-Python statement of the ingest rules, used to check the Spark jobs on small tables.

It walks every landed page with the standard json module, so it shares no code
path with the Spark jobs except the HTML-to-text helper.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from vitrine.functions.html_text import html_text
from vitrine.schema import MUTABLE_COLUMNS, VARIANT_COLUMNS

TS = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?$")
PRICE = re.compile(r"^\s*(-?\d+(?:\.\d+)?)\s*$")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def hosts(domains_json):
    try:
        value = json.loads(domains_json)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, list) else None


def state_of(row):
    if row["status"] is None:
        return "error", None
    if row["status"] != 200:
        return "status", None
    body = row["body"]
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return "unreadable", None
    if not isinstance(doc, dict):
        return "unreadable", None
    products = doc.get("products")
    if products is None:
        return "empty", None
    if not isinstance(products, list):
        return "unreadable", None
    if not products:
        return "empty", None
    return "products", products


def of_type(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "int":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind == "bool":
        return value if isinstance(value, bool) else None
    raise ValueError(kind)


def timestamp(value):
    value = of_type(value, "string")
    if value is None:
        return None
    m = TS.match(value)
    if not m:
        return None
    text = m.group(1) + " " + (m.group(2) or "00:00:00")
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def price(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value) if math.isfinite(value) else None
    if isinstance(value, str):
        m = PRICE.match(value)
        return float(m.group(1)) if m else None
    return None


def image(obj, prefix):
    obj = obj if isinstance(obj, dict) else {}
    return {f"{prefix}_url": of_type(obj.get("src"), "string"),
            f"{prefix}_width": of_type(obj.get("width"), "int"),
            f"{prefix}_height": of_type(obj.get("height"), "int")}


def flatten(product, variant):
    p = product if isinstance(product, dict) else {}
    v = variant if isinstance(variant, dict) else {}
    tags = p.get("tags")
    images = p.get("images")
    first = images[0] if isinstance(images, list) and images else None
    row = {
        "product_id": of_type(p.get("id"), "int"), "title": of_type(p.get("title"), "string"),
        "handle": of_type(p.get("handle"), "string"),
        "description": html_text(of_type(p.get("body_html"), "string")),
        "vendor": of_type(p.get("vendor"), "string"),
        "product_type": of_type(p.get("product_type"), "string"),
        "tags": json.dumps(tags, ensure_ascii=False, separators=(",", ":")) if isinstance(tags, list) else "[]",
        "published_at": timestamp(p.get("published_at")), "created_at": timestamp(p.get("created_at")),
        "updated_at": timestamp(p.get("updated_at")),
        "variant_id": of_type(v.get("id"), "int"), "variant_title": of_type(v.get("title"), "string"),
        "option1": of_type(v.get("option1"), "string"), "option2": of_type(v.get("option2"), "string"),
        "option3": of_type(v.get("option3"), "string"), "sku": of_type(v.get("sku"), "string"),
        "requires_shipping": of_type(v.get("requires_shipping"), "bool"),
        "taxable": of_type(v.get("taxable"), "bool"), "available": of_type(v.get("available"), "bool"),
        "price": price(v.get("price")), "compare_at_price": price(v.get("compare_at_price")),
        "grams": of_type(v.get("grams"), "int"),
        "variant_created_at": timestamp(v.get("created_at")),
        "variant_updated_at": timestamp(v.get("updated_at")),
        **image(v.get("featured_image"), "variant_featured_image"),
        **image(first, "product_main_image"),
        "option_color": of_type(v.get("option1"), "string"),
        "option_size": of_type(v.get("option2"), "string"),
    }
    return row


class Ingest:
    """The whole ingest of one folder of tables, computed row by row."""

    def __init__(self, tables_dir: str):
        self.runs = {r["run_id"]: r for r in load(tables_dir, "crawl_runs")}
        self.pages = {}
        self.copies = {}
        for row in load(tables_dir, "landed_pages"):
            key = (row["run_id"], row["domain_pos"], row["page"])
            self.pages[key] = row
            self.copies[key] = self.copies.get(key, 0) + 1
        self.states = {k: state_of(r) for k, r in self.pages.items()}
        self.positions = {}
        for run_id, run in self.runs.items():
            listed = hosts(run["domains_json"])
            for pos, host in enumerate(listed or []):
                self.positions[(run_id, pos)] = host
        self.stops = {}
        for (run_id, pos), host in self.positions.items():
            max_pages = self.runs[run_id]["max_pages"]
            p = 1
            while True:
                if max_pages is not None and p == max_pages + 1:
                    reason = "max_pages"
                    break
                key = (run_id, pos, p)
                if key not in self.pages:
                    reason = "missing"
                    break
                if self.states[key][0] != "products":
                    reason = self.states[key][0]
                    break
                p += 1
            self.stops[(run_id, pos)] = (p, reason)

    def kept(self):
        out = []
        for (run_id, pos), (stop, _) in self.stops.items():
            out += [(run_id, pos, p) for p in range(1, stop)]
        return sorted(out)

    def elements(self):
        """(key, product_pos, variant_pos, product, variant) of every kept variant element."""
        for key in self.kept():
            for i, product in enumerate(self.states[key][1]):
                variants = product.get("variants") if isinstance(product, dict) else None
                if not isinstance(variants, list):
                    continue
                for j, variant in enumerate(variants):
                    yield key, i, j, product, variant

    def arrivals(self):
        rows = []
        for key, i, j, product, variant in self.elements():
            row = flatten(product, variant)
            if row["variant_id"] is None:
                continue
            started = self.runs[key[0]]["started_at"]
            row["_seq"] = (started, key[0], key[1], key[2], i, j)
            row["_crawl"] = (key[0], key[1])
            rows.append(row)
        rows.sort(key=lambda r: r["_seq"])
        return rows

    def crawl_order(self):
        return sorted(self.positions, key=lambda c: (self.runs[c[0]]["started_at"], c[0], c[1]))


def apply(table: dict, arrivals: list[dict]) -> dict:
    """Upsert arrivals, in the given order, into a dict of variant rows by id."""
    table = {k: dict(v) for k, v in table.items()}
    for row in arrivals:
        vid = row["variant_id"]
        if vid not in table:
            table[vid] = {c: row[c] for c in VARIANT_COLUMNS}
        else:
            for c in MUTABLE_COLUMNS:
                table[vid][c] = row[c]
    return table


def stored_table(tables_dir: str) -> dict:
    return {r["variant_id"]: {c: r[c] for c in VARIANT_COLUMNS} for r in load(tables_dir, "stored_variants")}
