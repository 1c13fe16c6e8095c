"""The streaming ingest on made-up pages that arrive out of order, repeated and late."""

from __future__ import annotations

import json
from vitrine.schema import LANDED_PAGES_SCHEMA, VARIANT_SCHEMA
from vitrine.session import accept_repeated_keys
from vitrine.streaming.ingest_stream import StreamingIngest

RUNS = [(1, "2024-01-01 00:00:00", '["a","b","c","d"]', None), (2, "2024-01-02 00:00:00", '["a"]', 2), (3, "2024-01-03 00:00:00", '["e"]', 0)]


def page(run, position, number, variants=None, status=200):
    """A landed page whose product has the given {variant id: price}."""
    products = [{"id": 1, "title": f"T{run}{number}", "variants": [{"id": v, "price": p} for v, p in (variants or {}).items()]}]
    return run, position, "x", number, status, json.dumps({"products": products if variants else []}), None, None


PARTS = [
    [page(1, 0, 2, {10: 2, None: 5}), page(2, 0, 1, {10: 7}), page(1, 1, 1, {20: 1}), page(1, 1, 3, {21: 1})],
    [page(1, 0, 1, {10: 1, 11: 1}), page(1, 0, 1, {10: 1, 11: 1}), page(2, 0, 3, {12: 9}), page(1, 2, 1, status=503)],
    [page(1, 0, 3), page(2, 0, 2, {13: 4}), page(1, 2, 2, {30: 1}), page(9, 0, 1, {90: 1}), page(3, 0, 1, {40: 1})],
    [page(1, 0, 4, {14: 1}), page(1, 0, 2, {10: 2, None: 5})],
]


def test_no_descriptions_in_the_variant_stream(spark, tmp_path, monkeypatch):
    accept_repeated_keys(spark)
    runs = spark.createDataFrame(RUNS, "run_id bigint, started_at string, domains_json string, max_pages int")
    spark.createDataFrame(PARTS[1], LANDED_PAGES_SCHEMA).write.parquet(str(tmp_path / "landed"))
    changed, write = [], StreamingIngest._write_variants

    def watched(self, rows, batch_id):
        changed.append(rows.schema.simpleString())
        write(self, rows, batch_id)

    monkeypatch.setattr(StreamingIngest, "_write_variants", watched)
    StreamingIngest(spark, spark.createDataFrame([], VARIANT_SCHEMA), runs, str(tmp_path / "state")).catch_up(
        spark.readStream.schema(LANDED_PAGES_SCHEMA).parquet(str(tmp_path / "landed")))
    assert changed and not any("description" in columns for columns in changed)


class CountedState:
    """State of one crawl, kept in memory, that counts the calls on it."""

    def __init__(self):
        self.calls, self.value, self.pages = 0, None, {}

    def getValueState(self, *_):
        return self

    getMapState = getValueState

    def __getattribute__(self, name):
        if name in ("get", "update", "exists", "containsKey", "getValue", "removeKey", "updateValue", "clear"):
            self.calls += 1
        return object.__getattribute__(self, name)

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def containsKey(self, key):
        return key in self.pages

    def getValue(self, key):
        return self.pages[key]

    def removeKey(self, key):
        del self.pages[key]

    def updateValue(self, key, value):
        self.pages[key] = value

    def clear(self):
        self.pages.clear()
