"""Feed text that only looks right: expected values are written by hand. All texts are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.functions.feed_values import normalize_timestamp, parse_price, strict_json, tags_json
from vitrine.functions.html_text import html_text
from vitrine.operators import feeds, models
from vitrine.plans.scoring_jobs import load_products
from vitrine.session import accept_repeated_keys, new_work_path


@pytest.mark.parametrize("html, text", [
    ("I <3 you", "I <3 you"), ("size<3in", "size<3in"), ("a<!-- c -->b", "a b"), ("a &lt; b<br/>c", "a < b c")])
def test_a_text_node_stays_whole(html, text):
    assert html_text(html) == text


def test_only_whole_json_is_read(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}<html>', '{"a":1},"b":2', '{"a":1}}', '{"a":1', "", None, '["a"] x',
             '{"a":1},"end":true} <html>', '{"a":1},"x"] <html>', '{"a":1},"x"', "1,2", "[1,2]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    read = rows.select("i", strict_json(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r["i"] for r in read if r["ok"]] == [0, 1, 13]


def test_states_of_odd_bodies(spark):
    accept_repeated_keys(spark)
    bodies = {'{"a":1,"a":2}': ("empty", 0), '{"products":[],"products":[{"id":1,"id":2}]}': ("products", 1),
              '{"a":1},"end":true} <html>': ("unreadable", 0), '{"products":7}': ("unreadable", 0),
              '{"products":null}': ("empty", 0), " {} ": ("empty", 0), "null": ("unreadable", 0)}
    landed = spark.createDataFrame([(1, 0, i, "shop.example", 200, b) for i, b in enumerate(bodies)],
                                   "run_id bigint, domain_pos int, page int, domain string, status int, body string")
    got = {r["page"]: (r["state"], r["n_products"]) for r in feeds.page_table(landed).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_prices_in_any_white_space(spark):
    texts = ["\u00a012.5\u2009", "\t7\n", "1\u00a0299", "\u0661", "3\u200b"]
    rows = spark.createDataFrame([(json.dumps(t),) for t in texts], "t string")
    assert [r[0] for r in rows.select(parse_price(F.parse_json("t"))).collect()] == [12.5, 7.0, None, None, None]


def test_tags_as_json_without_python(spark):
    tags = ['["b", "\\u00e9", "b"]', "[]", '"a, b"', "null", '[" \\"x\\" ", null, [1]]']
    rows = spark.createDataFrame([(f'{{"tags":{t}}}',) for t in tags] + [("{}",)], "t string")
    read = rows.select(tags_json(F.parse_json("t")))
    assert [json.loads(r[0]) for r in read.collect()] == [["b", "\u00e9", "b"], [], [], [], [' "x" ', None, [1]], []]
    assert "Python" not in read._jdf.queryExecution().toString()


def test_host_list_with_trailing_text_gives_no_rows(spark):
    runs = spark.createDataFrame([(1, '["a","B"] x'), (2, '[ "a", "a" ]'), (3, '["a"')], "run_id bigint, domains_json string")
    assert [tuple(r) for r in feeds.domain_table(runs).orderBy("domain_pos").collect()] == [(2, 0, "a"), (2, 1, "a")]


def test_timestamp_must_match_to_its_end(spark):
    rows = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(normalize_timestamp(F.col("t"))).collect()] == [False, True]


def test_saved_segments_label_products_alike(spark):
    scaled = models.rescale_products(load_products(spark, data_dir("sf0.001")))
    labels, model, _ = models.kmeans_segments(scaled, 3)
    path = new_work_path(spark, "kmeans-test")
    models.save_kmeans(model, path)
    again = models.load_kmeans(path)
    for row in scaled.join(labels, "variant_id").collect():
        assert again.predict([row[c] for c in models.SCALED]) == row["cluster"]


def test_unfinished_segments_are_an_error(spark):
    scaled = models.rescale_products(load_products(spark, data_dir("sf0.001")))
    with pytest.raises(RuntimeError):
        models.kmeans_segments(scaled, 3, polish_rounds=1)


def test_plain_descriptions_need_no_parser(monkeypatch):
    fragments = {'<p>Soft <B>cotton</B>,&nbsp;navy</p>\n<li class="x">a &lt; b</li>': "Soft cotton ,\u00a0navy a < b", "x<br/>y": "x y"}
    assert all(html_text(h) == text for h, text in fragments.items())
    hidden = "<p>a</p><script>if (1) '<b>x</b>'</script><!-- <b>c</b> --><p>d</p>"
    assert html_text(hidden) == "a d"
    monkeypatch.setattr("vitrine.functions.html_text._TextCollector", None)
    assert all(html_text(h) == text for h, text in fragments.items())


def test_a_timestamp_reads_its_field_once(spark):
    assert str(normalize_timestamp(F.col("field_text"))).count("field_text") == 1
    texts = {"2024-01-02": "2024-01-02 00:00:00", "2024-01-02 03:04+02:00": "2024-01-02 03:04:00",
             "2024-01-02T03:04:05.678Z": "2024-01-02 03:04:05", "2024-01-02+02:00": "2024-01-02 00:00:00",
             "2024-01-02T03:04.5": "2024-01-02 03:04:00", "2024-01-02.5": None, "2024-01": None, "": None, "2024-02-30": None}
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = rows.orderBy("i").select(normalize_timestamp(F.col("t")).cast("string")).collect()
    assert [r[0] for r in got] == list(texts.values())
