"""Trained models: held-out accuracy on texts made up by rule, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import spark
from vitrine.llm import language, main_text, quality
from vitrine.llm.labelled_pages import labelled_pages
from vitrine.llm.samples import held_out

SYLLABLES = {"aa": "tha ing wer ould ght".split(), "bb": "ción ñor que llo ara".split(), "cc": "sch ung ßer äch zei".split()}


def text(seed: int, name: str, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[name], k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i, "aabbcc"[2 * (i % 3):][:2], 5 + i % 50), "aabbcc"[2 * (i % 3):][:2], "x") for i in range(600)]
    rows += [(-1, None, "aa", "x"), (-2, "12 34 --", "bb", "x"), (-3, "", None, "x"), (-4, text(1, "bb", 30_000), None, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")


def test_languages_of_held_out_texts(docs):
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    rows = {r["doc_id"]: r for r in language.identify_languages(docs).collect()}
    out = [r for r in rows.values() if r["held_out"] and r["doc_id"] >= 0]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in out) > 0.98 * len(out) > 100
    assert [rows[i]["lang_pred"] for i in (-1, -2, -3, -4)] == ["und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_landmarks_are_as_long_as_other_texts(docs):
    known = docs.where("doc_id >= 0")
    grams = [(language.presence(pa.array([r["text"]])) > 0).sum() for r in known.collect()]
    landmarks = (language.train(known).landmarks > 0).sum(axis=1)
    assert len(landmarks) == 3 * language.LANDMARKS
    assert abs(landmarks.mean() / np.mean(grams) - 1) < 0.1


def test_unidentified_rows_go_and_others_stay_unchanged(docs):
    kept = language.keep_identified(docs, language.train(docs))
    assert kept.schema == docs.schema
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.where("doc_id not in (-1, -2, -3)").collect()))


def test_no_labels_no_language(spark, docs):
    assert {r["lang_pred"] for r in language.identify_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where(
        "doc_id = -3")).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0)).collect() == []


def test_quality_of_held_out_texts(spark):
    def sample(i: int) -> str:
        plain = text(i, "aa", 20 + i % 40)
        return plain if i % 4 else " ".join(w + "%%%" for w in plain.split()) if i % 8 else (plain.split()[0] + " ") * 40

    docs = spark.createDataFrame([(i, sample(i)) for i in range(800)] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)] + [(7, None)], "doc_id bigint, quality int")
    rows = {r["doc_id"]: r for r in quality.classify_quality(docs, labels).collect()}
    assert len(rows) == 802
    out = [r for r in rows.values() if r["held_out"] and r["doc_id"] < 800]
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in out) > 0.97 * len(out) > 150
    assert rows[900]["score"] == rows[901]["score"]
    one_class = quality.classify_quality(docs, labels.where("quality = 1")).collect()
    assert all(r["score"] > 0.9 for r in one_class)


def test_fold_follows_the_checksum(spark):
    from zlib import crc32

    rows = spark.range(200).select("id", held_out("id").alias("out")).collect()
    assert all(r["out"] == (crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)


PAGES = {
    "<p>Just a paragraph.</p><p>Another one with more words than the first one had in it.</p>":
        "Just a paragraph.\n\nAnother one with more words than the first one had in it.",
    '<nav><a href="/">Home</a></nav><article><h1>T</h1><p>A<script>x="</p>"</script> b &lt;3 &amp;\n c</p>'
    '<section class="comments"><h2>Comments</h2><div><p>Nice one</p></div></section></article><footer>F</footer>':
        "T\n\nA b <3 & c",
    '<main><article><p>Hi <b>there</b><p>you</article><aside class="related">x</aside></main>': "Hi there\n\nyou",
    '<body><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy.</div>'
    '<article><h1>One</h1><p><b>Two.<br></article><footer>&copy; x': "One\n\nTwo.",
    "plain text": "plain text", "": "", None: "", "<p>a < b > c</p>": "a < b > c",
}


def test_page_texts(spark):
    pages = spark.createDataFrame([(i, "u", html, "t") for i, html in enumerate(PAGES)],
                                  "page_id bigint, url string, html string, text string")
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    assert [got[i]["text"] for i in range(len(PAGES))] == list(PAGES.values())
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


@pytest.mark.parametrize("odd", [
    '<svg class="icon" />', "<div><button>Share</div>", "<form><select><option>a<option>b</form>", "<div><svg><path d='M0'></div>",
    "<svg><title/><g><text>no</text></g></svg>", "<button><div>no</div><script>'</button>'</script></button>"])
def test_text_after_odd_hidden_elements_stays(odd):
    page = main_text.parse(f"<article><p>One.</p>{odd}<p>Two.</p></article><p>Three.</p>")
    assert [text for _, text in page.blocks] == ["One.", "Two.", "Three."]


WORDS = " ".join(f"word{i}" for i in range(20)) + " end."
STORY = f"<p>{WORDS}</p>" * 8
COMMENT, ADVERT = "<div class='comment'><p>So true, I agree.</p></div>", "<div class='ad'>Buy two, pay one.</div>"
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"


@pytest.mark.parametrize("page", [
    f"<article>{STORY}{COMMENT * 5}</article>", f"<article>{COMMENT * 150}{STORY}{COMMENT * 150}</article>",
    f"<body>{STORY}{ADVERT * 2}</body>", f"{MENU}<div>{STORY}</div>", f"<div>{STORY}</div><footer>Since 1990.</footer>",
    f"<div><div>{STORY}</div></div>", f"<div class=content-wrapper><section>{STORY}</section><div class=sidebar><p>See also.</p></div></div>",
    f"<div><a href='/'>Home</a> <a href='/n'>News</a></div><div>{STORY}</div>{ADVERT}",
    f"<table><tr><td>{STORY}</td><td class=sidebar><a href='/'>Home</a></td></tr></table>",
    f"<main>{STORY}</main><section id=comments><ul>{'<li><div><p>So true.</p></div></li>' * 40}</ul></section>"])
def test_article_in_any_layout(page):
    model = main_text.train(labelled_pages())
    assert main_text.main_text(page, model) == "\n\n".join([WORDS] * 8)


def test_page_without_article():
    assert main_text.main_text(f"{MENU}{ADVERT}<footer><p>Since 1990.</p></footer>", main_text.train(labelled_pages())) == ""


def test_marginals_equal_enumeration():
    """Message passing gives the marginals that summing over all labellings gives."""
    from itertools import product
    from math import prod

    model = main_text.train(labelled_pages())
    elements = main_text.parse("<nav><p>a</p></nav><article><h1>b</h1><div class=ad><p>c</p></div></article>").elements
    fits = list(map(model.likelihoods, elements))
    fits[0] = [a * b for a, b in zip(fits[0], model.body)]
    total, main = 0.0, [0.0] * len(elements)
    for labels in product(main_text.LABELS, repeat=len(elements)):
        weight = prod(fit[y] for fit, y in zip(fits, labels)) * prod(
            model.child[labels[e.parent]][y] for e, y in zip(elements[1:], labels[1:]))
        total += weight
        main = [m + weight * (y in (main_text.MAIN, main_text.IN_MAIN)) for m, y in zip(main, labels)]
    assert model.marginals(elements) == pytest.approx([m / total for m in main])
