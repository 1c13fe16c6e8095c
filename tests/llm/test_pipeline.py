"""Pipeline stages on rows whose doc_id is missing or not their own. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import spark
from tests.llm.test_documents import passage

A, B, C, D = (passage(seed, 60) for seed in (21, 22, 23, 24))


def test_whole_run_with_any_column_names(spark, tmp_path):
    """Copies, near copies, leaks and texts without a language go; the rest is packed whole."""
    plain = {i: passage(i, 60) for i in range(101, 113)}
    near = passage(200, 900)
    texts = plain | {1: plain[101] + " ", 2: near, 3: near + " end", 4: "12 34", 5: None, 6: D, 7: "x " + D[:150], 8: passage(201, 80)}
    clash = ["row_key", "_file", "_index", "_number", "file", "index", "number", "doc", "rank", "group"]
    rows = [(i, t, "xx" if i % 2 else "yy", "s", *[n] * len(clash)) for n, (i, t) in enumerate(texts.items())]
    names = ", ".join(f"`{c}` bigint" for c in clash)
    spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, {names}").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, D)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {p["doc_id"] for p in pieces}
    # 1 is the longer copy of 101; 7 shares ten words and more with the benchmark.
    assert left == set(plain) - {101} | {1, 2, 8}
    for doc in left:
        own = sorted((p["start"], p["length"]) for p in pieces if p["doc_id"] == doc)
        assert sum(n for _, n in own) == next(p["doc_tokens"] for p in pieces if p["doc_id"] == doc)


@pytest.mark.parametrize("stored", [True, False])
def test_rows_are_dropped_one_by_one(spark, tmp_path, stored):
    rows = [(None, A), (None, A), (7, A), (7, A), (7, B), (8, B + " "), (None, C), (None, C), (9, D), (9, A + " more"), (None, D)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(1, C[:200]), (2, D[:200])], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    if stored:
        docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    def left(stage):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        return sorted(map(tuple, kept.collect()), key=repr)

    assert left(corpus_pipeline.drop_copies) == sorted(
        [(7, A), (8, B + " "), (None, C), (9, D), (9, A + " more")], key=repr)
    near = left(corpus_pipeline.drop_near_copies)
    assert [r for r in near if r[1] != A + " more"] == sorted([(7, A), (7, B), (None, C), (9, D)], key=repr)
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted((r for r in rows if r[1] not in (C, D)), key=repr)
