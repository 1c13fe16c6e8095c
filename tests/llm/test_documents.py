"""Document operators against plain Python on small rows, odd ones included.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest

from tests.conftest import spark
from vitrine.llm import (
    decontaminate, exact_dedup, near_dedup, packing, personal_data, repeated_passages, shards,
)
from vitrine.llm.fm_index import FmIndex

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, shard int, ids string"


def passage(seed: int, n: int) -> str:
    words = random.Random(seed)
    return " ".join(words.choice("ba be bi bo bu da de di do du fa fe fi fo fu".split()) + str(words.randrange(40))
                    for _ in range(n))


SHARED = passage(1, 70)
TEXTS = [
    None, "", " \t\n", "one", "One  two\nthree", "Onetwo three", "é ü ß", "x" * 30_000, "la " * 3_000,
    passage(2, 300), passage(2, 300), passage(2, 299) + " changed", passage(3, 40) + " " + SHARED + " " + passage(4, 30),
    SHARED, passage(5, 10) + "\n" + SHARED.replace(" ", "  "), passage(6, 49), passage(6, 49), passage(6, 50), passage(6, 50),
    passage(7, 60) + " " + passage(8, 12) + " " + passage(9, 9), "one <|endoftext|> two<|endoftext|><|endoftext", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text once, clashing column names included; ids fall while rows rise."""
    rows = [(1000 - 7 * i, t, None if i % 5 == 0 else "xx", "hot" if i % 3 else None, 0, "r", 1, "i")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def split(text: str) -> list[str]:
    return [w for w in re.split("[\x20\x09-\x0D]+", text) if w]


def test_exact_duplicates(docs, texts):
    groups: dict[str, list[int]] = {}
    for doc, text in texts.items():
        groups.setdefault("".join(split(text)), []).append(doc)
    want = {d: (min(g, key=lambda i: (-len(texts[i]), i)), len(g), hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for d in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want


def test_clashing_identifiers_are_told_apart(spark, docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_recipes", _same_identifier)
    rows = exact_dedup.exact_duplicates(docs.where("length(text) > 2")).collect()
    by_text = {r["text_sha256"] for r in rows}
    assert len({r["keep_id"] for r in rows}) == len(by_text)


def _same_identifier(batches):
    import pyarrow as pa

    for batch in batches:
        texts = [(t or "").encode().translate(None, exact_dedup.WHITE_SPACE) for t in batch.column("text").to_pylist()]
        digest = [hashlib.sha256(t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array([d.hexdigest() for d in digest]),
             pa.array([[7]] * len(texts), pa.list_(pa.int64())),
             pa.array([[d.digest()] for d in digest], pa.list_(pa.binary()))],
            names=["doc_id", "n_chars", "text_sha256", "ids", "digests"])


def test_near_duplicates(spark, docs):
    fingerprint = {r["doc_id"]: int(r["fingerprint"], 16) for r in near_dedup.near_duplicates(docs).collect()}
    root = {d: d for d in fingerprint}
    for _ in root:
        for a in root:
            for b in root:
                if (fingerprint[a] ^ fingerprint[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == root
    assert fingerprint[1000] == 0


def test_simhash_by_hand():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d a", "d a b", "a b c")]
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    assert near_dedup.simhash(b"A b\tC  d a B c") == want
    assert near_dedup.simhash(b" one\n") == xxhash.xxh64_intdigest(b"one", 42)


def test_links_of_a_split_list_join_what_is_near(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    start, values = random.Random(5), {0}
    while len(values) < 150:  # a chain of fingerprints, each one or two bits from another
        base = start.choice(sorted(values))
        values.add(base ^ (1 << start.randrange(20)) ^ (1 << start.randrange(20)))
    links = near_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp bigint")).collect()
    reached, todo = {0}, [0]
    while todo:
        at = todo.pop()
        for u, v in links:
            for near in ((v,) if u == at else (u,) if v == at else ()):
                if near not in reached:
                    reached.add(near)
                    todo.append(near)
    assert reached == values
    assert all((u ^ v).bit_count() <= 20 for u, v in links)


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_words(spark, docs, texts):
    items = [(1, SHARED[:200]), (1, SHARED[:200]), (2, "TWO, three"), (3, None), (4, "..."), (5, "la la"), (10, passage(8, 12)),
             (11, passage(8, 12)), (None, "one")]
    want = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            theirs = words(item_text)
            size = min(10, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(item)} if item is not None else set()
        want[doc] = (len(own), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.contaminated_words(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want
    empty = decontaminate.contaminated_words(docs, benchmark.limit(0)).collect()
    assert len(empty) == len(texts) and not any(r["contaminated"] for r in empty)


def test_half_a_window_at_the_start_of_a_text_is_no_hit(spark):
    item = passage(8, 12)
    docs = spark.createDataFrame([(1, " ".join(item.split()[:8])), (2, item)], "doc_id bigint, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    got = decontaminate.contaminated_words(docs, benchmark).collect()
    assert {r["doc_id"]: r["n_hit"] for r in got} == {1: 0, 2: 12}


@pytest.mark.parametrize("shard_words", [400_000, 300, 1])  # with 1, every window is dealt out alone
def test_removed_passages(docs, texts, shard_words):
    first: dict[tuple, int] = {}
    for doc in sorted(texts):
        own = split(texts[doc])
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i:i + 50]), doc)
    want = {}
    for doc, text in texts.items():
        own = split(text)
        gone = {k for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < doc for k in range(i, i + 50)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        want[doc] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = repeated_passages.removed_passages(docs, shard_words).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == want
    assert any(n for _, n, _ in want.values())


def test_suffix_order_with_millions_of_ranks():
    import numpy as np

    ranks = np.random.default_rng(3).integers(0, 4_000_000, 2000)
    ranks[::2] = 3_999_999
    padded = [*ranks.tolist(), 0, 0]
    want = sorted(range(2000), key=lambda i: padded[i:i + 3])
    assert np.argsort(FmIndex._combined(ranks, (0, 1, 2)), kind="stable").tolist() == want


def test_packed_tokens_come_back(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.packed_pieces(docs, packing.default_vocabulary(), length=256).collect()
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p["doc_id"], []).append((p["start"], p["length"], p["ids_crc32"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc, text in texts.items():
        ids, at = tokenizer.encode(text, add_special_tokens=False).ids + [1], 0
        for start, length, crc in sorted(documents[doc]):
            assert start == at
            assert crc == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[start:start + length]))
            at += length
        assert at == len(ids)
    filled = []
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        filled.append(ends[-1])
    assert sorted(filled)[1:] == [256] * (len(filled) - 1)


def test_tokens_take_two_bytes_and_outlive_a_full_cache(docs, texts, monkeypatch):
    sizes = [(r["n_tokens"], len(r["ids"])) for r in packing.tokenised(docs, packing.default_vocabulary()).collect()]
    assert len(sizes) == len(texts) and all(size == 2 * n for n, size in sizes)
    words = packing._Vocabulary(packing.default_vocabulary())
    known = [text or "" for text in texts.values()]
    whole = words.ids(known)
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    assert [words.ids([text])[0] for text in known * 2] == whole * 2


def test_sources_are_mixed_in_proportion(spark):
    rows = [(i, passage(i, 40), "en", "big" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    pieces = packing.packed_pieces(docs, packing.default_vocabulary(), length=1024).collect()
    last = max(p["sequence_id"] for p in pieces)
    for start in range(0, last - 4, 4):
        own = [p for p in pieces if start <= p["sequence_id"] < start + 4]
        small = sum(p["length"] for p in own if p["doc_id"] % 4 == 0) / sum(p["length"] for p in own)
        assert 0.15 < small < 0.35


@pytest.mark.parametrize("weights", [None, {"a": 5.0, "b": 3.0, "c": 1.0}])
def test_every_sequence_has_each_source_in_proportion(spark, weights):
    """Documents longer than a sequence too; sources too rare for each sequence take turns."""
    rows = [(i, passage(i, 900 if i % 10 == 0 else 40), "abc"[min(2, i % 4)]) for i in range(300)]
    rows += [(1000 + i, "rare", f"r{i}") for i in range(20)] if weights is None else []
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = packing.packed_pieces(docs, packing.default_vocabulary(), length=512, weights=weights).collect()
    source, tokens, mix = {r[0]: r[2] for r in rows}, {}, {}
    for p in pieces:
        name = source[p["doc_id"]]
        tokens[name] = tokens.get(name, 0) + p["length"]
        own = mix.setdefault(p["sequence_id"], {})
        own[name] = own.get(name, 0) + p["length"]
    assert sum(tokens.values()) == sum(d["doc_tokens"] for d in {p["doc_id"]: p for p in pieces}.values())
    assert sorted(mix) == list(range(len(mix))) and all(sum(mix[i].values()) == 512 for i in range(len(mix) - 1))
    goal, spent, checked = weights or tokens, dict.fromkeys(tokens, 0), 0
    for i in range(len(mix)):
        spent = {s: n + mix[i].get(s, 0) for s, n in spent.items()}
        if all(spent[s] + 512 < tokens[s] for s in "abc"):  # none is about to run out
            checked += 1
            assert all(abs(mix[i][s] - 512 * goal[s] / sum(goal.values())) <= 2 for s in "abc"), (i, mix[i])
    assert checked > 10


def test_shards_hold_equal_bytes(spark, docs, texts):
    rows = [(i, "same text" if i % 3 else passage(i, 1 + i % 60), "en", "hot" if i % 2 else str(i)) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    placed = shards.kd_shards(many, n_shards=7).collect()
    sizes, slots = {}, {}
    for r in placed:
        assert r["size"] == len(rows[r["doc_id"]][1].encode()) + 8
        assert r["text_crc32"] == zlib.crc32(rows[r["doc_id"]][1].encode())
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(sizes) == 7 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r["doc_id"] for r in shards.kd_shards(docs, target_bytes=10_000).collect()) == sorted(texts)


BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and sum(
        int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
]


def test_personal_data_spans(spark):
    texts = [None, "", "a@b.c@d.e x@y.z_q@w.v.u.", "1.2.3.4.5.6.7.8 1.2.3.999 001.2.3.255", "é😀 joe@example.com",
             "4111 1111-1111 1111 4111111111111111 12 3", "+1 (706) 555-3138. +12 +1234567890123456", "5" * 9000,
             "a" * 50_000 + "@", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5", "1.2.3.4+1 2345678901", "call tel (706) 555-3138 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.personal_data(docs).collect():
        text = texts[row["doc_id"]] or ""
        spans = sorted((m.start(), k, m.end()) for k, (kind, pattern, valid) in enumerate(BASE)
                       if kind != "email" or len(text) < 9000
                       for m in re.finditer(pattern, text) if valid(m.group(), re.sub("[^0-9]", "", m.group())))
        assert row["base_spans"] == ",".join(f"{BASE[k][0]}:{a}:{b}" for a, k, b in spans), text[:60]
        assert set(row["base_spans"].split(",")) <= set(row["spans"].split(",")) | {""}


def test_learned_labelers_add_spans(spark):
    """Numbers without a leading plus count by what surrounds them. All of them are made up."""
    known = ["Write to ann@example.com or +1 (706) 555-3101.", "tel: +44 20 5550 1234, host 10.0.0.7", "card 4111 1111 1111 1111",
             "phone +1 706 555 3102 today", "serial 1.2.3.999 and +12", "order 5555 5555 5555 5555 and +1 2"]
    asked = {"Please call, tel (706) 555-3138 now": "phone:17:31", "my phone: 706-555-3138": "phone:10:22",
             "contact joe(at)example.com": "email:8:26", "order 706-555-3138": "", "invoice (706) 555-3138": "",
             "part 12-345-678": "", "serial 4111-111-1111": ""}
    docs = spark.createDataFrame(list(enumerate(known * 20 + list(asked))), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in personal_data.personal_data(docs).collect()}
    assert {t: got[i]["spans"] for i, t in enumerate(asked, len(known) * 20)} == asked
    assert not any(got[i]["base_spans"] for i in range(len(known) * 20, len(got)))


def test_many_numbers_take_time_in_proportion(spark):
    text = "12345 " * 100_000 + "1.2.3.4 " * 20_000
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert row["n_ip"] == 20_000 and row["spans"].startswith("ip:600000:600007,ip:600008:600015,")


def test_reliable_labelers_are_trusted():
    from pyspark.sql import Row

    votes = [Row(format=1, gazetteer=1, context=0, n=90), Row(format=-1, gazetteer=0, context=-1, n=200),
             Row(format=1, gazetteer=0, context=1, n=30), Row(format=-1, gazetteer=0, context=0, n=150)]
    share, rates = personal_data.estimate_reliabilities(votes)
    assert 0.2 < share < 0.3
    assert rates["format"][1][1] > 0.9 > 0.1 > rates["format"][1][0]


OPERATORS = {
    "exact": exact_dedup.exact_duplicates, "near": near_dedup.near_duplicates, "passages": repeated_passages.removed_passages,
    "packing": lambda d: packing.packed_pieces(d, packing.default_vocabulary()),
    "shards": lambda d: shards.kd_shards(d, n_shards=5), "personal": personal_data.personal_data,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_table_and_null_or_repeated_ids(spark, docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []
    rows = [(None, SHARED, None, None), (None, None, None, None), (3, SHARED, "en", "s"), (3, SHARED, "en", "s"), (4, SHARED, "", "")]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert len(OPERATORS[name](odd).collect()) == len(rows)
