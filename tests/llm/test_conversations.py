"""Conversation operators against plain Python on small rows. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark
from vitrine.llm import prefix_trie as tries
from vitrine.llm import structure_repair as repair
from vitrine.llm.turns import joined_sha256

SCHEMA = "conv_id bigint, turn bigint, role string, text string, shard int, path string, audit string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def in_order(turn):
    number, role, text = turn
    return number is not None, number or 0, role or "", text or ""


@pytest.fixture(scope="module")
def conversations():
    """Many equal and nested beginnings, one very common conversation, a long one, nulls and repeated rows."""
    draw = random.Random(5)
    found = {n: [(i, draw.choice(["user", "assistant"]), draw.choice("ab?") * draw.randrange(3))
                 for i in range(draw.randrange(1, 6))] for n in range(1, 160)}
    for n in range(200, 330):
        found[n] = [(0, "system", "Be brief."), (1, "user", "Hello."), (2, "assistant", "Hi!")]
    found[-7] = [(i, ["user", "assistant"][i % 2], f"{i // 3}.") for i in range(900)]
    found[400] = [(None, None, None), (None, "user", "Why?"), (3, "tool", " \n"), (3, "tool", " \n"), (9, "assistant", "So")]
    found[401] = found[400][:1]
    return found


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, *t, 1, "p", "K") for c, v in conversations.items() for t in v] + [(None, 0, "user", "lost", 1, "p", "K")]
    random.Random(6).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shards", [1, 13])
def test_trie_equals_one_built_in_memory(spark, conversations, turns, shards):
    paths = {c: tuple((r or "", t or "") for _, r, t in sorted(v, key=in_order)) for c, v in conversations.items()}
    paths[500] = paths[501] = ()
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    below, want = defaultdict(list), {}
    for node in sorted(members, key=len, reverse=True):
        kids, ids = below[node], members[node]
        leaves, saved = sum(k[0] for k in kids) or 1, sum(k[1] for k in kids)
        saved += (len(ids) - 1) * len(node[-1][1]) if node else 0
        above = min(members[node[:-1]]) if node else None
        want[min(ids), len(node)] = (above, len(ids), len(kids), leaves, saved, sorted(c for c in ids if paths[c] == node))
        if node:
            below[node[:-1]].append((leaves, saved))

    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(old, (str(shards), "false")):
            spark.conf.set(key, value)
        more = spark.createDataFrame([(500,), (501,), (1,), (None,)], "conv_id bigint")
        trie = tries.prefix_trie(turns, more)
        got = {tuple(r)[:2]: [*tuple(r)[2:], []] for r in trie.nodes.collect()}
        for r in trie.ends.orderBy("part").collect():
            got[r["conv_id"], r["depth"]][-1].extend(r["conv_ids"])
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert {k: tuple(v) for k, v in got.items()} == want
    assert (trie.ends.groupBy("conv_id", "depth").count().where("count > 1").count() > 0) == (shards > 1)


def test_no_conversations(spark, turns):
    none = turns.limit(0)
    trie = tries.prefix_trie(none)
    assert trie.nodes.count() == trie.ends.count() == 0
    assert [d.count() for d in repair.repair_conversations(none)] == [0, 0]


def cheapest(rows):
    """Dijkstra's search over (cost, audit) with whole texts."""
    seen, faults = set(), []
    for _, role, text in rows:
        left = text.strip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not left or (role, text) in seen else "" if left[-1] in ".!?" else "cut")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, kept = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return cost, audit, list(kept)
        for name in ("user", "assistant"):
            if name[0] in NEXT[state]:
                heapq.heappush(heap, (cost + 2, audit + "I", at, name[0], (*kept, (name, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, kept))
            if faults[at] != "gone":
                extra = faults[at] == "cut"
                if role[:1] in NEXT[state]:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*kept, (role, text))))
                for name in ("user", "assistant"):
                    if name[0] in NEXT[state]:
                        heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, name[0], (*kept, (name, text))))


def test_repairs_are_the_cheapest(conversations, turns):
    plans, repaired = repair.repair_conversations(turns)
    got = {r["conv_id"]: (r["cost"], r["audit"], []) for r in plans.collect()}
    for r in repaired.orderBy("conv_id", "position").collect():
        got[r["conv_id"]][2].append((r["role"], r["text"]))
        assert r["position"] == len(got[r["conv_id"]][2])
    want = {c: cheapest([(n, r or "", t or "") for n, r, t in sorted(v, key=in_order)]) for c, v in conversations.items()}
    assert got == want


def test_counts_of_a_worked_case(turns):
    row = repair.repair_plans(turns.where("conv_id = 400")).first()
    # In order: no role and no text, "Why?", two blank tool turns, an answer without a full stop; turns 4 to 8 are missing.
    assert tuple(row) == (400, 5, 3, 0, 1, 4, 10, "DKDDK")


def test_long_conversation_takes_steps_in_proportion():
    draw = random.Random(8)
    codes = "".join(draw.choice("suauaSUA?!-") for _ in range(60_000))
    cost, audit = repair.least_edits(codes)
    assert len(audit) - audit.count("I") == len(codes) and cost > 0


def test_texts_of_a_key_are_hashed_in_order(spark):
    rows = spark.range(5_000, numPartitions=1).select((F.col("id") / 4_000).cast("int").alias("k"), F.col("id").cast("string").alias("t"))
    got = {r["k"]: r["sha256"] for r in joined_sha256(rows, ["k"], "t", ",").collect()}
    assert got == {k: hashlib.sha256(",".join(map(str, r)).encode()).hexdigest() for k, r in ((0, range(4_000)), (1, range(4_000, 5_000)))}
