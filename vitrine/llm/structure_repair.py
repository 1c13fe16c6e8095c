"""The cheapest edits that give a conversation a valid structure.

A valid conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Roles count by their initial. Edits, each named by
its initial: keep a turn (free), rerole it to user or assistant (2), delete it
(3; blank and repeated turns must go), insert an empty user or assistant turn
(2). A truncated turn that stays costs 1.

The edits are found by depth-first branch and bound. Plans are made from one
byte per turn; texts stream past them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.turns import ORDER, keyed_turns
from vitrine.session import checkpointed

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs
START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn so far
KEEP = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]  # state after a kept initial
WANTED = [USER, USER, ASSISTANT, USER]  # state after a turn that is inserted or takes another role
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
WHITE_SPACE = r"\x20\x09-\x0D"

MUST_GO = "-"  # turns are coded by the initial of their role: s, u, a or ? for others, a capital or ! if truncated
CODED = {"s": "S", "u": "U", "a": "A", "?": "!"}
_PLAIN = {c: (k, 0) for k, c in zip("sua?", "sua?")} | {c: (k, TRUNCATED) for k, c in CODED.items()}
CACHED_TURNS = 64

_PLANS = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string")
_REPAIRED = "conv_id bigint, position int, role string, text string"
ROWS = 2_000  # rows per output batch


def suffix_bounds(codes: str) -> tuple[list[int], int]:
    """What the turns from each position on cost at least, whatever came before, and the whole's least cost."""
    here = [0, INSERT * 2, INSERT, 0]
    bounds = [0] * (len(codes) + 1)
    for at in range(len(codes) - 1, -1, -1):
        gone = [DELETE + cost for cost in here]
        if codes[at] != MUST_GO:
            role, extra = _PLAIN[codes[at]]
            for state in range(4):
                stay = REROLE + here[WANTED[state]]
                if role in KEEP[state]:
                    stay = min(stay, here[KEEP[state][role]])
                gone[state] = min(gone[state], stay + extra)
        user = min(gone[USER], INSERT + gone[ASSISTANT])
        assistant = min(gone[ASSISTANT], INSERT + gone[USER])
        here = [min(gone[START], INSERT + user), min(gone[SYSTEM], INSERT + user), user, assistant]
        bounds[at] = min(here)
    return bounds, here[START]


def least_edits(codes: str) -> tuple[int, str]:
    """The least cost and its audit, the edits' initials in order; of equal costs the ASCII-least audit.

    The search keeps an explicit stack and tries edits in ASCII order, so the first
    complete plan within the least cost is the answer. A branch ends when its cost and
    the bound of the turns left exceed that cost, or when the same position and state
    was reached before at no higher cost: by an audit that sorts first, as the order
    shows. Bounds are at most a few edits too low, so the work grows with the turns.
    """
    bounds, least = suffix_bounds(codes)
    reached = [least + 1] * (4 * len(bounds))  # dominance table: per position and state
    audit = bytearray()
    stack = [(0, b"", 0, START, 0)]
    while stack:
        depth, edit, at, state, cost = stack.pop()
        if cost + bounds[at] > least or cost >= reached[4 * at + state]:
            continue
        reached[4 * at + state] = cost
        del audit[depth:]
        audit += edit
        depth = len(audit)
        if at == len(codes) and state in (START, ASSISTANT):
            return cost, audit.decode()
        coded = codes[at] if at < len(codes) else None
        if coded and coded != MUST_GO:
            role, extra = _PLAIN[coded]
            stack.append((depth, b"R", at + 1, WANTED[state], cost + REROLE + extra))
            if role in KEEP[state]:
                stack.append((depth, b"K", at + 1, KEEP[state][role], cost + extra))
        stack.append((depth, b"I", at, WANTED[state], cost + INSERT))
        if coded:
            stack.append((depth, b"D", at + 1, state, cost + DELETE))
    raise AssertionError("deleting every turn is always a plan")


_cached_edits = lru_cache(maxsize=50_000)(least_edits)


class _Conversation:
    """Counts and codes of the turns seen so far."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.initial, self.codes, self.seen = conv_id, None, [], set()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, initial: str, fault: str, key: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.initial = initial
        code = initial if initial in ("s", "u", "a") else "?"
        digest = bytes.fromhex(key)
        if fault == "blank":
            self.blank += 1
            code = MUST_GO
        elif digest in self.seen:
            self.duplicate += 1
            code = MUST_GO
        elif fault == "truncated":
            self.truncated += 1
            code = CODED[code]
        self.seen.add(digest)
        self.codes.append(code)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        codes = "".join(self.codes)
        edits = _cached_edits(codes) if len(codes) <= CACHED_TURNS else least_edits(codes)
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *edits


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault", "key"))):
            if now is None or conv_id != now.conv_id:
                done += [now.row()] if now else []
                now = _Conversation(conv_id)
            now.add(*turn)
        yield _rows(done, _PLANS)
    if now:
        yield _rows([now.row()], _PLANS)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names)


def _fault(text: Column) -> Column:
    return (F.when(~text.rlike(f"[^{WHITE_SPACE}]"), "blank")
            .when(~text.rlike(rf"[.!?][{WHITE_SPACE}]*+\z"), "truncated").otherwise(""))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    ``gaps`` counts the missing turn numbers between the lowest and the highest. A turn
    counts under its first fault: blank, duplicate (its role and text came before) or
    truncated (it does not end with a full stop, exclamation or question mark).
    ``illegal`` counts neighbours that may not follow each other.

    Turns are ordered by number, null first (ties: see ``keyed_turns``). Null roles and
    texts count as empty, rows without conv_id and other columns are ignored. A task holds
    about 100 bytes a turn of the conversation at hand, never its texts.
    """
    # Texts stay where they are read; their faults, keys and first characters move.
    rows = keyed_turns(turns).select(
        "conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), _fault(F.col("text")).alias("fault"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(_plans, _PLANS)


class _Repair:
    """Applies one conversation's audit to its turns as they come."""

    def __init__(self, conv_id: int, audit: str) -> None:
        self.conv_id, self.audit, self.at, self.state, self.position = conv_id, audit, 0, START, 0

    def _turn(self, role: str, text: str) -> tuple:
        self.position += 1
        return self.conv_id, self.position, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, WANTED[self.state]
            yield self._turn(ROLES[self.state], "")

    def next(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = KEEP[self.state][role[:1]]
            yield self._turn(role, text)
        elif edit == "R":
            self.state = WANTED[self.state]
            yield self._turn(ROLES[self.state], text)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, out = None, []
    for batch in batches:
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is None:
                out += now.next(role, text)
            else:  # the plan comes first
                out += now.inserted() if now else []
                now = _Repair(conv_id, audit)
            if len(out) >= ROWS:
                yield _rows(out, _REPAIRED)
                out = []
    out += now.inserted() if now else []
    yield _rows(out, _REPAIRED)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their edits: conv_id, position (from 1), role, text.

    ``plans`` comes from ``repair_plans`` over the same turns. It is sorted in front of
    each conversation's turns, so that texts stream past it: a task holds one row batch
    and one plan, however long a conversation is. The rows of a conversation lie
    together in one partition, in order. One without turns after its repair has no rows.
    """
    texts = keyed_turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    heads = plans.select("conv_id", "audit", *[F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in ORDER + ["text"]])
    return (texts.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).mapInArrow(_repaired, _REPAIRED))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans, stored so that a lost executor doesn't repeat them, and the repaired turns."""
    plans = checkpointed(repair_plans(turns))
    return plans, repaired_turns(turns, plans)
