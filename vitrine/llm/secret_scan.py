"""Credentials in source code, configuration and prose.

Fixed patterns find well-known shapes. Beyond them, assignments are lexed into
pairs of a name and the literals it receives: ``name = "x"``, ``"name": "x"``,
``NAME=x``. Constants are propagated, so a literal also counts for every name it
reaches through other names or concatenation. A literal is reported when one of
those names speaks of a secret and the literal looks like one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex"]

#: Well-known shapes: pattern, group that must be long enough, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}

#: Words in names, with what they say about the value.
NAME_WORDS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "pass": 2, "secret": 3, "token": 3, "apikey": 3,
    "credential": 3, "credentials": 3, "auth": 1, "key": 1, "api": 1, "private": 2, "access": 1, "signing": 2,
    "encryption": 2, "client": 1, "bearer": 3, "salt": 2, "pin": 1,
    "id": -2, "name": -2, "user": -1, "username": -3, "file": -3, "path": -3, "dir": -3, "url": -2, "uri": -2, "host": -3,
    "public": -4, "expiry": -3, "expires": -3, "ttl": -3, "length": -3, "count": -3, "type": -3, "policy": -3,
    "hint": -3, "label": -3, "field": -2, "prompt": -3, "version": -3, "max": -2, "min": -2, "limit": -3, "primary": -3,
}
#: Values that stand for a secret that is not there.
PLACEHOLDER = re.compile(
    r"(?i)example|change.?me|placeholder|dummy|redacted|your[_-]|<|\$\{|\{\{|%\(|^(?:none|null|true|false|undefined|todo)$")
NAME_SCORE, LEAST_SCORE = 2, 5
LEAST_CHARS = 8

_NAME = r"[^\W\d][\w$-]*+(?:\.[\w$-]++)*+"
_TARGET = re.compile(rf"""(?<![\w$.-])({_NAME})(?:["']?\]|["'])?[ \t]*+(?::=|=>|=(?![=~>])|:(?![:/=]))[ \t]*+""")
_VALUE = re.compile(
    r'"((?:[^"\\\n]|\\.)*+)"' r"|'((?:[^'\\\n]|\\.)*+)'" rf"|({_NAME})(?=[ \t]*+(?:$|[+;,)\]}}\r\n#]))" r"|([^\s\"',;#(){}\[\]:=]++=*+)",
    re.MULTILINE)
_JOIN = re.compile(r"[ \t]*+\+[ \t]*+")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Assignment(NamedTuple):
    """What one name receives: literals as (start, end) and earlier assignments by number."""

    name: str
    literals: list[tuple[int, int]]
    sources: list[int]


def assignments(text: str) -> list[Assignment]:
    """All name-literal pairs of a text, in order; a value of several parts joined by + has several literals."""
    found: list[Assignment] = []
    latest: dict[str, int] = {}
    resume = 0
    while target := _TARGET.search(text, resume):
        literals, sources, at = [], [], target.end()
        resume = at
        while value := _VALUE.match(text, at):
            group = value.lastindex
            if group == 3 and value[3] in latest:
                sources.append(latest[value[3]])
            else:
                literals.append(value.span(group))
            joined = _JOIN.match(text, value.end())
            if not joined:
                break
            at = resume = joined.end()
        if literals or sources:
            latest[target[1]] = len(found)
            found.append(Assignment(target[1], literals, sources))
    return found


def name_score(name: str) -> int:
    """How strongly the words of a name, split at case and signs, speak of a secret."""
    words = [w.lower() for w in _NAME_PARTS.findall(name.rsplit(".", 1)[-1])]
    return sum(NAME_WORDS.get(w, 0) for w in words)


def literal_score(value: str) -> int:
    """How much a literal looks like a secret: long, of mixed and varied characters, and no placeholder or prose."""
    if len(value) < LEAST_CHARS or PLACEHOLDER.search(value) or re.search(r"\s", value):
        return -10
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w.]"))
    return kinds - 1 + (len(set(value)) >= 8) + (len(value) >= 20)


def assigned_secrets(text: str) -> Iterator[tuple[int, int]]:
    """Literals that reach a name of a secret, by whatever chain of names, in order of their start."""
    found = assignments(text)
    best: list[int] = [name_score(a.name) for a in found]
    for number in range(len(found) - 1, -1, -1):  # a source always comes before its use
        for source in found[number].sources:
            best[source] = max(best[source], best[number])
    spans = {span for a, score in zip(found, best) if score >= NAME_SCORE
             for span in a.literals if score + literal_score(text[slice(*span)]) >= LEAST_SCORE}
    yield from sorted(spans)


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, by pattern) of every secret, by start, then kind; code points, ends exclusive."""
    base = [(kind, *m.span(), True) for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    base.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    added, at, covered = [], 0, 0
    if "=" in text or ":" in text:
        for start, end in assigned_secrets(text):
            while at < len(base) and base[at][1] < end:
                covered = max(covered, base[at][2])
                at += 1
            if covered <= start:
                added.append(("assign", start, end, False))
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0]))) if added else base


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in find_spans(t.as_py() or "")]
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN))], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the places of its secrets.

    A null or empty text has none. Rows are independent: repeated rows are scanned
    again, a null doc_id stays null, other columns are ignored, and an empty table
    gives no rows. A text is scanned in time proportional to its length.

    Columns: doc_id, spans (array of kind, start, end, by_pattern; code points, end
    exclusive, ordered by start, then kind). Spans that only an assignment's name
    reveals have ``by_pattern`` false, kind ``assign``, and no pattern's span in them.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _scan, "doc_id bigint, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
