"""Personal data found by labelers whose reliabilities are learned without labels.

Patterns propose spans. Three labelers vote on each: a strict format check, which
abstains on looser shapes, a gazetteer of well-known beginnings and endings, and
the words before the span. Expectation-maximisation over the counts of vote
combinations estimates how reliable each labeler is; its beliefs then train a
logistic classifier that also sees the span's digits and grouping. Spans that pass
the format check are always reported; the classifier adds others. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitrine.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]

#: What a span of each kind looks like. Possessive repeats keep long texts linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser shapes, reported only if the votes are for them: kind, sign that must occur, pattern.
LOOSE = [
    ("email", "at", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("phone", "-", r"(?<![0-9A-Za-z.+)-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}-)[0-9]{3,4}-[0-9]{3,4}(?![0-9A-Za-z-])"),
]
#: Words that stand before such data, and words that speak for another kind of number.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|mailto|reach)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp)\b",
}
OTHER_NUMBER = r"(?i)\b(?:version|order|invoice|isbn|issn|article|part|model|serial|ticket|page|token)\b"
#: Gazetteer: mail hosts' endings, private networks, card issuers' first digits, country and area codes.
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|de|fr|es|uk|eu)$",
    "ip": r"^(?:10|127|172|192)\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+?(?:1|33|34|44|49)\b|\(?[2-9][0-9]{2}(?:\) ?|-)[2-9][0-9]{2}-[0-9]{4}$)",
}
CONTEXT_CHARS = 40
VOTERS = ["format", "gazetteer", "context"]
SHAPE = ["digits", "groups", "after_colon"]  # what the classifier sees beside the votes
PART = 64  # matches are placed in parts: Spark copies all that an aggregate has gathered at every step


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _spans(kind: str, pattern: str, text: Column, base: bool, least: int = 1) -> Column:
    """The matches of a pattern of ``least`` characters or more, with their code-point positions and the text before them."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("gap"))

    def add(a: Column, m: Column) -> Column:
        start = a["at"] + F.length(m["gap"])
        span = F.array(F.struct(start.alias("start"), m["match"].alias("match"),
                                F.right(m["gap"], F.lit(CONTEXT_CHARS)).alias("before")))
        return F.struct((start + F.coalesce(F.length(m["match"]), F.lit(0))).alias("at"),
                        F.when(F.length(m["match"]) >= least, F.concat(a["out"], span)).otherwise(a["out"]).alias("out"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string,before:string>>").alias("out"))
    parts = _let(found, lambda f: F.transform(F.sequence(F.lit(1), F.size(f), F.lit(PART)), lambda i: F.aggregate(
        F.slice(f, i, F.lit(PART)), nothing, add)))

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part["out"], lambda s: F.struct(
            F.lit(kind).alias("kind"), F.lit(base).alias("base"), (by + s["start"]).alias("start"),
            (by + s["start"] + F.length(s["match"])).alias("end"), s["match"].alias("match"), s["before"].alias("before")))

    return _let(parts, lambda p: _let(F.transform(p, lambda part: part["at"]), lambda sizes: F.flatten(F.transform(
        p, lambda part, i: _let(F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda a, n: a + n),
                                lambda by: moved(part, by))))))


def luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid check digit."""
    doubled = F.lit("0246813579")
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda a, i: a + F.when(
        (F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.substring(doubled, F.substring(digits, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")))
    return total % 10 == 0


def valid_format(kind: Column, match: Column) -> Column:
    """The strict check of each kind: parts, number of digits, check digit."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return (F.when(kind == "email", ~match.contains("(") & ~match.contains("[") & match.contains("@"))
            .when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.length(digits).between(14, 19) & luhn(digits))
            .otherwise(match.startswith("+") & F.length(digits).between(10, 15)))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Per document all proposed spans, base ones first, with the labelers' votes (1, 0 or -1)."""
    text = F.col("text")
    signs = {"email": "@", "ip": ".", "phone": "+"}
    none = F.array().cast("array<struct<kind:string,base:boolean,start:int,end:int,match:string,before:string>>")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    parts = []
    for i, (kind, sign, pattern, base) in enumerate(
            [(k, signs.get(k), p, True) for k, p in PATTERNS.items()] + [(k, s, p, False) for k, s, p in LOOSE]):
        # Single numbers are not worth a vote: a card has fourteen digits or more.
        spans = _spans(kind, pattern, text, base, 13 if kind == "card" else 1)
        here = text.contains(sign) if sign else F.lit(True)
        parts.append(F.when(here & text.rlike(pattern), spans).otherwise(none))
    rows = checkpointed(rows.select("doc_id", F.concat(*parts).alias("spans")))
    # A number whose check digit or parts are wrong is no card or address, whatever stands around it.
    return rows.select("doc_id", F.filter(F.transform("spans", _with_votes), lambda s: (
        s["format"] == 1) | s["kind"].isin("email", "phone")).alias("spans"))


def _by_kind(kind: Column, patterns: dict[str, str], text: Column) -> Column:
    out = F.lit(False)
    for name, pattern in patterns.items():
        out = F.when(kind == name, text.rlike(pattern)).otherwise(out)
    return out


def _with_votes(s: Column) -> Column:
    context = F.when(_by_kind(s["kind"], CONTEXT, s["before"]), 1).when(s["before"].rlike(OTHER_NUMBER), -1).otherwise(0)
    return F.struct(
        s["kind"].alias("kind"), s["base"].alias("base"), s["start"].alias("start"), s["end"].alias("end"),
        F.when(~s["base"], 0).when(valid_format(s["kind"], s["match"]), 1).otherwise(-1).alias("format"),
        F.when(_by_kind(s["kind"], KNOWN, s["match"]), 1).otherwise(0).alias("gazetteer"),
        context.alias("context"), F.least(F.length(F.regexp_replace(s["match"], "[^0-9]", "")), F.lit(20)).alias("digits"),
        F.least(F.size(F.split(s["match"], "[^0-9A-Za-z]+")), F.lit(8)).alias("groups"),
        s["before"].rlike(r"[:=]\s*$").cast("int").alias("after_colon"))


def estimate_reliabilities(counts: list[Row], rounds: int = 50) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over vote combinations (columns VOTERS and n).

    Returns the share of true spans and, per labeler and vote, how likely the vote
    is for a false and for a true span. Labelers are taken to err independently.
    """
    belief = [0.9 if r["format"] > 0 else 0.1 if r["format"] < 0 or r["context"] < 0 else
              0.5 + 0.2 * (r["context"] + r["gazetteer"]) for r in counts]
    share, rates = 0.5, {}
    for _ in range(rounds):
        true = sum(b * r["n"] for b, r in zip(belief, counts))
        total = sum(r["n"] for r in counts)
        share = (true + 1) / (total + 2)
        rates = {v: {x: tuple((sum(w * r["n"] for w, r in zip(weights, counts) if r[v] == x) + 1) / (size + 3)
                              for weights, size in (([1 - b for b in belief], total - true), (belief, true)))
                     for x in (-1, 0, 1)} for v in VOTERS}
        belief = [(yes := share * prod(rates[v][r[v]][1] for v in VOTERS))
                  / (yes + (1 - share) * prod(rates[v][r[v]][0] for v in VOTERS)) for r in counts]
    return share, rates


def _span_classifier(spans: DataFrame):
    """A function from a span to its probability, trained on the labelers' combined beliefs."""
    features = [*VOTERS, *SHAPE, *[f"is_{k}" for k in KINDS[1:]]]
    counts = checkpointed(spans.groupBy("kind", *VOTERS, *SHAPE).agg(F.count(F.lit(1)).alias("n")))  # few shapes
    rows = counts.groupBy(*VOTERS).agg(F.sum("n").alias("n")).collect()  # at most 27
    if not rows:
        return lambda s: F.lit(0.0)
    share, rates = estimate_reliabilities(rows)
    yes, no = F.lit(share), F.lit(1 - share)
    for v in VOTERS:
        for side in (0, 1):
            rate = F.when(F.col(v) == 1, rates[v][1][side]).when(F.col(v) == 0, rates[v][0][side]).otherwise(rates[v][-1][side])
            yes, no = (yes * rate, no) if side else (yes, no * rate)
    believed = counts.select("n", *VOTERS, *SHAPE, *[(F.col("kind") == k).cast("int").alias(f"is_{k}") for k in KINDS[1:]],
                             (yes / (yes + no)).alias("belief"))
    both = believed.select("*", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label")).withColumn(
        "weight", F.col("n") * F.when(F.col("label") == 1, F.col("belief")).otherwise(1 - F.col("belief")))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=25).fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(both).coalesce(1))
    weights = dict(zip(features, fitted.coefficients.toArray().tolist()))

    def probability(s: Column) -> Column:
        margin = F.lit(fitted.intercept)
        for v in VOTERS + SHAPE:
            margin = margin + s[v] * weights[v]
        for k in KINDS[1:]:
            margin = margin + F.when(s["kind"] == k, weights[f"is_{k}"]).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))

    return probability


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind."""
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(
        ":", F.element_at(order, s["kind"].cast("int")), s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data as spans of code points, ends exclusive.

    ``base_spans`` are those that pass the format check; ``spans`` adds what the
    classifier believes in and no base span overlaps. A null or empty text has
    none. Rows are independent; other columns are ignored.

    Columns: doc_id, n_email, n_ip, n_card, n_phone (base spans), base_spans, spans
    (texts kind:start:end, joined by commas).
    """
    found = candidate_spans(docs)
    probability = _span_classifier(found.select(F.explode("spans").alias("s")).select("s.*"))
    base = F.filter("spans", lambda s: s["base"] & (s["format"] == 1))
    rows = found.select("doc_id", "spans", base.alias("base"))
    added = F.filter("spans", lambda s: ~(s["base"] & (s["format"] == 1)) & (probability(s) >= 0.5) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.select(
        "doc_id", *[_count(k) for k in KINDS],
        _joined(F.col("base")).alias("base_spans"), _joined(F.concat("base", added)).alias("spans"))
