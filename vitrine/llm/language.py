"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams (one to three bytes) they both hold:
the blended-spectrum presence kernel, normalised by the texts' own counts. A few
training texts serve as Nyström landmarks; one-versus-rest kernel ridge
regression on the landmarks' features gives a matrix that turns a text's kernel
values into one score per language. Whole batches are scored by two matrix
products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.samples import held_out, per_class
from vitrine.llm.text_arrays import byte_codes, joined_bytes, slices

GRAMS = 1 << 14  # n-grams are told apart by so many hash values
SAMPLE = 500  # training texts per language, at most
LANDMARKS = 48  # of them, kept as landmarks
RIDGE = 1e-2
UNDETERMINED = "und"

_CODES = byte_codes(fold_case=True)
_LETTER = regex.compile(r"\p{L}")


def presence(texts: pa.Array) -> np.ndarray:
    """A row per text: 1.0 for each n-gram hash that occurs in it, scaled to unit length."""
    data, starts = joined_bytes(texts)
    found = np.zeros((len(texts), GRAMS), np.float32)
    codes = _CODES[data]
    for row in range(len(texts)):
        value = own = codes[starts[row]:starts[row + 1] - 3]
        for n in range(3):
            if n:
                value = value[:-1] * np.uint64(0x2545F4914F6CDD1D) + own[n:]
            found[row, (value >> np.uint64(50)).astype(np.int64)] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _batches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    for start, stop in slices(texts):
        for at in range(start, stop, 128):
            yield at, min(at + 128, stop)


@dataclass
class LanguageModel:
    """Landmark texts' n-grams and the weights of their kernel values, one column per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return presence(texts) @ self.landmarks.T @ self.weights


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit the model on at most ``sample`` texts of each language among ``docs`` (text, lang)."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _batches(batch.column("text")):
                bits = np.packbits(presence(batch.column("text").slice(a, b - a)) > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(a, b - a), batch.column("draw").slice(a, b - a),
                     pa.array([x.tobytes() for x in bits], pa.binary())], names=["lang", "draw", "bits"])

    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    draw = F.xxhash64("doc_id", "text").alias("draw")  # the order of landmarks, whatever a text's length
    rows = per_class(known.select("doc_id", "lang", "text"), "lang", sample).select("lang", draw, "text").mapInArrow(
        features, "lang string, draw bigint, bits binary").collect()  # bounded by the sample, 2 kB a text
    rows = sorted((r["lang"], r["draw"], bytes(r["bits"])) for r in rows)
    languages = sorted({lang for lang, _, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((1, GRAMS), np.float32), np.zeros((1, 0), np.float32))
    texts = np.unpackbits(np.array([np.frombuffer(b, np.uint8) for *_, b in rows]), axis=1).astype(np.float32)
    texts /= np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))
    label = np.array([languages.index(lang) for lang, *_ in rows])
    chosen = np.concatenate([np.flatnonzero(label == i)[:LANDMARKS] for i in range(len(languages))])
    landmarks = texts[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    use = values > 1e-6 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    mapped = (texts @ landmarks.T).astype(np.float64) @ root
    share = (1 / np.bincount(label))[label][:, None]  # languages weigh the same, however common
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, 0.0)
    gram = mapped.T @ (mapped * share) + RIDGE * np.eye(mapped.shape[1])
    weights = root @ np.linalg.solve(gram, mapped.T @ (target * share))
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def _predictions(fitted: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each text and its score."""
    names = np.array([*fitted.languages, UNDETERMINED], object)
    lettered = np.array([t is not None and bool(_LETTER.search(t)) for t in texts.to_pylist()], bool)
    if not fitted.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    scores = fitted.scores(texts)
    return (names[np.where(lettered, scores.argmax(axis=1), len(names) - 1)],
            np.where(lettered, scores.max(axis=1).clip(0, 1), 0.0))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text gets a language from the model.

    Rows are filtered where they are read; a null text or one without a letter goes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _batches(batch.column("text")):
                part = batch.slice(a, b - a)
                yield part.filter(pa.array(_predictions(shared.value, part.column("text"))[0] != UNDETERMINED))

    return docs.mapInArrow(run, docs.schema)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language from the whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if the model knows no language. Rows are independent of each other, and
    only doc_id and text are read.

    Columns: doc_id, lang_pred, score (0 to 1).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of landmarks a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _batches(batch.column("text")):
                best, score = _predictions(shared.value, batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(best, pa.string()),
                     pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and predict all documents.

    Columns: doc_id, held_out, lang_pred, score.
    """
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
