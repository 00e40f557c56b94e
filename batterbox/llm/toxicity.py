"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are similar if they share letter triples in order, gaps allowed at a price, so letters put into an insult or left
out of it change little. A text is described by the similarity of its closest word to each of a set of landmark
words, which the Nyström method turns into coordinates for a linear machine. Landmarks and machine come from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import small_batches, stored
from batterbox.sources.tables import read_table

#: Labelled texts used for training, those with the smallest hash of their doc_id.
TRAINING_ROWS = 20_000
LANDMARKS = 128
TOXIC_SCORE = 0.7
GAP, SPAN = 0.6, 7
_WEIGHTS = GAP ** np.arange(8.0)
#: Words less similar than this to all landmarks count as unlike them.
LEAST_LIKE = 0.6
_SHARPNESS = 8

_SPACED = re.compile(rb"(?<!\S)\S(?: \S){2,}(?!\S)")
_DROPPED = bytes(b for b in range(33, 256) if not (chr(b).isascii() and chr(b).isalnum() or 128 <= b < 192))
_LETTERS = np.zeros(256, dtype=np.int64)
_LETTERS[97:123] = range(1, 27)
_LETTERS[48:58] = 27
_LETTERS[128:192] = range(28, 92)  # the last bytes of other scripts' letters, which tell letters of one script apart


class Model(NamedTuple):
    landmarks: tuple[bytes, ...]
    weights: tuple[float, ...]
    intercept: float


def words_of(text: str | None) -> set[bytes]:
    """The distinct words of a text in lower case and without punctuation; letters spaced out also count as one word."""
    plain = (text or "").lower().encode().translate(None, _DROPPED)
    return {*plain.split(), *(run.replace(b" ", b"") for run in _SPACED.findall(plain))}


@lru_cache(maxsize=256)
def _triples(length: int) -> np.ndarray:
    """Places (i, j, k) of all triples within ``SPAN`` letters."""
    steps = np.array([(0, a, b) for a, b in combinations(range(1, SPAN), 2)])
    places = (np.arange(length)[:, None, None] + steps).reshape(-1, 3)
    return places[places[:, 2] < length].T


def subsequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """In blocks of equally long words: their numbers, and the row, triple and weight of what they contain.

    Weights are scaled so that every word has length one.
    """
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        if len(word) > 2:
            by_length.setdefault(len(word), []).append(i)
    for length, numbers in by_length.items():
        i, j, k = _triples(length) if length < 256 else _triples.__wrapped__(length)
        step = max(1, 25_000 // len(i))
        for at in range(0, len(numbers), step):
            some = numbers[at : at + step]
            letters = _LETTERS[np.frombuffer(b"".join(words[n] for n in some), dtype=np.uint8).reshape(-1, length)]
            code = (np.arange(len(some))[:, None] << 24) + (letters[:, i] << 17) + (letters[:, j] << 10) + (letters[:, k] << 3) + k - i
            code = np.sort(code, axis=None)
            first = np.flatnonzero(np.diff(code >> 3, prepend=-1))
            found, total = code[first] >> 3, np.add.reduceat(_WEIGHTS[code & 7], first)
            row = found >> 21
            norm = np.sqrt(np.bincount(row, weights=total**2))
            yield np.array(some), row, found & 0x1FFFFF, total / norm[row]


class Landmarks:
    """Similarities of words and texts to the landmarks; remembers the words it has met, up to ``most``."""

    def __init__(self, landmarks: Iterable[bytes], most: int = 300_000):
        self.words, self.most = list(landmarks), most
        parts = [(triple, numbers[row], weight) for numbers, row, triple, weight in subsequences(self.words)]
        triples = np.unique(np.concatenate([p[0] for p in parts] or [np.empty(0, dtype=np.int64)]))
        #: Row of the table for every triple; row 0 is for those in no landmark.
        self.place = np.zeros(1 << 21, dtype=np.int32)
        self.place[triples] = np.arange(1, len(triples) + 1)
        self.table = np.zeros((len(triples) + 1, len(self.words)), dtype=np.float32)
        for triple, landmark, weight in parts:
            self.table[self.place[triple], landmark] = weight
        self.near: dict[bytes, np.ndarray] = {}
        self.far: set[bytes] = set()

    def similarity(self, words: list[bytes], least: float = 0) -> np.ndarray:
        """A row for each word; rows without any similarity of ``least`` may be left at zero."""
        out = np.zeros((len(words), len(self.words)), dtype=np.float32)
        for numbers, row, triple, weight in subsequences(words):
            place = self.place[triple]
            keep = place > 0
            if least:  # what a word shares with all landmarks together bounds its similarity to each
                keep &= np.bincount(row[keep], weights=weight[keep] ** 2, minlength=len(numbers))[row] >= (least - 1e-6) ** 2
            row, place, weight = row[keep], place[keep], weight[keep].astype(np.float32)
            if len(row):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                out[numbers[row[first]]] = np.add.reduceat(self.table[place] * weight[:, None], first)
        return out

    def texts(self, texts: list[str | None]) -> np.ndarray:
        found = [words_of(t) for t in texts]
        if len(self.far) + len(self.near) > self.most:
            self.near, self.far = {}, set()
        new = list(set().union(*found) - self.far - self.near.keys())
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            like = self.similarity(some, LEAST_LIKE)
            close = set(np.flatnonzero(like.max(axis=1, initial=0) >= LEAST_LIKE).tolist())
            self.near.update((some[i], like[i] ** _SHARPNESS) for i in close)
            self.far.update(w for i, w in enumerate(some) if i not in close)
        out = np.zeros((len(texts), len(self.words)), dtype=np.float32)
        for i, words in enumerate(found):
            if close := words & self.near.keys():
                out[i] = np.maximum.reduce([self.near[w] for w in close])
        return out


def choose_landmarks(labelled: DataFrame, most: int = LANDMARKS) -> tuple[bytes, ...]:
    """The words of ``labelled`` (text, toxic) that toxic texts favour most, one for each toxic text and ``most`` at the most.

    Words are ranked by how many standard deviations they are more frequent in toxic texts than chance would have it. Where
    labels are few, more words than toxic texts would be chance finds that the machine can't tell from insults.
    Texts whose long words have the same smallest checksum are taken for copies and count once, so the words of one toxic
    text that was copied often don't pass for insults.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                copy = min((crc32(w) for w in words if len(w) > 5), default=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(words), pa.binary()), pa.array([toxic] * len(words), pa.int32()),
                     pa.array([copy] * len(words), pa.int64())], names=["word", "toxic", "copy"])

    toxic, total = labelled.agg(F.sum("toxic"), F.count("toxic")).first()
    if not toxic or toxic == total:
        return ()
    chance = F.lit(toxic / total)
    counted = small_batches(labelled.select("text", "toxic")).mapInArrow(batches, "word binary, toxic int, copy long").groupBy("word", "copy").agg(
        F.max("toxic").alias("toxic")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    surprise = (F.col("toxic") - F.col("n") * chance) / F.sqrt(F.col("n") * chance * (1 - chance))
    best = counted.filter("length(word) > 2").orderBy(surprise.desc(), "word").limit(min(most, toxic))
    return tuple(bytes(r.word) for r in best.select("word").collect())


def fit(spark: SparkSession, labelled: DataFrame) -> Model:
    """Train on ``labelled`` (text, toxic 0 or 1), the rarer kind weighing more. Without texts of both kinds every score is low."""
    labelled = stored(spark, labelled.select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity/labelled")
    landmarks = choose_landmarks(labelled)
    if not landmarks:
        return Model((), (), -2.0)
    gram = Landmarks(landmarks).similarity(list(landmarks)).astype(float) ** _SHARPNESS
    values, axes = np.linalg.eigh(gram)
    whiten = axes / np.sqrt(np.maximum(values, 1e-3)) @ axes.T

    def coordinates(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(landmarks)
        for batch in rows:
            found = known.texts(batch.column(0).to_pylist()) @ whiten
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), batch.column(1).cast(pa.float64())],
                                             names=["at", "label"])

    points = stored(spark, labelled.mapInArrow(coordinates, "at array<double>, label double"), "toxicity/points")
    share = points.agg(F.avg("label")).first()[0]
    machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False, weightCol="weight").fit(points.select(
        array_to_vector("at").alias("features"), "label", F.when(F.col("label") == 1, ((1 - share) / share) ** 0.5).otherwise(1.0).alias("weight")))
    return Model(landmarks, tuple((whiten @ machine.coefficients.toArray()).tolist()), float(machine.intercept))


def _scores(model: Model, known: Landmarks, texts: pa.Array) -> np.ndarray:
    middle = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
    out = np.empty(len(texts))
    for at in range(0, len(texts), 1000):
        margin = known.texts(texts[at : at + 1000].to_pylist()) @ np.array(model.weights) + model.intercept
        out[at : at + 1000] = 1 / (1 + np.exp(-(3 * margin + middle)))
    return out


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1; it passes ``TOXIC_SCORE`` where the machine decides for toxic."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(model.landmarks)
        for batch in rows:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, known, batch.column(1)))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(batches, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``TOXIC_SCORE``."""
    text = docs.columns.index("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(model.landmarks)
        for batch in rows:
            yield batch.filter(pa.array(_scores(model, known, batch.column(text)) < TOXIC_SCORE))

    return small_batches(docs).mapInArrow(batches, docs.schema)


def held_out() -> F.Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``most`` labelled texts (text, toxic) that are not held out; if labels disagree, toxic counts."""
    known = labels.filter("toxic is not null and doc_id is not null").filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    docs = read_table(spark, folder, "documents")
    model = fit(spark, training_texts(docs, read_table(spark, folder, "labels")))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
