"""A text quality classifier: logistic regression on hashed word n-grams.

Weights are learned online with follow-the-regularised-leader updates and kept as one
array; a text's score is a sparse dot product with it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.texts import text_function

#: Places of the weight array, a power of two.  The last one holds the constant term.
PLACES = 1 << 18
#: Labelled documents to learn from, about; chosen by a hash of doc_id.
SAMPLE_DOCUMENTS = 8000
EPOCHS = 3
THRESHOLD = 0.3

_MOST_WORDS = 1 << 18  # words whose features a task remembers
_SAME = 0x9E3779B9  # stands for the form of a word that repeats the one before it
_FORMS = [(re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0")]


class _Words(dict):
    """A word's hash and the hash of its form (letter case, digits and signs) as one number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        form = word
        for pattern, sign in _FORMS:
            form = pattern.sub(sign, form)
        self[word] = value = crc32(word.lower()) << 32 | crc32(form)
        return value


def features(text: bytes, words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features, with values of length one in all.

    Features are words and pairs of words that follow each other, their forms, and pairs and
    triples of forms.
    """
    found = text.split()
    both = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    whole, form = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    phrase = whole[:-1] * np.uint64(0xA0761D6478BD642F) + whole[1:]
    form[1:][whole[1:] == whole[:-1]] = _SAME
    pair = form[:-1] * np.uint64(0x9E3779B97F4A7C15) + form[1:]
    triple = pair[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + form[2:]
    mixed = np.concatenate([whole, phrase, form + np.uint64(1 << 33), pair, triple]) * np.uint64(0xD6E8FEB86659FD93)
    places, counts = np.unique((mixed >> np.uint64(40)).astype(np.int64) % (PLACES - 1), return_counts=True)
    values = counts / max(np.sqrt((counts * counts).sum()), 1)
    return np.append(places, PLACES - 1), np.append(values, 1.0)


@dataclass
class _Leader:
    """FTRL-proximal updates: per-place learning rates and L1 and L2 regularisation."""

    rate: float = 0.5
    smooth: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros(PLACES)
        self.n = np.zeros(PLACES)

    def weights(self, places) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)

    def update(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        gradient = (_logistic(weights @ values) - label) * values
        squares = gradient * gradient
        self.z[places] += gradient - (np.sqrt(self.n[places] + squares) - np.sqrt(self.n[places])) / self.rate * weights
        self.n[places] += squares


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def learn(rows: list[tuple[bytes, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights learned from texts with labels 0 and 1, taken in the given order."""
    words = _Words()
    known = [(*features(text, words), label) for text, label in rows]
    leader = _Leader()
    for _ in range(epochs):
        for places, values, label in known:
            leader.update(places, values, label)
    return leader.weights(slice(None)).astype(np.float32)


def learn_from(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality) and their documents.

    Documents without a text or a label of 0 or 1 are left out.  If a document has several
    labels, the highest counts.  About ``sample_documents`` of them are used, so that what
    the training holds in memory doesn't grow.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    limit = int((1 << 30) * min(1.0, sample_documents / max(known.count(), 1)))
    sample = known.where(order < limit)
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", order.alias("at"), "text", "quality").collect()
    rows.sort(key=lambda row: (row.at, row.doc_id))
    return learn([(bytes(row.text), row.quality) for row in rows])


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """How likely a text is labelled 1, from 0 to 1; null and empty texts get the constant term's."""

    def make():
        words = _Words()

        def score(data: bytes) -> float:
            places, values = features(data, words)
            return _logistic(weights[places] @ values)

        return score

    return text_function(make, "double")(text)
