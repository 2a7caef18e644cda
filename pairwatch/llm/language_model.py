"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts holds how often each byte followed them in
sample texts.  A text's code length under a language is what its bytes would cost if coded
with those frozen counts: in the longest context that knows the byte, after an escape for
each longer one that doesn't.  The language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.texts import text_function

#: Longest context in bytes.
ORDER = 3
#: Documents per language to learn from, about; chosen by a hash of doc_id.
SAMPLE_DOCUMENTS = 500
UNDETERMINED = "und"

_CHUNK = 1 << 20  # bytes of a text that are scored at a time
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics of one language, laid out for lookup.

    ``symbol`` numbers the bytes that the language's samples hold; the last number stands for
    all others.  ``context`` gives, for any last ``ORDER`` symbols, the longest known context,
    and ``cost`` the bits of each symbol in each context.
    """

    symbol: np.ndarray
    context: np.ndarray
    cost: np.ndarray

    def code_length(self, data: np.ndarray) -> float:
        """Bits that the bytes after the first ``ORDER`` take."""
        size = int(self.symbol.max()) + 1
        data = self.symbol[data]
        return float(self.cost[self.context[_windows(data[:-1], ORDER, size)] * size + data[ORDER:]].sum(dtype=np.float64))


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, as large as that language's own samples need."""

    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that the text takes under each language."""
        data = _letters(text)
        bits = np.zeros(len(self.languages))
        for at in range(0, len(text), _CHUNK):
            part = data[at:at + _CHUNK + ORDER]
            bits += [tree.code_length(part) for tree in self.trees]
        return bits


def _letters(text: bytes) -> np.ndarray:
    """The bytes of a text as they are modelled, after ``ORDER`` spaces."""
    return np.frombuffer(b" " * ORDER + text.translate(_LETTERS), np.uint8)


def _windows(data: np.ndarray, width: int, size: int) -> np.ndarray:
    """Every run of ``width`` symbols as one number."""
    count = len(data) - width + 1
    out = np.zeros(count, np.int64)
    for i in range(width):
        out = out * size + data[i:i + count]
    return out


def _count(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of ``ORDER + 1`` bytes of some texts, as numbers, and how often each occurs."""
    parts = [np.unique(_windows(_letters(text), ORDER + 1, 256), return_counts=True) for text in texts]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, place = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in parts]))
    return grams, counts


def _tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """The context tree of counted runs of ``ORDER + 1`` bytes."""
    seen = np.union1d(grams % 256, [ord(" ")])
    size = len(seen) + 1
    symbol = np.full(256, size - 1, np.int64)
    symbol[seen] = np.arange(size - 1)
    runs = np.zeros(len(grams), np.int64)
    for i in range(ORDER, -1, -1):
        runs = runs * size + symbol[grams >> 8 * i & 255]

    # Costs of every symbol: without statistics, then from the empty context to the longest ones.
    costs = [np.full((1, size), 8.0)]
    known = np.zeros(1, np.int64)
    context = np.zeros(size ** ORDER, np.int32)
    rows = 1
    for order in range(ORDER + 1):
        keys, where = np.unique(runs % size ** (order + 1), return_inverse=True)
        n = np.bincount(where, counts, len(keys))
        contexts, owner = np.unique(keys // size, return_inverse=True)
        kinds = np.bincount(owner, minlength=len(contexts))
        total = np.bincount(owner, n, len(contexts)) + kinds
        shorter = np.searchsorted(known, contexts % size ** max(order - 1, 0))
        cost = costs[-1][shorter] + np.log2(total / kinds)[:, None]
        cost[owner, keys % size] = np.log2(total[owner] / n)
        at = np.zeros(size ** order, np.int32)
        at[contexts] = rows + np.arange(len(contexts))
        longer = np.tile(at, size ** (ORDER - order))
        context = np.where(longer > 0, longer, context)
        costs.append(cost)
        known = contexts
        rows += len(contexts)
    return ContextTree(symbol, context, np.concatenate(costs).astype(np.float32).ravel())


def learn(samples: dict[str, list[bytes]]) -> LanguageModel:
    """The model of texts given by language."""
    languages = tuple(sorted(samples))
    return LanguageModel(languages, tuple(_tree(*_count(samples[name])) for name in languages))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for row in batch.to_pylist():
            texts.setdefault(row["lang"], []).append(row["text"])
        for language, own in texts.items():
            grams, counts = _count(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                             names=["lang", "gram", "n"])


def learn_from(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """The model of a table's languages, from about ``sample_documents`` texts of each.

    The texts are counted where they lie; only the counts of different byte runs are gathered.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    picked = F.lit(False)
    for language, count in counts.items():
        picked = picked | ((F.col("lang") == language) & (share < sample_documents / count))
    sample = labelled.where(picked).select("lang", F.col("text").cast("binary").alias("text"))
    found = (sample.mapInArrow(_count_batches, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    lang, gram, n = (found[name].to_numpy() for name in ("lang", "gram", "n"))
    languages = tuple(sorted(counts))
    return LanguageModel(languages, tuple(_tree(gram[lang == name], n[lang == name]) for name in languages))


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode())))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score``, the language's share of belief from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language.
    """

    def predict(data: bytes) -> tuple[str, float]:
        if not model.languages or not has_letter(data):
            return UNDETERMINED, 0.0
        bits = model.code_lengths(data)
        best = int(bits.argmin())
        return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

    return text_function(lambda: predict, "lang_pred string, score double")(text)
