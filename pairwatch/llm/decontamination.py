"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are compared as words: A-Z in lower case, everything in ASCII but letters and digits
taken as space.  Every run of ``window`` words of a benchmark item goes into the automaton as
word numbers, which then reads each document once and reports all of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwatch.llm.stored import stored
from pairwatch.llm.texts import map_values, text_function

WINDOW = 13
#: Memory for the nodes of one automaton; a benchmark that needs more takes more passes.
MAX_BLOCK_BYTES = 256 << 20

_NODE_BYTES = 50  # what a node takes, with the link to it
_PART_WINDOWS = 4096  # windows of an item that are never divided between automata

_RUNS = "array<struct<first long, last long, start long, end long>>"
PASSAGES = f"n_words long, runs {_RUNS}, items array<string>"

# Letters, digits and all bytes beyond ASCII stay; the rest becomes a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """The words of a text as they are compared."""
    return text.translate(_NORMAL).split()


def _automaton(items: list[tuple[str, bytes]], window: int) -> tuple[ahocorasick.Automaton, dict[bytes, int]]:
    """All windows of the items, each with its length in words and the items that have it, and the words' numbers.

    Numbers begin at 1.  Windows with the same items share one record of them.
    """
    numbers: dict[bytes, int] = {}
    records: dict[tuple[int, frozenset[str]], tuple[int, frozenset[str]]] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for item_id, text in items:
        words = tuple(numbers.setdefault(word, len(numbers) + 1) for word in normal_words(text))
        size = min(window, len(words))
        alone = (size, frozenset([item_id]))
        for i in range(len(words) - size + 1 if words else 0):
            passage = words[i:i + size]
            known = automaton.get(passage, None)
            if known is None or item_id not in known[1]:
                record = (size, known[1] | alone[1]) if known else alone
                automaton.add_word(passage, records.setdefault(record, record))
    automaton.make_automaton()
    return automaton, numbers


_kept_automaton: dict[tuple, tuple[ahocorasick.Automaton, dict[bytes, int]]] = {}


def _worker_automaton(items: list[tuple[str, bytes]], window: int) -> tuple[ahocorasick.Automaton, dict[bytes, int]]:
    """As ``_automaton``, built once for all tasks that a Python worker runs; it keeps the last one only."""
    key = (tuple(items), window)
    if key not in _kept_automaton:
        _kept_automaton.clear()
        _kept_automaton[key] = _automaton(items, window)
    return _kept_automaton[key]


def passages(text: Column, items: list[tuple[str, bytes]], window: int = WINDOW) -> Column:
    """Struct of what a text shares with ``items`` (item_id and UTF-8 text).

    ``n_words`` counts the text's words.  ``runs`` are runs of words inside passages, from word
    ``first`` to word ``last`` and from code point ``start`` of the original text to ``end``,
    which is exclusive.  ``items`` are the ids of the items concerned.  Null and empty texts
    have no words.
    """

    def make():
        automaton, numbers = _worker_automaton(items, window)

        def find(data: bytes):
            flat = data.translate(_NORMAL)
            words = flat.split()
            if not words or not len(automaton):
                return len(words), [], []
            hits = list(automaton.iter(tuple([numbers.get(word, 0) for word in words])))
            if not hits:
                return len(words), [], []
            ends = np.array([last + 1 for last, _ in hits])
            sizes = np.array([size for _, (size, _) in hits])
            edges = np.bincount(ends - sizes, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
            runs = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).reshape(-1, 2).tolist()

            solid = np.concatenate([[False], np.frombuffer(flat, np.uint8) != 32, [False]])
            bounds = np.flatnonzero(np.diff(solid)).reshape(-1, 2)
            points = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
            return (len(words), [{"first": a, "last": b - 1, "start": int(points[bounds[a, 0]]),
                                  "end": int(points[bounds[b - 1, 1]])} for a, b in runs],
                    sorted(set().union(*(owners for _, (_, owners) in hits))))

        return find

    return text_function(make, PASSAGES)(text)


def _parts(text: bytes, window: int) -> Iterator[tuple[bytes, int]]:
    """A text in parts that have all its windows between them, each with the most nodes it can need."""
    words = normal_words(text)
    size = min(window, len(words))
    for at in range(0, len(words) - size + 1 if words else 0, _PART_WINDOWS):
        part = words[at:at + _PART_WINDOWS + size - 1]
        yield b" ".join(part), size * (len(part) - size + 1)


def blocks(benchmark: DataFrame, max_bytes: int = MAX_BLOCK_BYTES,
           window: int = WINDOW) -> Iterator[list[tuple[str, bytes]]]:
    """The items of ``benchmark`` as lists of (item_id, text), one at least, for automata of ``max_bytes``.

    A long item is divided into parts that overlap, so no item is too large for a block.  A
    null item_id reads as an empty string; items with the same id count as one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    block: list[tuple[str, bytes]] = []
    used = 0
    for row in items.toLocalIterator():
        for part, nodes in _parts(bytes(row.text), window):
            if block and (used + nodes) * _NODE_BYTES > max_bytes:
                yield block
                block, used = [], 0
            block.append((row.item_id, part))
            used += nodes
    yield block


def _joined_runs(parts: list[list[dict]]) -> list[dict]:
    """The runs of several searches of a text as one search would give them: in order, and joined where they touch."""
    joined: list[dict] = []
    for run in sorted((run for part in parts for run in part), key=lambda run: run["first"]):
        if not joined or run["first"] > joined[-1]["last"] + 1:
            joined.append(run)
        elif run["last"] > joined[-1]["last"]:
            joined[-1] |= {"last": run["last"], "end": run["end"]}
    return joined


def _with_more(docs: DataFrame, into: str, more: Iterator[list[tuple[str, bytes]]], window: int) -> DataFrame:
    """``docs``, marked for a first block of items, with what all further blocks find added to ``into``.

    The documents are written once, with row numbers.  Each further block reads only their
    texts and writes only the rows in which it finds something.
    """
    items = next(more, None)
    if items is None:
        return docs
    row, found = f"{into}_row", f"{into}_more"
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "passages")
    hits = None
    while items is not None:
        hit = docs.select(F.col(row).alias("row"), passages(docs["text"], items, window).alias("found"))
        hit = stored(hit.where(F.size("found.items") > 0), "more-passages")
        hits = hit if hits is None else hits.union(hit)
        items = next(more, None)
    hits = hits.groupBy(F.col("row").alias(f"{found}_row")).agg(F.collect_list("found").alias(found))
    runs = map_values(_joined_runs, _RUNS)(F.array_append(F.col(found)["runs"], F.col(into)["runs"]))
    items = F.array_union(F.col(into)["items"], F.flatten(F.col(found)["items"]))
    both = F.struct(F.col(into)["n_words"].alias("n_words"), runs.alias("runs"), items.alias("items"))
    return (docs.join(hits, F.col(row) == F.col(f"{found}_row"), "left")
            .withColumn(into, F.when(F.col(found).isNull(), F.col(into)).otherwise(both))
            .drop(row, found, f"{found}_row"))


def mark_passages(docs: DataFrame, benchmark: DataFrame, into: str, window: int = WINDOW,
                  max_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``n_hit`` counts words inside any passage.  A benchmark whose automaton would take more
    than ``max_bytes`` is taken in blocks, one pass over the texts each, so that memory stays
    bounded whatever its size.
    """
    found = blocks(benchmark, max_bytes, window)
    docs = docs.withColumn(into, passages(docs["text"], next(found), window))
    docs = _with_more(docs, into, found, window)
    runs = F.col(into)["runs"]
    n_hit = F.aggregate(runs, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    spans = F.transform(runs, lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    return docs.withColumn(into, F.struct(F.col(into)["n_words"].alias("n_words"), n_hit.alias("n_hit"), spans.alias("spans"),
                                          F.array_sort(F.col(into)["items"]).alias("items")))


def contaminated(found: Column) -> Column:
    """Whether at least one word in twenty lies in a benchmark passage."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    marked = mark_passages(docs, benchmark, "_passages")
    return marked.where(~contaminated(F.col("_passages"))).drop("_passages")
