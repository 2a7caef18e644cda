"""Drawing the documents that look most like a target corpus (importance resampling).

Features are the runs of one to three words of a text, hashed into buckets.  A bucket's gain
is the log ratio of its smoothed frequencies in the target and in the corpus, and a document's
weight is the sum of its features' gains.  Random noise of the Gumbel distribution turns "the
highest scores" into a draw without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairwatch.llm.decontamination import normal_words
from pairwatch.llm.stored import stored
from pairwatch.llm.texts import text_function

BUCKETS = 10_000
#: Gains and scores are whole numbers of this fraction.
SCALE = 1000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT_DRAWN = 5
SEED = 42

_PART_ROWS = 1 << 20  # scores that a task puts in order
# From each space between words: the next one, two and three words, as far as there are so many.
_RUNS = regex.compile(rb" ((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+)(?= )")


def word_runs(text: bytes) -> np.ndarray:
    """The buckets of all runs of one to three words, repeats included."""
    spaced = b" " + b" ".join(normal_words(text)) + b" "
    runs = chain.from_iterable(match.groups() for match in _RUNS.finditer(spaced, overlapped=True))
    found = (np.fromiter(map(crc32, runs), np.uint32) % BUCKETS).astype("<u2").reshape(-1, 3)
    # Near the end of a text, longer runs repeat the shorter ones.
    return np.concatenate([found[:, 2], found[:-1, 1], found[:-2, 0]])


def features(texts: DataFrame) -> DataFrame:
    """``texts`` with ``n_words``, ``n_features`` and ``buckets`` (16 bits each) in place of ``text``; stored."""

    def find(text: bytes) -> tuple[int, int, bytes]:
        found = word_runs(text)
        words = (len(found) + 3) // 3 if len(found) > 1 else len(found)
        return words, len(found), found.tobytes()

    made = text_function(lambda: find, "n_words long, n_features long, buckets binary")(texts["text"])
    kept = [c for c in texts.columns if c not in ("text", "n_words", "n_features", "buckets", "weight", "score", "rank")]
    return stored(texts.select(*kept, made.alias("text")).select(*kept, "text.*"), "word-runs")


def bucket_counts(found: DataFrame) -> np.ndarray:
    """How many features of a whole table fall into each bucket; a task passes on one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                sums += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    counted = found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise that depends on the document's id and the seed only; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(share)))


def _in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``_place``, from 1, in an order without ties.

    They are cut into sorted parts, which are stored; the sizes of earlier parts are added to
    the places within a part, so no task sees more than one part.
    """
    parts = max(1, math.ceil(rows.count() / _PART_ROWS))
    cut = stored(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = cut.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return cut.withColumn("_place", inside).join(first, "_part").withColumn("_place", F.col("_place") + F.col("_first"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, seed: int = SEED) -> DataFrame:
    """Every document with its ``weight``, its ``score`` and, if it is drawn, its ``rank`` from 1.

    ``docs`` have ``doc_id`` and ``text``, ``target`` has ``text``.  ``percent`` of the
    documents with enough words are drawn.  A null or empty text has no features and weight 0.
    Equal scores go by the smaller doc_id, null last.  All columns but the text are kept, unless
    they have the name of a new one.
    """
    found = features(docs)
    gain = gains(bucket_counts(found), bucket_counts(features(target.select("text"))))
    weight = text_function(lambda: lambda buckets: int(gain[np.frombuffer(buckets, "<u2")].sum()), "long")
    scored = (found.withColumn("weight", weight(F.col("buckets"))).drop("buckets")
              .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
              .withColumn("_row", F.monotonically_increasing_id()))
    scored = stored(scored, "scores")
    eligible = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(eligible).count() * percent // 100
    placed = _in_order(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("_row")])
    return (placed.withColumn("rank", F.when(F.col("_place") <= drawn, F.col("_place")).cast("long"))
            .drop("_row", "_part", "_place", "_first"))
