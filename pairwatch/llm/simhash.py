"""Near-duplicate documents by SimHash fingerprints, compared through shared blocks.

A fingerprint has 64 bits, cut into blocks.  Two fingerprints that differ in few bits must
agree in some blocks (the pigeonhole principle), so joining on pairs of equal blocks finds
every close pair without comparing all of them.  The distance is then checked in full.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairwatch.llm.components import smallest_reachable
from pairwatch.llm.stored import stored
from pairwatch.llm.texts import LOWER_ASCII, text_function

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARED_BLOCKS = 2

_ROW_COST = 20  # what it costs to move a row to its block, in comparisons
_SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a whole text as a long.

    A-Z are lower-cased, words are runs without ASCII white space, and every run of
    ``shingle_words`` words is hashed, repeats included; a shorter text is one shingle.  A
    bit is set if more than half of the hashes have it.  Texts without words have 0.
    """

    def simhash(data: bytes) -> int:
        words = data.translate(LOWER_ASCII).split()
        if not words:
            return 0
        size = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in shingles), np.uint64, len(words) - size + 1)
        counts = np.zeros(64, np.int64)
        for at in range(0, len(hashes), _CHUNK):
            octets = hashes[at:at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])

    return text_function(lambda: simhash, "long")(text)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""
    return docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fingerprint"))


def shared_blocks(n_points: int, max_distance: int = MAX_DISTANCE) -> int:
    """How many blocks close pairs should be joined on, ``SHARED_BLOCKS`` at least.

    More of them copy each fingerprint more often, but leave fewer in each block.  Any number
    finds the same pairs.
    """

    def cost(shared: int) -> float:
        n_blocks = max_distance + shared
        return comb(n_blocks, shared) * (_ROW_COST + n_points / 2 ** (64 * shared / n_blocks + 1))

    return min(range(SHARED_BLOCKS, SHARED_BLOCKS + 5), key=cost)


def _blocks(max_distance: int, shared: int) -> list[int]:
    """Masks of the bits that a pair within ``max_distance`` agrees in, one mask at least."""
    n_blocks = max_distance + shared
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    chosen = [sum(masks[i] for i in blocks) for blocks in combinations(range(n_blocks), shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def _keyed(points: DataFrame, masks: list[int]) -> DataFrame:
    """Every point once for each mask, with ``choice``, the mask's number, and ``bits``, what it keeps."""
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), _kept(F.col("fingerprint"), mask).alias("bits"))
                               for i, mask in enumerate(masks))))
    return points.select("*", keys.alias("key")).select(*points.columns, "key.*")


def _kept(bits: Column, mask: int) -> Column:
    return bits.bitwiseAND(F.lit(mask).cast("long"))


def hub_links(points: DataFrame, max_distance: int = MAX_DISTANCE, shared: int = SHARED_BLOCKS) -> DataFrame:
    """Close pairs (a, b) in which b is the smallest node of all that agree in the same blocks.

    There is at most one for each point and choice of blocks, however large a group is.
    """
    same = Window.partitionBy("choice", "bits")
    hub = F.min(F.struct("node", "fingerprint")).over(same)
    differ = F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))
    return (_keyed(points.select("node", "fingerprint"), _blocks(max_distance, shared)).withColumn("hub", hub)
            .where((F.col("node") != F.col("hub.node")) & (F.bit_count(differ) <= max_distance))
            .select(F.col("node").alias("a"), F.col("hub.node").alias("b")))


def close_pairs(points: DataFrame, max_distance: int = MAX_DISTANCE, shared: int = SHARED_BLOCKS) -> DataFrame:
    """All close pairs of ``points`` (node, fingerprint, label) with different labels, as pairs of labels.

    Fingerprints must be distinct.  With ``max_distance + shared`` blocks, close pairs agree
    in at least ``shared`` of them.  A pair is given out only for the first blocks it shares.
    """
    masks = _blocks(max_distance, shared)
    keyed = _keyed(points.select("node", "fingerprint", "label"), masks)
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.coalesce(*(F.when(_kept(differ, mask) == 0, F.lit(i)) for i, mask in enumerate(masks)))
    return (a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
                   & (F.bit_count(differ) <= max_distance) & (first == F.col("a.choice")))
            .select(F.col("a.label").alias("a"), F.col("b.label").alias("b")))


def _labelled(points: DataFrame, labels: DataFrame, by: str) -> DataFrame:
    """``points`` with the ``label`` of column ``by``, or its own value where it has none."""
    found = labels.select(F.col("node").alias("_node"), "label")
    return (points.join(found, points[by] == found["_node"], "left").drop("_node")
            .withColumn("label", F.coalesce("label", by)))


def _grouped(points: DataFrame, max_distance: int) -> DataFrame:
    """``points`` (node, fingerprint) with ``label``, the smallest node that chains of close ones lead to.

    Large groups of near copies are first gathered around hubs, and the search for all close
    pairs gives out only those that still join different groups, so no group costs the square
    of its size in pairs.
    """
    shared = shared_blocks(points.count(), max_distance)
    gathered = _labelled(points, smallest_reachable(hub_links(points, max_distance, shared)), "node")
    gathered = stored(gathered, "gathered")
    merged = smallest_reachable(close_pairs(gathered, max_distance, shared))
    return _labelled(gathered.withColumnRenamed("label", "hub"), merged, "hub")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that chains of close fingerprints lead to, or null if
    no document there has an id.  Only texts link documents: those that share a doc_id are
    told apart by their rows.  Documents without words share fingerprint 0.

    Copies are first reduced to one point per fingerprint.
    """
    marked = stored(fingerprints(docs, shingle_words).withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    points = stored(marked.groupBy("fingerprint").agg(F.min("_row").alias("node"), F.min("doc_id").alias("least")), "points")
    labelled = stored(_grouped(points, max_distance), "groups")
    smallest = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    groups = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, with all its columns.

    Only texts decide what is a copy.  Rows are told apart by a stored number, so a doc_id may
    be null or stand for several texts; a row without one stays if its whole group has none.
    """
    rows = stored(docs.select("*", F.monotonically_increasing_id().alias("_row"),
                              fingerprint(docs["text"], shingle_words).alias("_fingerprint")), "rows")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row")))
    points = stored(rows.groupBy(F.col("_fingerprint").alias("fingerprint"))
                    .agg(F.min("_row").alias("node"), best.alias("best")), "points")
    chosen = _grouped(points, max_distance).groupBy("label").agg(F.min("best")["row"].alias("_chosen"))
    return rows.join(chosen, rows["_row"] == chosen["_chosen"], "left_semi").drop("_row", "_fingerprint")
