"""Near-duplicate vectors by cross-polytope hashing.

A hash rotates a vector at random, by three fast Hadamard transforms with random signs, and
takes the axis that it then lies closest to.  Near vectors mostly share that axis.  A table's
bucket is named by several such hashes, and each vector is put into the buckets of its next-best
axes as well (multiprobe), so few tables find nearly every close pair.  Within a bucket, all
cosines are computed in double precision.

Pairs are never written.  A bucket gives out how many links each vector has in it, and one edge
to a vector that its links lead to.  A pair found in several buckets counts in the first only.
Large buckets are compared in tiles, each a task's work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest, xxh3_64_intdigest

from pairwatch.llm.components import smallest_reachable
from pairwatch.llm.stored import stored

LEAST_COSINE = 0.98
TABLES = 3
#: Vectors that a tile takes from each side.
TILE_ROWS = 2048

_SEED = 11
_BUCKET_ROWS = 1024  # unrelated vectors in a bucket, at most, before another hash is added
_AT_ONCE = 1024  # rows or columns of a tile's tables that are computed at a time
_FOUND = "node long, edge long, links long"


def rotated(units: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows turned by a Hadamard transform after each row of ``signs``."""
    rows, width = units.shape
    for flips in signs:
        units = units * flips
        half = 1
        while half < width:
            pairs = units.reshape(rows, -1, 2, half)
            units = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
            half *= 2
    return units / width ** (len(signs) / 2)


def buckets(units: np.ndarray, hashes: int, tables: int = TABLES) -> np.ndarray:
    """The bucket numbers of each row, ``2 * hashes`` in each table, the likeliest first.

    A bucket is likelier the less its axes fall behind the closest ones.
    """
    width = 1 << max(units.shape[1] - 1, 1).bit_length()
    padded = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    random = np.random.default_rng([_SEED, width])
    choices = np.array(list(product(range(min(3, width)), repeat=hashes)))
    found = []
    for table in range(tables):
        code, behind = np.full((len(units), len(choices)), table, np.uint64), np.zeros((len(units), len(choices)))
        for ranks in choices.T:
            turned = rotated(padded, random.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            axes = np.argsort(-size, axis=1, kind="stable")[:, :3]
            best = np.take_along_axis(size, axes, 1)
            axes = 2 * axes + (np.take_along_axis(turned, axes, 1) > 0)
            code = code * np.uint64(2 * width) + axes[:, ranks].astype(np.uint64)
            behind += ((best[:, :1] - best) ** 2)[:, ranks]
        order = np.argsort(behind, axis=1, kind="stable")[:, :2 * hashes]
        found.append(np.take_along_axis(code, order, 1))
    return np.concatenate(found, axis=1)


def _usable(vector: np.ndarray) -> bool:
    return vector.size > 0 and bool(np.isfinite(vector).all()) and bool(vector.any())


def _matrix(values: pa.Array) -> np.ndarray:
    """A column of vectors of one length; scaled, so that no square overflows or vanishes."""
    flat = np.asarray(values.flatten(), np.float64).reshape(len(values), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _marked(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``_row`` and ``_same``, which equal vectors with equal labels share; null for those without links."""

    def mark(column: pa.Array) -> pa.Array:
        out = []
        for value in column.to_pylist():
            vector = np.array([np.nan if x is None else x for x in value or ()], np.float64)
            out.append(xxh3_128_digest((vector + 0.0).tobytes()) if _usable(vector) else None)
        return pa.array(out, pa.binary())

    mark.__annotations__ = {"column": pa.Array, "return": pa.Array}
    same = F.concat(F.col("label").cast("string").cast("binary"), F.arrow_udf(mark, "binary")(F.col("embedding")))
    return stored(vectors.select("vec_id", "label", "embedding", same.alias("_same"))
                  .withColumn("_row", F.monotonically_increasing_id()), "vectors")


def _in_buckets(points: DataFrame, hashes: int) -> DataFrame:
    """Each point once for each of its buckets; a bucket's vectors share their label and length."""

    def keys(label: pa.Array, column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), object)
        lengths = np.asarray(column.value_lengths())
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for part in np.array_split(at, len(at) // 4096 + 1):
                for i, codes in zip(part, buckets(_matrix(column.take(pa.array(part))), hashes), strict=True):
                    head = f"{label[int(i)].as_py()} {length} ".encode()
                    out[i] = sorted({xxh3_64_intdigest(head + code.tobytes()) - (1 << 63) for code in codes})
        return pa.array(list(out), pa.list_(pa.int64()))

    keys.__annotations__ = {"label": pa.Array, "column": pa.Array, "return": pa.Array}
    found = F.arrow_udf(keys, "array<long>")(F.col("label"), F.col("embedding"))
    return stored(points.withColumn("buckets", found), "points")


def _tiles(points: DataFrame, tile_rows: int) -> DataFrame:
    """Points by ``bucket`` and ``tile``.  A bucket of many points has a tile for each pair of its groups."""
    keyed = points.withColumn("bucket", F.explode("buckets"))
    # Stored, so that Spark sees how few they are and joins without a shuffle where it can.
    large = stored(points.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("_n"))
                   .where(F.col("_n") > tile_rows).select("bucket", F.ceil(F.col("_n") / tile_rows).cast("int").alias("_groups")),
                   "large-buckets")
    groups = F.coalesce("_groups", F.lit(1))
    group = F.pmod(F.xxhash64("node"), groups).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), groups - 1), lambda other: F.struct(
        (F.least("group", other) * groups + F.greatest("group", other)).alias("tile"), (other != F.col("group")).alias("crossing")))
    return (keyed.join(large, "bucket", "left").withColumn("group", group).withColumn("pair", F.explode(pairs))
            .select("bucket", "pair.*", "group", "node", "n", "embedding", "buckets"))


def _shared_before(tile: pa.Table) -> np.ndarray:
    """Which pairs of a tile's points meet in a bucket with a smaller number, too."""
    mine = tile.column("buckets").combine_chunks()
    owner = np.repeat(np.arange(len(tile)), np.asarray(mine.value_lengths()))
    numbers = mine.flatten().to_numpy()
    before = numbers < tile.column("bucket")[0].as_py()
    _, column, counts = np.unique(numbers[before], return_inverse=True, return_counts=True)
    several = counts[column] > 1
    owner, column = owner[before][several], (np.cumsum(counts > 1) - 1)[column[several]]
    found = np.zeros((len(tile), len(tile)), bool)
    for first in range(0, int((counts > 1).sum()), _AT_ONCE):
        here = (column >= first) & (column < first + _AT_ONCE)
        members = np.zeros((len(tile), _AT_ONCE), np.float32)
        members[owner[here], column[here] - first] = 1
        found |= members @ members.T > 0
    return found


def _compared(tile: pa.Table, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """For the points of a tile that have links: node, a node that links lead to, and new links."""
    node, n, group = (tile.column(name).to_numpy() for name in ("node", "n", "group"))
    units = _matrix(tile.column("embedding").combine_chunks())
    parts = range(0, len(node), _AT_ONCE)
    near = np.concatenate([units[a:a + _AT_ONCE] @ units.T >= least_cosine for a in parts])
    np.fill_diagonal(near, False)
    if tile.column("crossing")[0].as_py():
        near &= group[:, None] != group
    if not near.any():
        return None
    # Labels spread along links until none gets smaller.
    edge, before = node, None
    while before is None or (edge != before).any():
        before = edge
        edge = np.concatenate([np.minimum(before[a:a + _AT_ONCE], np.where(near[a:a + _AT_ONCE], before, node.max()).min(axis=1))
                               for a in parts])
    near &= ~_shared_before(tile)
    links = np.concatenate([near[a:a + _AT_ONCE] @ n for a in parts])
    used = (links > 0) | (edge != node)
    return node[used], edge[used], links[used]


def _links(tiles: DataFrame, least_cosine: float) -> DataFrame:
    """What ``_compared`` finds in each tile."""
    schema = to_arrow_schema(StructType.fromDDL(_FOUND))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[pa.Table]:
            held: list[pa.RecordBatch] = []
            last = None
            for batch in batches:
                at = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
                starts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
                for a, b in zip(starts, starts[1:], strict=False):
                    if held and (at[0, a], at[1, a]) != last:
                        if sum(map(len, held)) > 1:
                            yield pa.Table.from_batches(held)
                        held = []
                    last = at[0, a], at[1, a]
                    held.append(batch.slice(a, b - a))
            if sum(map(len, held)) > 1:
                yield pa.Table.from_batches(held)

        for tile in tables():
            if found := _compared(tile, least_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], schema=schema)

    return tiles.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile").mapInArrow(compare, _FOUND)


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (vec_id, embedding, label).

    Rows are linked if their labels are equal and their cosine is ``least_cosine`` or more.
    ``component_id`` is the smallest vec_id that links lead to, its own included, and ``kept``
    tells whether that is the row's own.  Rows without a label, and vectors that are null, empty,
    zero or hold null or non-finite numbers, have no links; nor have vectors of different lengths.
    A null vec_id is never the smallest; a component without any other has none and keeps all.

    Equal vectors are first reduced to one point that counts for all.
    """
    marked = _marked(vectors)
    same = stored(marked.where("_same IS NOT NULL").groupBy("_same")
                  .agg(F.min("_row").alias("node"), F.min("vec_id").alias("least"), F.count("*").alias("n")), "copies")
    points = marked.join(same.select("node", "n"), F.col("_row") == F.col("node")).select("node", "n", "label", "embedding")
    # Enough hashes that chance alone brings few vectors together.
    count, width, hashes = same.count(), marked.agg(F.max(F.size("embedding"))).first()[0] or 0, 2
    while count > _BUCKET_ROWS * (2 * max(width, 2)) ** hashes:
        hashes += 1
    found = stored(_links(_tiles(_in_buckets(points, hashes), tile_rows), least_cosine), "links")

    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (smallest_reachable(found.where("node != edge").select(F.col("node").alias("a"), F.col("edge").alias("b")))
              .withColumnRenamed("label", "group"))
    placed = stored(same.join(sums, "node", "left").join(groups, "node", "left")
                    .select("_same", "least", F.coalesce("group", "node").alias("group"),
                            (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "placed")
    smallest = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    facts = placed.join(smallest, "group").select("_same", "n_links", "component_id", F.lit(True).alias("linked"))
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("vec_id"))
    return (marked.join(facts, "_same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
